"""Chat formatting: layouts, exact read-back and loss spans."""

from __future__ import annotations

import hashlib
import random

from stockflow.llm.chat import canonical_turns, format_turns, gather_messages, loss_text, read_turns
from stockflow.llm.jobs import formatted_conversations


def test_records_of_all_layouts_give_the_same_turns(spark):
    schema = (
        "id int, prompt string, completion string, response string, instruction string, input string, output string,"
        "messages array<struct<role: string, content: string>>, conversations array<struct<from: string, value: string>>"
    )
    none = None
    # Made-up records.
    said = [("user", "hi"), ("assistant", "yes")]
    rows = [
        (1, "hi", "yes", none, none, none, none, none, none),
        (2, "hi", none, "yes", none, none, none, none, none),
        (3, none, none, none, "hi", none, "yes", none, none),
        (4, none, none, none, none, none, none, said, none),
        (5, none, none, none, none, none, none, none, said),
        (6, none, none, none, "hi", "there", none, none, none),
        (7, none, none, none, none, none, none, none, none),
        (8, none, none, none, none, none, none, [("user", none)], none),
    ]
    got = {r.id: r for r in canonical_turns(spark.createDataFrame(rows, schema)).collect()}
    assert all([tuple(t) for t in got[n].turns] == said for n in range(1, 6))
    assert [tuple(t) for t in got[6].turns] == [("user", "hi\n\nthere"), ("assistant", "")]
    assert got[7].turns == [] and got[7].layout is None
    assert [tuple(t) for t in got[8].turns] == [("user", "")]


def made_conversations() -> dict[int, list[tuple[str | None, str | None]]]:
    """Made-up turns full of control strings, backslashes and line breaks."""
    rng = random.Random(1)
    signs = ["<s>", "</s>", "[INST]", "[/INST]", "\\", "<", "[", "/", "s>", "INST]", "\n", " a", "é", "🙂", "$1"]
    text = lambda: rng.choice([None, "", "".join(rng.choices(signs, k=rng.randint(1, 12)))])
    role = lambda: rng.choice(["user", "assistant", "assistant", "system", None, "\\n\n\\<s>"])
    return {n: [(role(), text()) for _ in range(rng.randint(1, 6))] for n in range(400)}


def test_everything_reads_back(spark):
    made = made_conversations()
    rows = [(c, t, r, x) for c, turns in made.items() for t, (r, x) in enumerate(turns)]
    random.Random(2).shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    formatted = format_turns(canonical_turns(gather_messages(table)))
    got = formatted.select("conv_id", read_turns(formatted.formatted).alias("t"), loss_text(formatted.formatted, formatted.loss_spans).alias("loss"))
    for row in got.collect():
        turns = [(r or "", x or "") for r, x in made[row.conv_id]]
        assert [tuple(t) for t in row.t] == turns
        assert row.loss == "".join(x for r, x in turns if r == "assistant")
    for row in formatted_conversations(table).collect():
        whole = "".join(f"{r or ''}\n{x or ''}\n" for r, x in made[row.conv_id])
        assert row.turns_sha256 == hashlib.sha256(whole.encode()).hexdigest() and row.n_turns == len(made[row.conv_id])
    assert formatted_conversations(table.limit(0)).count() == 0
