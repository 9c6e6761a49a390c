"""Chat formatting: records of different layouts become one template.

Each record's layout is told by a hash of the nested fields it fills. The hash
selects a declarative mapping, which gives the record's turns as (role, text).
The template marks every turn and escapes its own control strings inside texts,
so the turns can be read back exactly; ``loss_spans`` says where the assistant's
words stand.
"""

from __future__ import annotations

import hashlib
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

def _listed(items: str, role: str, text: str) -> str:
    return f"transform({items}, m -> struct(coalesce(m.{role}, '') as role, coalesce(m.{text}, '') as text))"


def _asked(question: str, reply: str) -> str:
    return f"array(struct('user' as role, {question} as text), struct('assistant' as role, {reply} as text))"


# Per layout: the fields a record must fill, those it may fill, and the SQL for its turns.
LAYOUTS: dict[str, tuple[tuple[str, ...], tuple[str, ...], str]] = {
    "messages": (("messages",), ("messages.role", "messages.content"), _listed("messages", "role", "content")),
    "from_value": (
        ("conversations",),
        ("conversations.from", "conversations.value"),
        _listed("conversations", "from", "value"),
    ),
    "prompt_completion": (("prompt", "completion"), (), _asked("prompt", "completion")),
    "prompt_response": (("prompt",), ("response",), _asked("prompt", "coalesce(response, '')")),
    "instruction": (
        ("instruction",),
        ("input", "output"),
        _asked("concat_ws('\\n\\n', instruction, nullif(input, ''))", "coalesce(output, '')"),
    ),
}

# Control strings: [INST] and [/INST] around what is said to the assistant, <s> and </s> around its replies.
SIGN = r"(/?(?:s>|INST\]))"
TURN = r"(?s)\[INST\].*?\[/INST\]|<s>.*?</s>"
TURNS = "array<struct<role: string, text: string>>"


def fingerprint(paths: list[str] | tuple[str, ...]) -> str:
    return hashlib.sha256("|".join(sorted(paths)).encode()).hexdigest()


def field_paths(kind: DataType, prefix: str = "") -> list[str]:
    """All nested fields by name; array elements add no name of their own."""
    if isinstance(kind, ArrayType):
        return field_paths(kind.elementType, prefix)
    if not isinstance(kind, StructType):
        return []
    names = [(f"{prefix}{f.name}", f.dataType) for f in kind.fields]
    return [p for name, inner in names for p in (name, *field_paths(inner, f"{name}."))]


def filled_fields(schema: StructType) -> Column:
    """The fingerprint of the known fields that a record fills."""
    known = {p for must, may, _ in LAYOUTS.values() for p in (*must, *may)}
    present = []
    for path in sorted(known & set(field_paths(schema))):
        top, _, inner = path.partition(".")
        filled = F.exists(F.col(top), lambda m: m[inner].isNotNull()) if inner else F.col(top).isNotNull()
        present.append(F.when(filled, F.lit(path)))
    return F.sha2(F.concat_ws("|", *present), 256)


def canonical_turns(records: DataFrame) -> DataFrame:
    """Add ``layout`` and ``turns`` (role, text) to records of any known layout.

    Records of several layouts may share a table whose schema has all their
    fields. Null texts and roles are empty. A record of an unknown layout keeps
    its row, with a null ``layout`` and no turns.
    """
    here = set(field_paths(records.schema))
    layout, turns = F.lit(None).cast("string"), F.expr(f"cast(array() as {TURNS})")
    found = filled_fields(records.schema)
    for name, (must, may, sql) in LAYOUTS.items():
        if not set(must) <= here or any("." in p for p in set(may) - here):
            continue
        for absent in set(may) - here:
            sql = sql.replace(f"({absent}, '')", "(cast(null as string), '')")
        usable = [p for p in may if p in here]
        prints = [fingerprint([*must, *some]) for n in range(len(usable) + 1) for some in combinations(usable, n)]
        chosen = found.isin(prints)
        layout = F.when(chosen, F.lit(name)).otherwise(layout)
        turns = F.when(chosen, F.expr(sql)).otherwise(turns)
    kept = [c for c in records.columns if c not in ("layout", "turns")]
    return records.select(*kept, layout.alias("layout"), turns.alias("turns"))


def gather_messages(rows: DataFrame) -> DataFrame:
    """(conv_id, messages) out of rows (conv_id, turn, role, text), in the order of ``turn``.

    A conversation is one training example and so one row. Rows with equal turn
    numbers are ordered by role and text; repeated rows stay.
    """
    said = F.struct("turn", "role", F.col("text").alias("content"))
    return rows.groupBy("conv_id").agg(F.array_sort(F.collect_list(said)).alias("messages"))


def escape(text: Column) -> Column:
    """Put a backslash into each control string, and one more where some are there already."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + SIGN, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + SIGN, r"$1$2$3")


def escape_role(role: Column) -> Column:
    return escape(F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n")))


def unescape_role(role: Column) -> Column:
    parts = F.split(unescape(role), r"\\\\")
    return F.array_join(F.transform(parts, lambda p: F.replace(p, F.lit("\\n"), F.lit("\n"))), "\\")


def format_turns(records: DataFrame) -> DataFrame:
    """Add ``formatted`` and ``loss_spans`` (start from 0, length) to records with ``turns``."""

    def piece(turn: Column) -> Column:
        reply = turn["role"] == "assistant"
        head = F.concat(F.when(reply, "<s>").otherwise("[INST]"), escape_role(turn["role"]), F.lit("\n"))
        text = escape(turn["text"])
        return F.struct(
            F.concat(head, text, F.when(reply, "</s>").otherwise("[/INST]")).alias("all"),
            F.length(head).alias("head"),
            F.when(reply, F.length(text)).alias("loss"),
        )

    # Running offsets: each span starts where the pieces before it end.
    spans = """aggregate(pieces, struct(0 as at, cast(array() as array<struct<start: int, length: int>>) as spans),
        (a, p) -> struct(a.at + length(p.all) as at,
            if(p.loss is null, a.spans, concat(a.spans, array(struct(a.at + p.head as start, p.loss as length)))) as spans),
        a -> a.spans)"""
    kept = [c for c in records.columns if c not in ("formatted", "loss_spans", "pieces")]
    return records.select(*kept, F.transform("turns", piece).alias("pieces")).select(
        *kept,
        F.array_join(F.transform("pieces", lambda p: p["all"]), "").alias("formatted"),
        F.expr(spans).alias("loss_spans"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) that a formatted text holds."""

    def parse(piece: Column) -> Column:
        head = F.when(F.startswith(piece, F.lit("<s>")), 3).otherwise(6)
        tail = F.when(F.startswith(piece, F.lit("<s>")), 4).otherwise(7)
        body = F.substring(piece, head + 1, F.length(piece) - head - tail)
        cut = F.instr(body, "\n")
        return F.struct(
            unescape_role(F.substring(body, F.lit(1), cut - 1)).alias("role"),
            unescape(F.substring(body, cut + 1, F.length(body))).alias("text"),
        )

    return F.transform(F.regexp_extract_all(formatted, F.lit(TURN), F.lit(0)), parse)


def loss_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between."""
    return F.array_join(F.transform(spans, lambda s: unescape(F.substring(formatted, s["start"] + 1, s["length"]))), "")
