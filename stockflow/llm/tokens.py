"""Whole texts to token ids with the ``tokenizers`` library, at corpus speed.

A token group has the same ids wherever it stands, so each worker keeps the ids
of the groups it met lately and asks the library's model only for new ones. The
ids equal those of ``Tokenizer.encode(text, add_special_tokens=False)`` for
byte-level BPE tokenizers with the usual split pattern.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.llm.words import small_slices
from stockflow.llm.workers import worker_model

# About 50 MB a worker. Encoding a new group takes some ten times as long as looking up a known one.
REMEMBERED = 400_000
# A space after a non-space always begins a new token.
GAP = re.compile(r"(?<=\S)(?= )")
SPACE_RUN = re.compile(r"\s ")
# Signs of Latin text, whose classes are the same in all libraries.
LATIN = [chr(n) for n in range(0x250)]
BEYOND_LATIN = re.compile(f"[^{LATIN[0]}-{LATIN[-1]}]")


def _signs(kind: str) -> str:
    return "".join(re.escape(sign) for sign in LATIN if regex.fullmatch(kind, sign))


def _groups() -> re.Pattern:
    """The usual split pattern for Latin text."""
    letter, number, space = _signs(r"\p{L}"), _signs(r"\p{N}"), _signs(r"\p{White_Space}")
    return re.compile(
        rf"'(?:[stmd]|re|ve|ll)| ?[{letter}]+| ?[{number}]+| ?[^{space}{letter}{number}]+"
        rf"|[{space}]+(?![^{space}])|[{space}]+"
    )


GROUPS = _groups()


def _byte_letters() -> dict[int, str]:
    """The letter by which byte-level vocabularies write each byte.

    Printable Latin-1 bytes stand for themselves, the others for the letters
    from U+0100 on, in order.
    """
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}


class Remembered(dict):
    """The latest answers of a function of a text, ``REMEMBERED`` at most; the older half lies apart."""

    def __init__(self, answer: Callable[[str], bytes]):
        super().__init__()
        self.answer, self.older = answer, {}

    def __missing__(self, text: str) -> bytes:
        found = self.older.get(text)
        if found is None:
            found = self.answer(text)
        if len(text) <= 64:
            if len(self) >= REMEMBERED // 2:
                self.older = dict(self)
                self.clear()
            self[text] = found
        return found


class TextEncoder:
    """Encodes texts to ids as little-endian unsigned 32-bit integers."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        self.letters = _byte_letters()
        self.space = self.letters[ord(" ")]
        self.groups, self.stretches = Remembered(self._group), Remembered(self._stretch)

    def _group(self, group: str) -> bytes:
        """The ids of a single token group, for which the model alone is enough."""
        if group.isascii() and group.isprintable():
            spelt = group.replace(" ", self.space)
        else:
            spelt = group.encode().decode("latin-1").translate(self.letters)
        return array("I", [t.id for t in self.model.tokenize(spelt)]).tobytes()

    def _latin(self, text: str) -> bytes:
        return b"".join(map(self.groups.__getitem__, GROUPS.findall(text)))

    def _stretch(self, stretch: str) -> bytes:
        if not BEYOND_LATIN.search(stretch):
            return self._latin(stretch)
        return array("I", self.tokenizer.encode(stretch, add_special_tokens=False).ids).tobytes()

    def encode(self, text: str) -> bytes:
        if text.isascii() or not BEYOND_LATIN.search(text):
            return self._latin(text)
        if SPACE_RUN.search(text) or "\0" in text:
            stretches = GAP.split(text)
        else:
            stretches = text.replace(" ", "\0 ").split("\0")
        return b"".join(map(self.stretches.__getitem__, stretches))


def read_tokenizer(path: str) -> str:
    """The tokenizer file's content, which then travels to the executors with the tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode_texts(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
    then: tuple[Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], str] | None = None,
) -> DataFrame:
    """One row (id, ids, wide) per document: its ids and ``end_id``, 16 bits each where they all fit.

    ``ids`` is binary, little-endian; ``wide`` says that it holds 32-bit values.
    A null text counts as empty; repeated rows and null ids stay as they are.
    ``then`` is a further step over these rows and the schema that it returns. It runs
    in the same Python process, so that a task doesn't hold a second one in memory.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))
    end = np.array([end_id], "<u4").tobytes()
    step, kind = then or (iter, "id long, ids binary, wide boolean")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_model(TextEncoder, shared.value)
        for batch in small_slices(batches, "text"):
            ids, wide = [], []
            for text in batch.column("text").to_pylist():
                row = np.frombuffer(encoder.encode(text or "") + end, "<u4")
                wide.append(bool(row.max() > 0xFFFF))
                ids.append(row.tobytes() if wide[-1] else row.astype("<u2").tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(ids, pa.binary()), pa.array(wide, pa.bool_())],
                names=["id", "ids", "wide"],
            )

    narrow = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return narrow.mapInArrow(lambda batches: step(encode(batches)), kind)


def as_ids(ids: bytes, wide: bool) -> np.ndarray:
    return np.frombuffer(ids, "<u4" if wide else "<u2").astype("<u4")
