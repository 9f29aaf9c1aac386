"""Byte-level BPE token ids of whole texts, and the texts of token ids.

A ranks file lists every token's bytes and id. The tokenizers library merges strings, so each
byte is written as one visible character. A text is split by the pattern, each distinct piece
is merged once, and the worker remembers its ids. Decoding looks up each id's characters,
turns them back into bytes and joins these before anything is read as text, so a character
whose bytes lie in several tokens comes back whole.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import models

from daybook.llm.tables import widened
from daybook.llm.words import slices

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
KNOWN_PIECES = 600_000         # pieces whose ids a worker remembers
PART_CHARS = 1 << 20           # characters of one text split at once

VISIBLE = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
BYTE_CHARS = {b: chr(b) for b in VISIBLE} | {
    b: chr(256 + i) for i, b in enumerate(b for b in range(256) if b not in VISIBLE)}
CHAR_BYTES = {ord(c): b for b, c in BYTE_CHARS.items()}


def visible(data: bytes) -> str:
    """One character for each byte."""
    return "".join(map(BYTE_CHARS.__getitem__, data))


class Codec(dict):
    """The tokens of a ranks file; as a dict, the ids of the pieces seen so far.

    Ids are kept as bytes, little-endian and unsigned, four for each.
    """

    def __init__(self, path: str, pattern: str = PATTERN):
        super().__init__()
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        # Every cut of a token into two others may come up as a merge; lower ranks merge first.
        merges = [(visible(t[:i]), visible(t[i:])) for t in sorted(ranks, key=ranks.get)
                  for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks]
        self.model = models.BPE({visible(t): i for t, i in ranks.items()}, merges, ignore_merges=True)
        self.split, self.part_end = regex.compile(pattern), regex.compile(r"(?<=\S)(?=\s)")
        self.sizes = np.zeros(max(ranks.values(), default=0) + 1, np.int64)
        self.sizes[list(ranks.values())] = [len(t) for t in ranks]

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= KNOWN_PIECES:
            self.clear()
        ids = self[piece] = np.array([t.id for t in self.model.tokenize(visible(piece.encode()))], "<u4").tobytes()
        return ids

    def parts(self, text: str) -> Iterator[list[str]]:
        """The pieces of a text, a bounded part at a time; no piece runs from a word into white space."""
        start = 0
        while start < len(text):
            cut = self.part_end.search(text, start + PART_CHARS) if len(text) - start > PART_CHARS else None
            end = cut.start() if cut else len(text)
            yield self.split.findall(text, start, end)
            start = end

    def encode(self, text: str | None) -> bytes:
        return b"".join(b"".join(map(self.__getitem__, pieces)) for pieces in self.parts(text or ""))

    def decode(self, ids: bytes) -> bytes:
        chars = "".join(map(self.model.id_to_token, np.frombuffer(ids, "<u4").tolist()))
        return chars.translate(CHAR_BYTES).encode("latin-1")

    def starts(self, text: str | None, ids: bytes) -> np.ndarray:
        """The number of the character that holds each token's first byte."""
        size = self.sizes[np.frombuffer(ids, "<u4")]
        leads = np.cumsum(np.frombuffer((text or "").encode(), np.int8) >= -64)     # bytes that begin a character
        return (leads[np.cumsum(size) - size] - 1).astype(np.int32)


@cache
def codec(path: str, pattern: str = PATTERN) -> Codec:
    """One codec for all tasks of a worker, so that it keeps what it learned."""
    return Codec(path, pattern)


def encode(docs: DataFrame, ranks: str, pattern: str = PATTERN) -> DataFrame:
    """Add ``ids`` and ``starts`` to ``docs``, which needs a string column ``text``.

    ``ids`` is binary, each token an unsigned little-endian 32-bit number; ``starts`` holds the
    number of the character at which each token starts, counted from 0. Tokens inside one
    character share its number. A null text counts as empty and has no tokens; strings that
    look like control tokens are ordinary text. Columns named ``ids`` or ``starts`` are replaced.
    ``ranks`` is the path of a ranks file on every worker.
    """
    docs = docs.drop("ids", "starts")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = codec(ranks, pattern)
        for batch in slices(batches):
            texts = batch.column("text").to_pylist()
            ids = [coder.encode(t) for t in texts]
            starts = [coder.starts(t, i) for t, i in zip(texts, ids)]
            offsets = np.concatenate(([0], np.cumsum([len(s) for s in starts]))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(ids, pa.binary()), pa.ListArray.from_arrays(offsets, np.concatenate(starts))],
                [*batch.schema.names, "ids", "starts"])

    return docs.mapInArrow(run, widened(docs.schema, "ids binary, starts array<int>"))


def decode(tokens: DataFrame, ranks: str) -> DataFrame:
    """Add ``decoded``, the bytes that the column ``ids`` stands for, as ``encode`` wrote it.

    Null ids give no bytes. Ids that were cut inside a character give the bytes up to the cut;
    ``make_valid_utf8(cast(decoded as string))`` reads such bytes. An unknown id stops the job.
    A column named ``decoded`` is replaced.
    """
    tokens = tokens.drop("decoded")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = codec(ranks)
        for batch in slices(batches, "ids"):
            decoded = pa.array([coder.decode(i or b"") for i in batch.column("ids").to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, decoded], [*batch.schema.names, "decoded"])

    return tokens.mapInArrow(run, widened(tokens.schema, "decoded binary"))
