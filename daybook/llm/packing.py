"""Packing documents into training sequences of a fixed length.

Best-two-fit: a sequence is filled greedily with the longest pieces that fit; then its
smallest piece gives way to two unpacked pieces if these fill the widened gap more tightly.
Documents are first dealt out evenly, so that every partition tokenizes and packs the whole
mix of lengths by itself. The last sequence of each packed group can stay part empty for want
of pieces; the pieces of these are packed once more, some thousand groups together.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from daybook.llm.tables import written
from daybook.llm.words import LOWER, Texts, slices, span_hashes

SEQUENCE_TOKENS = 4096
END_ID = 1
GROUP_TOKENS = 32_000_000      # tokens that one task packs, and holds, at a time
TASKS = 20_000                 # tasks at most; beyond that, each packs several groups one after another
JOINED_GROUPS = 4096           # groups whose last sequences are packed together
KNOWN_SPANS = 3_000_000        # spans whose ids a worker remembers
PIECES = "piece int, start long, length long, ids binary, sequence_id long, offset long"

SPACE, LETTER, DIGIT, OTHER, APOSTROPHE, WIDE = range(6)
KINDS = np.full(256, OTHER, np.uint8)
KINDS[[9, 10, 11, 12, 13, 32]] = SPACE
KINDS[65:91] = KINDS[97:123] = LETTER
KINDS[48:58] = DIGIT
KINDS[39] = APOSTROPHE
KINDS[128:] = WIDE
# Between which neighbouring kinds of bytes the tokenizer always splits. It keeps
# contractions ('s, 'll) and runs of punctuation whole, and what letters beyond ASCII do
# depends on the letter.
SPLITS = np.zeros((6, 6), bool)
for _a, _b in ((LETTER, DIGIT), (LETTER, OTHER), (LETTER, APOSTROPHE), (DIGIT, LETTER), (DIGIT, OTHER),
               (DIGIT, APOSTROPHE), (DIGIT, DIGIT), (OTHER, LETTER), (OTHER, DIGIT), (APOSTROPHE, DIGIT)):
    SPLITS[_a, _b] = True
SPLITS = SPLITS.ravel()


# Letters before this one, save the dotted capital I, have plain lower-case forms; such a span is a single word to the
# tokenizer and goes straight to its merges, each byte written as one visible character.
LATIN_END = "\u0250"
DOTTED_I = "\u0130"
VISIBLE = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
BYTE_SYMBOLS = dict(zip((b for b in range(256) if b not in VISIBLE), range(256, 512)))


def symbols(word: str) -> str:
    word = word.lower()
    return word if word.isascii() else word.encode().decode("latin-1").translate(BYTE_SYMBOLS)


class Encoder:
    """Token ids of texts, encoding each distinct short span only once.

    For lower-casing tokenizers that split at white space, drop it and take digits one by
    one: a text's ids are then those of its spans in order. With ``controls``, a control
    string such as ``<|endoftext|>`` gets its own id, as the tokenizer gives it, and a text
    that holds one is encoded whole; without, it counts as ordinary text.
    """

    def __init__(self, path: str, controls: bool = True):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = not controls
        added = self.tokenizer.get_added_tokens_decoder().values() if controls else ()
        self.controls = [t.content.lower().encode() for t in added]
        self.forget()

    def forget(self) -> None:
        self.keys, self.first = np.empty(0, np.uint64), np.empty(0, np.int64)
        self.count, self.ids = np.empty(0, np.int64), np.empty(0, np.uint32)

    def spans(self, texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        kinds = KINDS[texts.data]
        cut = np.zeros(len(kinds) + 1, bool)
        cut[1:-1] = SPLITS[kinds[:-1] * 6 + kinds[1:]]
        cut[texts.offsets] = True
        inside = kinds != SPACE
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1] | cut[1:-1]
        last[:-1] &= ~inside[1:] | cut[1:-1]
        start = np.flatnonzero(first)
        return start, np.flatnonzero(last) + 1, np.searchsorted(texts.offsets, start, "right") - 1

    def learn(self, words: list[bytes], keys: np.ndarray) -> None:
        """Encode new spans and file their ids under their hashes."""
        if len(self.keys) > KNOWN_SPANS:
            self.forget()
        words = [w.decode("utf-8", "replace") for w in words]
        plain = [w.isalpha() and (w.isascii() or max(w) < LATIN_END and DOTTED_I not in w) for w in words]
        rest = iter(self.tokenizer.encode_batch_fast([w for w, easy in zip(words, plain) if not easy],
                                                     add_special_tokens=False))
        model = self.tokenizer.model.tokenize
        new = [[t.id for t in model(symbols(w))] if easy else next(rest).ids for w, easy in zip(words, plain)]
        count = np.fromiter(map(len, new), np.int64, len(new))
        first = len(self.ids) + np.cumsum(count) - count
        self.ids = np.concatenate((self.ids, np.fromiter(chain.from_iterable(new), np.uint32, int(count.sum()))))
        at = np.searchsorted(self.keys, keys)
        self.keys, self.first, self.count = (np.insert(a, at, b) for a, b in (
            (self.keys, keys), (self.first, first), (self.count, count)))

    def with_controls(self, texts: Texts) -> dict[int, list[int]]:
        """The ids of each text that holds a control string, by the text's number."""
        data, rows = LOWER[texts.data].tobytes(), set()
        for control in self.controls:
            at = data.find(control)
            while at >= 0:
                row = int(np.searchsorted(texts.offsets, at, "right")) - 1
                rows.add(row)
                at = data.find(control, int(texts.offsets[row + 1]))
        return {i: self.tokenizer.encode(
            texts.data[texts.offsets[i]:texts.offsets[i + 1]].tobytes().decode("utf-8", "replace"),
            add_special_tokens=False).ids for i in sorted(rows)}

    def encode(self, texts: Texts, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids, ``end_id`` after each text, and where each text's ids begin and end."""
        start, end, text = self.spans(texts)
        whole = self.with_controls(texts)
        if whole:
            others = ~np.isin(text, list(whole))
            start, end, text = start[others], end[others], text[others]
        keys, back = np.unique(span_hashes(texts.data, start, end, LOWER), return_inverse=True)
        some = np.empty(len(keys), np.int64)
        some[back] = np.arange(len(back))
        known = np.searchsorted(self.keys, keys)
        new = np.ones(len(keys), bool)
        if len(self.keys):
            new = self.keys[np.minimum(known, len(self.keys) - 1)] != keys
        if new.any():
            data = texts.data
            if len(self.keys) > KNOWN_SPANS:
                new[:] = True
            at = some[new]
            self.learn([data[a:b].tobytes() for a, b in zip(start[at].tolist(), end[at].tolist())], keys[new])
            known = np.searchsorted(self.keys, keys)
        first, count = self.first[known][back], self.count[known][back]
        own = np.bincount(text, count, texts.n).astype(np.int64)
        lengths = own + 1
        for i, found in whole.items():
            lengths[i] += len(found)
        offsets = np.concatenate(([0], np.cumsum(lengths)))
        ids = np.full(offsets[-1], end_id, np.uint32)
        total = int(count.sum())
        if total:
            before = np.cumsum(count) - count
            source = np.repeat(first - before, count) + np.arange(total)
            shift = offsets[:-1] - (np.cumsum(own) - own)
            ids[np.arange(total) + np.repeat(shift[text], count)] = self.ids[source]
        for i, found in whole.items():
            ids[offsets[i]:offsets[i + 1] - 1] = found
        return ids, offsets


@cache
def encoder(path: str, controls: bool) -> Encoder:
    """One encoder for all tasks of a worker, so that it keeps what it learned."""
    return Encoder(path, controls)


def best_two_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Number of the sequence of each piece, and its place there, gapless from 0."""
    order = np.argsort(lengths, kind="stable")
    stock = np.bincount(lengths, minlength=capacity + 1)
    after = np.cumsum(stock).tolist()              # the last piece of a length lies before here
    sizes = np.arange(capacity + 1)
    fit = np.maximum.accumulate(np.where(stock > 0, sizes, 0))
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)

    def take(size: int, by: int) -> None:
        nonlocal fit
        stock[size] -= by
        if stock[size] == (0 if by > 0 else 1):
            fit = np.maximum.accumulate(np.where(stock > 0, sizes, 0))

    number = 0
    while fit[capacity]:
        gap, chosen = capacity, []
        while size := int(fit[gap]):
            chosen.append(size)
            gap -= size
            take(size, 1)
        if gap and len(chosen) > 1:
            least = chosen[-1]
            room = gap + least
            one = sizes[1:room]
            two = fit[room - one]
            two = np.where((two == one) & (stock[one] < 2), fit[np.maximum(two - 1, 0)], two)
            both = np.where((stock[one] > 0) & (two > 0), one + two, 0)
            best = int(both.argmax()) if len(both) else 0
            if len(both) and both[best] > least:
                take(least, -1)
                chosen[-1:] = [int(one[best]), int(two[best])]
                take(chosen[-2], 1)
                take(chosen[-1], 1)
        place = 0
        for size in chosen:
            after[size] -= 1
            piece = order[after[size]]
            sequence[piece], offset[piece] = number, place
            place += size
        number += 1
    return sequence, offset


def pack(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID,
         group_tokens: int = GROUP_TOKENS, controls: bool = True) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens; one row per piece.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A document is its
    token ids, then ``end_id``; a null text counts as empty and gives ``end_id`` alone.
    Only documents longer than a sequence are cut. ``ids`` holds a piece's ids as unsigned
    little-endian 32-bit numbers. Rows with the same or no doc_id are packed each for
    itself. ``tokenizer`` is the path of a tokenizer file on every worker. A task packs about
    ``group_tokens`` at a time. Control strings in a text get the ids that the tokenizer gives
    them; without ``controls`` they are tokenized as ordinary text.
    """

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer, controls).encode
        task = TaskContext.get().partitionId() << 32
        number, held, tokens = 0, [], 0
        for batch in slices(batches):
            ids, offsets = encode(Texts(batch.column("text")), end_id)
            held.append((batch.column("doc_id"), ids, offsets))
            tokens += len(ids)
            if tokens >= group_tokens:
                number = yield from placed(held, capacity, task, number)
                held, tokens = [], 0
        if held:
            yield from placed(held, capacity, task, number)

    kind = docs.schema["doc_id"].dataType.simpleString()
    docs = docs.select("doc_id", "text")
    # Texts have no more tokens than bytes, so that a partition is a single group up to TASKS of them.
    size = docs.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + F.lit(1).cast("long"))).first()[0] or 0
    groups = 2 * size // group_tokens + 1
    packed = written(docs.repartition(min(groups, TASKS)).mapInArrow(
        place, f"doc_id {kind}, {PIECES}, last boolean"), "packed-pieces")
    joined = F.pmod(F.xxhash64("sequence_id"), F.lit(groups // JOINED_GROUPS + 1))
    last = packed.where("last").drop("last").groupBy(joined).applyInArrow(
        lambda pieces: together(pieces, capacity), f"doc_id {kind}, {PIECES}")
    return packed.where("not last").drop("last").union(last)


def together(pieces: pa.Table, capacity: int) -> pa.Table:
    """Pack the pieces of some sequences anew; as they were if that takes no fewer sequences."""
    pieces = pieces.sort_by([("sequence_id", "ascending"), ("offset", "ascending")])
    ids = np.unique(pieces["sequence_id"].to_numpy())
    sequence, offset = best_two_fit(pieces["length"].to_numpy(), capacity)
    if sequence.max() + 1 >= len(ids):
        return pieces
    columns = dict(zip(pieces.column_names, pieces.columns))
    return pa.table(columns | {"sequence_id": pa.array(ids[sequence]), "offset": pa.array(offset)})


def placed(held: list, capacity: int, task: int, number: int) -> Iterator[pa.RecordBatch]:
    """Pack the held documents; returns the number that the next sequence gets."""
    cuts = []
    for _, _, offsets in held:
        lengths = np.diff(offsets)
        pieces = -(-lengths // capacity)
        row = np.repeat(np.arange(len(lengths)), pieces)
        piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        cuts.append((row, piece, np.minimum(capacity, lengths[row] - piece * capacity)))
    sequence, offset = best_two_fit(np.concatenate([c[2] for c in cuts]), capacity)
    done = 0
    for (doc_id, ids, offsets), (row, piece, length) in zip(held, cuts):
        here = slice(done, done + len(row))
        done += len(row)
        bounds = np.append(offsets[row] + piece * capacity, len(ids)) * 4
        packed = pa.Array.from_buffers(pa.large_binary(), len(row), [None, pa.py_buffer(bounds), pa.py_buffer(ids)])
        for a in range(0, len(row), 4096):
            part = slice(a, a + 4096)
            yield pa.RecordBatch.from_arrays([
                doc_id.take(pa.array(row[part])), pa.array(piece[part].astype(np.int32)),
                pa.array(piece[part] * capacity), pa.array(length[part]),
                packed[part].cast(pa.binary()), pa.array(task + number + sequence[here][part]),
                pa.array(offset[here][part]), pa.array(sequence[here][part] == sequence.max())],
                ["doc_id", *(x.split()[0] for x in PIECES.split(", ")), "last"])
    return number + int(sequence.max(initial=-1)) + 1
