"""An interpolated modified Kneser-Ney bigram model, counted by Spark and scored by workers.

Words and word pairs are kept as 64-bit hashes. Counting tasks merge their batches and hand
sorted runs of hashes to buckets; every bucket becomes one file of sorted arrays in the
shared folder. Scoring workers map these files into memory, so that any number of them on
one machine share one copy, and look up whole batches of sorted hashes at once.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.llm.components import runs
from daybook.llm.tables import written
from daybook.llm.words import LOWER, Texts, mix, slices, span_hashes, unmix
from daybook.session import new_work_dir

BEGIN, END = mix(np.array([0x626567696E, 0x656E64], np.uint64))
RUN_TOKENS = 4_000_000       # tokens that a counting task merges before it passes them on
HIGH = np.uint64(32)
WORD_FILE = (("key", np.uint64), ("count", np.int64), ("before", np.float32), ("spread", np.float32))
PAIR_FILE = (("key", np.uint64), ("count", np.float32))
RUN = "kind string, bucket int, keys binary, a binary, b binary, c binary"


@dataclass(frozen=True)
class Model:
    """Where the arrays lie, and the few numbers that hold for all of them."""

    folder: str
    buckets: int
    tokens: int                      # in training, ends of texts included
    words: int                       # distinct ones
    pairs: int                       # distinct ones
    word_discounts: tuple[float, ...]
    pair_discounts: tuple[float, ...]
    rest: float                      # what words' discounts leave for unseen words


def save_arrays(path: str, arrays: list[np.ndarray]) -> None:
    """Write the arrays one after another; a repeated task replaces the file as a whole."""
    system, place = fs.FileSystem.from_uri(path)
    system.create_dir(place.rpartition("/")[0])
    part = f"{place}.{uuid.uuid4().hex}"
    with system.open_output_stream(part) as out:
        for array in arrays:
            out.write(np.ascontiguousarray(array))
    system.move(part, place)


def map_arrays(path: str, columns: tuple) -> dict[str, np.ndarray]:
    """Map a file of arrays into memory, through an unnamed local copy if it lies elsewhere."""
    system, place = fs.FileSystem.from_uri(path)
    if system.get_file_info(place).size in (0, None):
        return {name: np.empty(0, kind) for name, kind in columns}
    if isinstance(system, fs.LocalFileSystem):
        data = np.memmap(place, np.uint8, "r")
    else:
        with tempfile.TemporaryFile() as copy, system.open_input_stream(place) as source:
            while block := source.read(1 << 24):
                copy.write(block)
            copy.flush()
            data = np.memmap(copy, np.uint8, "r")
    rows, at, out = len(data) // sum(np.dtype(k).itemsize for _, k in columns), 0, {}
    for name, kind in columns:
        out[name] = data[at:at + rows * np.dtype(kind).itemsize].view(kind)
        at += rows * np.dtype(kind).itemsize
    return out


def tokens_of(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words, an end after each text; the hash before each; the text of each."""
    start, end, text = texts.spans()
    size = np.bincount(text, minlength=texts.n) + 1
    tokens = np.full(len(start) + texts.n, END, np.uint64)
    tokens[np.arange(len(start)) + text] = span_hashes(texts.data, start, end, LOWER)
    before = np.empty_like(tokens)
    before[1:] = tokens[:-1]
    before[np.cumsum(size) - size] = BEGIN
    return tokens, before, np.repeat(np.arange(texts.n), size)


def pair_keys(before: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """One reversible, evenly spread key from the upper halves of two word hashes."""
    return mix((before >> HIGH << HIGH) | (tokens >> HIGH))


def summed(keys: np.ndarray, *values: np.ndarray) -> list[np.ndarray]:
    """Sorted distinct keys and the sums of their values."""
    if not len(keys):
        return [keys, *values]
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    return [keys[first], *(np.add.reduceat(v[order], first) for v in values)]


def bucketed(kind: str, buckets: int, keys: np.ndarray, *values: np.ndarray) -> pa.RecordBatch:
    """Cut sorted keys and their values into one row per bucket, by the keys' upper bits."""
    shift = np.uint64(64 - buckets.bit_length() + 1)
    cuts = np.searchsorted(keys, np.arange(1, buckets, dtype=np.uint64) << shift) if buckets > 1 else []
    cuts = np.concatenate(([0], cuts, [len(keys)])).astype(int)
    full = np.flatnonzero(np.diff(cuts))
    columns = [[x[cuts[i]:cuts[i + 1]].tobytes() for i in full] for x in (keys, *(v.astype("<i8") for v in values))]
    columns += [[None] * len(full)] * (4 - len(columns))
    return pa.RecordBatch.from_arrays(
        [pa.array([kind] * len(full), pa.string()), pa.array(full.astype(np.int32)),
         *(pa.array(x, pa.binary()) for x in columns)], [x.split()[0] for x in RUN.split(", ")])


def _count(buckets: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def merged() -> Iterator[pa.RecordBatch]:
            for kind, parts in (("pair", [p for p, _ in held]), ("word", [w for _, w in held])):
                yield bucketed(kind, buckets, *summed(*(np.concatenate(x) for x in zip(*parts))))

        for batch in slices(batches):
            tokens, before, _ = tokens_of(Texts(batch.column("text")))
            ones = np.ones(len(tokens), np.int64)
            words = summed(np.append(tokens, np.full(batch.num_rows, BEGIN)), np.ones(len(tokens) + batch.num_rows, np.int64))
            held.append((summed(pair_keys(before, tokens), ones), words))
            size += len(tokens)
            if size >= RUN_TOKENS:
                yield from merged()
                held, size = [], 0
        if held:
            yield from merged()
    return count


def _joined(rows: pa.Table, columns: str) -> list[np.ndarray]:
    out = [np.frombuffer(b"".join(rows.column("keys").to_pylist()), np.uint64)]
    return out + [np.frombuffer(b"".join(rows.column(c).to_pylist()), "<i8") for c in columns]


def _merge_pairs(folder: str, buckets: int):
    """Store each bucket's pairs; pass on words, and what the pairs say about their words."""
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in runs(batches, ["kind", "bucket"]):
            keys, counts = summed(*_joined(rows, "a"))
            if rows.column("kind")[0].as_py() == "word":
                yield bucketed("word", buckets, keys, counts)
                continue
            save_arrays(f"{folder}/pairs-{rows.column('bucket')[0].as_py()}", [keys, counts.astype(np.float32)])
            both = unmix(keys)
            once, twice = (counts == 1).astype(np.int64), (counts == 2).astype(np.int64)
            yield bucketed("after", buckets, *summed(both >> HIGH << HIGH, once, twice, 1 - once - twice))
            yield bucketed("before", buckets, *summed(both << HIGH, np.ones(len(keys), np.int64)))
            tally = np.bincount(np.minimum(counts, 5), minlength=6)[1:5]
            yield pa.RecordBatch.from_arrays(
                [pa.array(["tally"]), pa.array([0], pa.int32()), pa.array([np.append(tally, len(keys)).tobytes()]),
                 *[pa.array([None], pa.binary())] * 3], [x.split()[0] for x in RUN.split(", ")])
    return merge


def _merge_words(folder: str, discounts: tuple[float, ...]):
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in runs(batches, ["bucket"]):
            kinds = rows.column("kind").to_numpy()
            part = lambda kind, columns: summed(*_joined(rows.filter(pa.array(kinds == kind)), columns))
            keys, counts = part("word", "a")
            after, *spread = part("after", "abc")
            follows, ways = part("before", "a")

            def of(found: np.ndarray, values: np.ndarray) -> np.ndarray:
                half = keys >> HIGH << HIGH
                at = np.minimum(np.searchsorted(found, half), max(len(found) - 1, 0))
                return np.where(found[at] == half, values[at], 0) if len(found) else np.zeros(len(keys))

            before = of(follows, ways)
            save_arrays(f"{folder}/words-{rows.column('bucket')[0].as_py()}", [
                keys, counts, before.astype(np.float32),
                of(after, sum(d * n for d, n in zip(discounts, spread))).astype(np.float32)])
            tally = np.bincount(np.minimum(before, 5).astype(int), minlength=6)[1:5]
            real = keys != BEGIN        # counted as what precedes first words, not as a word
            values = (counts[real].sum(), real.sum(), before.sum(), *tally, (before > 2).sum())
            yield pa.RecordBatch.from_arrays([pa.array([int(v)]) for v in values], [f"n{i}" for i in range(8)])
    return merge


def discounts_of(n1: int, n2: int, n3: int, n4: int) -> tuple[float, ...]:
    """The three discounts of modified Kneser-Ney smoothing from the counts of counts."""
    if not (n1 and n2):
        return 0.5, 0.75, 0.9
    y = n1 / (n1 + 2 * n2)
    found = (1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3 if n3 else 2.0)
    return tuple(min(max(d, 0.05), k - 0.05) for k, d in zip((1, 2, 3), found))


def learn(docs: DataFrame) -> Model:
    """Count all words and word pairs of ``text`` and store the model in the shared folder."""
    texts = docs.select("text")
    buckets = 1 << min(13, max(4, (4 * texts.rdd.getNumPartitions() - 1).bit_length()))
    folder = new_work_dir(docs.sparkSession, "language-model")
    keys = ["kind", "bucket"]
    merged = written(texts.mapInArrow(_count(buckets), RUN).repartition(*keys).sortWithinPartitions(*keys).mapInArrow(
        _merge_pairs(folder, buckets), RUN), "language-model-runs")
    # One short row of counts of counts for each bucket.
    tally = [np.frombuffer(r["keys"], np.int64) for r in merged.where("kind = 'tally'").select("keys").collect()]
    *n, pairs = np.sum(tally, 0).tolist() if tally else [0] * 5
    pair_discounts = discounts_of(*n)
    sums = merged.where("kind <> 'tally'").repartition("bucket").sortWithinPartitions("bucket").mapInArrow(
        _merge_words(folder, pair_discounts), ", ".join(f"n{i} long" for i in range(8))).agg(
        *(F.coalesce(F.sum(f"n{i}"), F.lit(0)) for i in range(8))).first()
    tokens, words, ways, m1, m2, m3, m4, more = sums
    word_discounts = discounts_of(m1, m2, m3, m4)
    left = word_discounts[0] * m1 + word_discounts[1] * m2 + word_discounts[2] * more
    return Model(folder, buckets, tokens, words, ways, word_discounts, pair_discounts, left / ways if ways else 1.0)


@lru_cache(maxsize=1)
def _mapped(folder: str, buckets: int) -> tuple[list, list]:
    """The model's files in memory; a worker maps them once for all its tasks."""
    return tuple([map_arrays(f"{folder}/{name}-{i}", columns) for i in range(buckets)]
                 for name, columns in (("words", WORD_FILE), ("pairs", PAIR_FILE)))


def look_up(files: list[dict], keys: np.ndarray, *columns: str) -> list[np.ndarray]:
    """The stored values of sorted keys, 0 where a key is missing."""
    shift = np.uint64(64 - len(files).bit_length() + 1)
    cuts = [0, *np.searchsorted(keys, np.arange(1, len(files), dtype=np.uint64) << shift).tolist(), len(keys)]
    out = [np.zeros(len(keys)) for _ in columns]
    for stored, a, b in zip(files, cuts, cuts[1:]):
        if a < b and len(stored["key"]):
            at = np.minimum(np.searchsorted(stored["key"], keys[a:b]), len(stored["key"]) - 1)
            found = stored["key"][at] == keys[a:b]
            for values, column in zip(out, columns):
                values[a:b] = np.where(found, stored[column][at], 0)
    return out


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Add n_tokens, n_known, base_score and score to every row of ``docs``.

    ``score`` is the log10 probability of the whole text and its end; perplexity is
    10 ** (-score / n_tokens). ``n_known`` counts tokens seen in training and ``base_score``
    is the same for add-one smoothed single words. A null text is empty: just its end.
    Needs ``text``; other columns are kept, one named like a result is replaced.
    """
    added = ("n_tokens", "n_known", "base_score", "score")
    docs = docs.drop(*added)
    steps = lambda n, d: np.where(n > 2, d[2], np.where(n > 1, d[1], np.where(n > 0, d[0], 0.0)))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, pairs = _mapped(model.folder, model.buckets)
            tokens, before, text = tokens_of(Texts(batch.column("text")))
            keys, back = np.unique(np.append(tokens, BEGIN), return_inverse=True)
            count, ways, spread = look_up(words, keys, "count", "before", "spread")
            alone = (ways - steps(ways, model.word_discounts)) / max(model.pairs, 1) + model.rest / (model.words + 1)
            base = np.log10((count + 1) / (model.tokens + model.words + 1))
            here = back[:-1]
            last = np.append(back[-1], here[:-1])
            last[before == BEGIN] = back[-1]
            both = pair_keys(before, tokens)
            order = np.argsort(both)
            seen = np.empty(len(both))
            seen[order] = look_up(pairs, both[order], "count")[0]
            # Each word was followed as often as it was counted.
            total = count[last]
            chance = np.where(total > 0, ((seen - steps(seen, model.pair_discounts)) + spread[last] * alone[here])
                              / np.maximum(total, 1), alone[here])
            sums = lambda values: np.bincount(text, values, batch.num_rows)
            columns = (sums(np.ones(len(text))).astype(np.int64), sums(count[here] > 0).astype(np.int64),
                       sums(base[here]), sums(np.log10(chance)))
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, columns)], [*batch.schema.names, *added])

    fields = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    return docs.mapInArrow(measure, f"{fields}, n_tokens long, n_known long, base_score double, score double")
