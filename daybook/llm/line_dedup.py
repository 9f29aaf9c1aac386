"""Removing lines that repeat an earlier line of the corpus, or nearly do.

Two lines are near if one word changed, added or removed turns one into the other. If they
are, deleting one word from one or both gives equal lines, so every line emits the hashes of
all its one-word deletions and near lines meet at equal hashes. Each hash keeps only its
earliest line: no pairs are built, however many lines share it. Deletions are emitted only
for lines that share their first or second half with another line, which one edit always
leaves intact. In scripts written without spaces, every character counts as a word here.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm.tables import written
from daybook.llm.words import LOWER, UNSPACED, Sequences, Texts, mix, slices, span_hashes

# One other word makes a shorter line a different one ("Chapter 1", "Chapter 2"), so it goes
# only for an equal one. Two characters of a script without spaces measure as one word.
NEAR_WORDS = 5
_ALONE = "".join(f"{chr(a)}-{chr(b - 1)}" for a, b in UNSPACED)
UNIT = re.compile(f"[{_ALONE}]|[^\\x20\\x09-\\x0D{_ALONE}]+")
NOT_NEWLINE = np.ones(256, bool)
NOT_NEWLINE[10] = False
CHANGED, SHORTENED, ENTIRE = range(3)
FILTER_BITS = 1 << 25


def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each line's number, hash, and the hashes of its halves if it can have near lines."""
    for batch in slices(batches):
        texts = Texts(batch.column("text"))
        start, end, _, alone = texts.units()
        words = Sequences(span_hashes(texts.data, start, end, LOWER))
        halves_of_words = np.cumsum(np.append(0, 2 - alone))
        low, high, text = texts.spans(NOT_NEWLINE)
        newlines = np.cumsum(np.append(0, ~NOT_NEWLINE[texts.data]))
        number = newlines[low] - newlines[texts.offsets[text]]
        first, last = np.searchsorted(start, low), np.searchsorted(start, high)
        size = last - first
        keep = size > 0
        first, last, size, number, text = (x[keep] for x in (first, last, size, number, text))
        near = halves_of_words[last] - halves_of_words[first] >= 2 * NEAR_WORDS
        a, b, n = first[near], last[near], size[near]
        halves = np.column_stack([
            words.whole(a, a + n // 2), words.whole(a, a + (n + 1) // 2),
            words.whole(b - n // 2, b) ^ np.uint64(1), words.whole(b - (n + 1) // 2, b) ^ np.uint64(1)])
        offsets = np.concatenate(([0], np.cumsum(near * 4)))
        yield pa.RecordBatch.from_arrays([
            *(batch.column(c).take(pa.array(text)) for c in ("place", "key")), pa.array(number.astype(np.int32)),
            pa.array(words.whole(first, last).view(np.int64)),
            pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(halves.ravel().view(np.int64)))],
            ["place", "key", "line", "hash", "halves"])


def _texts_of_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        found = []
        for text, wanted in zip(batch.column("text").to_pylist(), batch.column("lines").to_pylist()):
            lines = text.split("\n")
            found += [(x["hash"], lines[x["line"]]) for x in wanted]
        yield pa.RecordBatch.from_arrays([pa.array([h for h, _ in found], pa.int64()),
                                          pa.array([t for _, t in found], pa.string())], ["hash", "words"])


def _deletions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each line: itself, and itself without each word, with and without the word's place."""
    for batch in slices(batches, "words", 1 << 20):
        texts = Texts(batch.column("words"))
        start, end, text, _ = texts.units()
        words = Sequences(span_hashes(texts.data, start, end, LOWER))
        size = np.bincount(text, minlength=texts.n)
        last = np.cumsum(size)
        first = last - size
        one = np.arange(len(text))
        shorter = words.without(first[text], last[text], one)
        changed = mix(shorter + (one - first[text]).astype(np.uint64) + np.uint64(1))
        keys = np.concatenate((changed, shorter, words.whole(first, last)))
        kinds = np.repeat(np.array([CHANGED, SHORTENED, ENTIRE], np.int32), (len(text), len(text), texts.n))
        owner = pa.array(np.concatenate((text, text, np.arange(texts.n))))
        for a in range(0, len(keys), 1 << 16):
            part = slice(a, a + (1 << 16))
            yield pa.RecordBatch.from_arrays([
                pa.array(keys[part].view(np.int64)), pa.array(kinds[part]),
                batch.column("rank").take(owner[part])], ["variant", "kind", "rank"])


def within_one_edit(a: list[str], b: list[str]) -> bool:
    """Whether changing, adding or removing at most one word turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return len(b) - len(a) <= 1 and a[same + (len(a) == len(b)):] == b[same + 1:]


def _verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def words(line: str) -> list[bytes]:
        return [w.encode().lower() for w in UNIT.findall(line)]        # of bytes: folds ASCII only

    for batch in batches:
        near = [within_one_edit(words(a), words(b)) for a, b in zip(*(batch.column(c).to_pylist() for c in ("words", "other")))]
        yield pa.RecordBatch.from_arrays([batch.column("hash").filter(pa.array(near, pa.bool_()))], ["hash"])


def likely_in(keys: DataFrame, rows: DataFrame) -> DataFrame:
    """Rows whose long ``_key`` may be one of ``keys``, so that few others are shuffled to a join.

    The keys' lowest bits are marked in a bitmap of 4 MB whatever their number; the more
    there are, the more other rows pass.
    """
    spot = F.col("_key").bitwiseAND(F.lit(FILTER_BITS - 1))
    parts = keys.groupBy(F.shiftright(spot, 15).alias("part")).agg(
        F.bitmap_construct_agg(spot.bitwiseAND(F.lit(32767))).alias("bits")).collect()
    bits = np.zeros((FILTER_BITS >> 15, 4096), np.uint8)
    for row in parts:
        bits[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    bits = bits.ravel()

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column("_key").to_numpy() & (FILTER_BITS - 1)
            yield batch.filter(pa.array(bits[at >> 3] >> (at & 7).astype(np.uint8) & 1 == 1))

    return rows.mapInArrow(choose, rows.schema)


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        texts = batch.column("text").to_pylist()
        for i, gone in enumerate(batch.column("dropped").to_pylist()):
            if gone:
                gone = set(gone)
                texts[i] = "\n".join(x for k, x in enumerate(texts[i].split("\n")) if k not in gone)
        at = batch.schema.get_field_index("text")
        yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))


def dedup_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without lines that an earlier line equals or nearly equals; adds ``dropped``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are kept, and one named
    ``dropped`` is replaced by the numbers (from 0) of the lines removed. Lines come in
    order of doc_id (null last), then of their place in the text; case and white space
    between words do not count. A line goes if any earlier line is equal, or, if
    both have ``NEAR_WORDS`` words or more, within one word's edit, even if that line goes
    too. Lines without any word stay. Rows equal in doc_id and text are one document, of which
    every copy keeps the same lines. Null texts stay null, and no row is removed.
    """
    docs = docs.drop("dropped", "_key")
    key = F.xxhash64("doc_id", "text")
    place = F.struct(F.col("doc_id").isNull().alias("none"), F.col("doc_id").alias("id"))
    kind = f"struct<none:boolean,id:{docs.schema['doc_id'].dataType.simpleString()}>"
    lines = written(docs.select(place.alias("place"), key.alias("key"), "text").mapInArrow(
        _lines, f"place {kind}, key long, line int, hash long, halves array<long>"), "lines").select(
        "key", "line", "hash", "halves", F.struct("place", "key", "line").alias("at"))
    first = written(lines.groupBy("hash").agg(F.min("at").alias("first"), F.first("halves").alias("halves")), "first-lines")

    halves = first.select("hash", F.explode(F.array_distinct("halves")).alias("half"))
    shared = halves.groupBy("half").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("half")
    chosen = first.join(halves.join(shared, "half", "left_semi").select("hash").distinct(), "hash", "left_semi")
    wanted = written(chosen.groupBy(F.col("first.key").alias("_key")).agg(
        F.collect_list(F.struct(F.col("first.line").alias("line"), "hash")).alias("lines")), "wanted-lines")
    texts = likely_in(wanted.select("_key"), docs.select(key.alias("_key"), "text")).join(wanted, "_key").select(
        "text", "lines").mapInArrow(_texts_of_lines, "hash long, words string").dropDuplicates(["hash"])
    # Sorted rows get rising numbers, which stand for the lines and their order from here on.
    chosen = written(texts.join(first.select("hash", "first"), "hash").sort("first").select(
        "hash", "words", F.monotonically_increasing_id().alias("rank")), "lines-with-neighbours")

    variants = chosen.select("words", "rank").mapInArrow(_deletions, "variant long, kind int, rank long")
    least = variants.groupBy("variant").agg(*(F.min(F.when(F.col("kind") == k, F.col("rank"))).alias(f"least{k}")
                                              for k in (CHANGED, SHORTENED, ENTIRE)), F.count(F.lit(1)).alias("n")).where("n > 1")
    earlier = F.when(F.col("kind") == CHANGED, F.col(f"least{CHANGED}")).when(
        F.col("kind") == SHORTENED, F.col(f"least{ENTIRE}")).otherwise(F.col(f"least{SHORTENED}"))
    matched = variants.join(least, "variant").withColumn("earlier", earlier).where("earlier < rank").groupBy("rank").agg(
        F.min("earlier").alias("earlier"))
    near = matched.join(chosen, "rank").join(
        chosen.select(F.col("rank").alias("earlier"), F.col("words").alias("other")), "earlier").select(
        "hash", "words", "other").mapInArrow(_verified, "hash long").withColumn("near", F.lit(True))

    fate = first.select("hash", "first").join(near, "hash", "left")
    dropped = written(lines.select("key", "line", "hash", "at").join(fate, "hash").where("near or at <> first").select(
        F.col("key").alias("_key"), "line").distinct().groupBy("_key").agg(F.sort_array(F.collect_list("line")).alias("dropped")),
        "dropped-lines")
    found = docs.withColumn("_key", key).join(dropped, "_key", "left").drop("_key").withColumn(
        "dropped", F.coalesce("dropped", F.array().cast("array<int>")))
    return found.mapInArrow(_without, found.schema)
