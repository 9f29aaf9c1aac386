"""Splitting delivered files into records, large files by many tasks.

Files are Latin-1 and tab-separated, every field in double quotes, one header line. A field
may hold quotes, tabs and line breaks, so a record is lines joined until their text holds as
many separators (quote, tab, quote) as the header.

Where a record ends thus depends on the lines before it. Files of up to ``CHUNK_BYTES`` are
read in order by one task each. A larger file is cut at line ends into chunks, which are dealt
out. What a chunk needs to know of those before it is small: how many separators the open
record holds and whether its end may begin another one. Each chunk reports where every such
state would leave it; following the states from chunk to chunk gives each one its true
start, and then all are split at the same time. Records that run over a chunk's end are joined
from their pieces.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.session import save_once

SEPARATOR = '"\t"'
CHUNK_BYTES = 8 << 20
RECORDS_AT_ONCE = 5000
TAILS = ("", '"', '"\t')      # what the end of a record's text so far can hold of another separator


def filled_lines(content: bytes) -> list[str]:
    """The lines that are not blank, without the returns at their ends."""
    return [x for x in (line.rstrip("\r") for line in content.decode("latin-1").split("\n")) if x]


class Walk:
    """Steps through lines and tells at which of them a record ends.

    ``found`` counts the separators of the open record, ``tail`` is one of ``TAILS``.
    """

    def __init__(self, needed: int, found: int = 0, tail: str = ""):
        self.needed, self.found, self.tail = needed, found, tail

    def ends(self, line: str) -> bool:
        text = self.tail + line
        self.found += text.count(SEPARATOR)
        if self.found >= self.needed:
            self.found, self.tail = 0, ""
            return True
        rest = text.rsplit(SEPARATOR)[-1]
        self.tail = next((t for t in reversed(TAILS) if rest.endswith(t)), "")
        return False

    @property
    def state(self) -> int:
        return self.found * len(TAILS) + TAILS.index(self.tail)


def walk_from(needed: int, state: int) -> Walk:
    return Walk(needed, state // len(TAILS), TAILS[state % len(TAILS)])


def split_lines(lines: list[str], walk: Walk) -> Iterator[tuple[str, bool]]:
    """The text of each record and whether it ended; only the last one may not have."""
    held = []
    for line in lines:
        held.append(line)
        if walk.ends(line):
            yield "".join(held), True
            held = []
    if held:
        yield "".join(held), False


def split_records(content: bytes) -> Iterator[str]:
    """The text of the header line and then of each record, without its line breaks.

    Blank lines are skipped. Only the last record can have too few separators, when the file ends
    inside it; one with too many was closed by a line that held more than were missing.
    """
    lines = filled_lines(content)
    return (text for text, _ in split_lines(lines, Walk(lines[0].count(SEPARATOR) if lines else 0)))


def outcomes(lines: list[str], needed: int) -> tuple[list[int], list[int]]:
    """For every state before these lines: the state after them, and how many records end in them.

    Two walks that end a record at the same line go on alike, so each is followed only until it
    meets an earlier one; mostly that is after a line or two.
    """
    met = {}                         # line at which a record ends: the walk that was there first, its records until then
    after, ended = [], []
    for state in range(max(needed, 1) * len(TAILS)):
        walk, count = walk_from(needed, state), 0
        for at, line in enumerate(lines):
            if walk.ends(line):
                count += 1
                if at in met:
                    other, before = met[at]
                    after.append(after[other])
                    ended.append(count + ended[other] - before)
                    break
                met[at] = state, count
        else:
            after.append(walk.state)
            ended.append(count)
    return after, ended


def _first_line_separators(content: bytes) -> int:
    start = 0
    while start < len(content):
        end = content.find(b"\n", start)
        end = len(content) if end < 0 else end
        line = content[start:end].rstrip(b"\r")
        if line:
            return line.count(SEPARATOR.encode())
        start = end + 1
    return 0


def _table(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)


FILE = ["source_name", "path"]
TEXTS = pa.schema([("source_name", pa.string()), ("path", pa.string()), ("record_number", pa.int64()),
                   ("text", pa.string()), ("needed", pa.int32()), ("chunk", pa.int32())])
TEXT_COLUMNS = "source_name string, path string, record_number bigint, text string, needed int, chunk int"


def _whole_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = []
    for batch in batches:
        for source, path, content in zip(*(batch[c].to_pylist() for c in (*FILE, "content"))):
            needed = _first_line_separators(content)
            for number, text in enumerate(split_records(content)):
                rows.append((source, path, number, text, needed, None))
                if len(rows) == RECORDS_AT_ONCE:
                    yield _table(rows, TEXTS)
                    rows = []
    if rows:
        yield _table(rows, TEXTS)


def _cut(size: int):
    schema = pa.schema([("source_name", pa.string()), ("path", pa.string()), ("chunk", pa.int32()),
                        ("needed", pa.int32()), ("content", pa.binary())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for source, path, content in zip(*(batch[c].to_pylist() for c in (*FILE, "content"))):
                start, chunk = 0, 0
                needed = _first_line_separators(content)
                while start < len(content):
                    end = content.find(b"\n", start + size - 1) + 1 or len(content)
                    yield _table([(source, path, chunk, needed, content[start:end])], schema)
                    start, chunk = end, chunk + 1
    return cut


def _outcomes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = [outcomes(filled_lines(c), n) for c, n in zip(batch["content"], batch["needed"])]
        yield batch[[*FILE, "chunk"]].assign(after=[a for a, _ in found], ended=[e for _, e in found])


def _follow(chunks: pd.DataFrame) -> pd.DataFrame:
    """The state before each chunk of one file, and the number of the record that is open there or starts next."""
    chunks = chunks.sort_values("chunk")
    state, number, starts = 0, 0, []
    for after, ended in zip(chunks["after"], chunks["ended"]):
        starts.append((state, number))
        state, number = after[state], number + ended[state]
    return chunks[[*FILE, "chunk"]].assign(state=[s for s, _ in starts], number=[n for _, n in starts])


def _chunk_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records; those that may lack text from another chunk carry their chunk's number."""
    for batch in batches:
        for row in batch.to_pylist():
            found, rows = split_lines(filled_lines(row["content"]), walk_from(row["needed"], row["state"])), []
            for k, (text, ended) in enumerate(found):
                rows.append((row["source_name"], row["path"], row["number"] + k, text, row["needed"], None if k and ended else row["chunk"]))
                if len(rows) == RECORDS_AT_ONCE:
                    yield _table(rows, TEXTS)
                    rows = []
            if rows:
                yield _table(rows, TEXTS)


def chunked_texts(files: DataFrame, size: int = CHUNK_BYTES) -> DataFrame:
    """The text of every record of ``files`` (source_name, path, content), each file split by many tasks."""
    chunk = "source_name string, path string, chunk int"
    chunks = save_once(files.mapInArrow(_cut(size), f"{chunk}, needed int, content binary").repartition(*FILE, "chunk"))
    starts = chunks.mapInPandas(_outcomes, f"{chunk}, after array<int>, ended array<bigint>").groupBy(FILE).applyInPandas(
        _follow, f"{chunk}, state int, number bigint")
    texts = save_once(chunks.join(starts, [*FILE, "chunk"]).mapInArrow(_chunk_records, TEXT_COLUMNS))
    pieces = texts.where("chunk is not null").groupBy(*FILE, "record_number").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("chunk", "text"))), lambda x: x["text"]), "")
        .alias("text"), F.first("needed").alias("needed"))
    return texts.where("chunk is null").drop("chunk").unionByName(pieces)


def file_records(landing: DataFrame, discovered: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Every record of each (file, feed); number 0 is the header, ``surplus`` the fields beyond its count.

    ``landing`` is a binary file listing. Fields are never trimmed and lose the quotes at both
    ends of the record; an outer character that is not a quote stays, since a line break inside
    the last field can start the next record early.
    """
    files = landing.where("content is not null").select("path", "content").join(
        discovered.select(*FILE), "path").select(*FILE, "content")
    large = F.octet_length("content") > chunk_bytes
    if landing.where(large).isEmpty():
        texts = files.mapInArrow(_whole_files, TEXT_COLUMNS).drop("chunk")
    else:
        texts = files.where(~large).mapInArrow(_whole_files, TEXT_COLUMNS).drop("chunk").unionByName(
            chunked_texts(files.where(large), chunk_bytes))
    fields = F.split("text", SEPARATOR, -1)
    last = F.size(fields) - 1

    def unquoted(field: Column, place: Column) -> Column:
        opened = F.when((place == 0) & field.startswith('"'), F.substring(field, F.lit(2), F.length(field))).otherwise(field)
        return F.when((place == last) & opened.endswith('"'),
                      F.substring(opened, F.lit(1), F.length(opened) - 1)).otherwise(opened)

    quoted = (F.length("text") > 1) & F.col("text").startswith('"') & F.col("text").endswith('"')
    return texts.select(*FILE, "record_number", F.transform(fields, unquoted).alias("fields"),
                        (last - F.col("needed")).alias("surplus"), quoted.alias("is_quoted"))
