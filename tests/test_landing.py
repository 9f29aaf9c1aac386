"""Record reassembly, header mapping and the contract check on small made-up files."""

import datetime as dt
from random import Random

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from daybook.sources import landing as L
from daybook.sources import splitting
from daybook.sources.feeds import FeedSpec, glob_to_regex

# A two-column feed used only by these tests.
PAIRS = {"pairs": FeedSpec("pairs", "TEST_pair_*.txt", (("a", ("A",), None), ("b", ("B", "Bee"), None)))}
HEADER = b'"A"\t"B"\n'
MTIME = dt.datetime(2026, 3, 2, 5, 0, 0)


def listing(spark, files):
    rows = [(f"/landing/{name}", MTIME, len(body), bytearray(body)) for name, body in files.items()]
    return spark.createDataFrame(rows, "path string, modification_time timestamp, length bigint, content binary")


def scan(spark, files):
    landing = listing(spark, files)
    holidays = spark.createDataFrame([], "holiday_date date")
    discovered = L.discover(landing, holidays, PAIRS)
    lines = splitting.file_records(landing, discovered)
    rejected = L.contract_check(discovered, lines, PAIRS)
    accepted = discovered.join(rejected, ["path", "source_name"], "left_anti")
    records = L.records(lines, accepted)
    fields = {(r["path"].split("/")[-1], r["record_number"]): r["fields"] for r in records.collect()}
    reasons = {r["path"].split("/")[-1]: (r["reason"], r["missing_columns"]) for r in rejected.collect()}
    return fields, reasons, discovered, lines


def test_glob_translation():
    assert glob_to_regex("DD_fee_group_table*.txt") == r"^DD_fee_group_table.*\.txt$"


def test_quotes_tabs_and_line_breaks_survive(spark):
    files = {
        "TEST_pair_260302001.txt": HEADER + b'"say "hi" now"\t"x"\n"a\tb"\t"x"\n"one\r\ntwo"\t"x"\r\n',
        "TEST_pair_260302002.txt": HEADER + b'"a"\t"b\nc"\n"d"\t"e"\n',
        "TEST_pair_260302003.txt": HEADER + b'""\t"NA"\n\n"caf\xe9"\t"null"\n',
    }
    fields, reasons, _, _ = scan(spark, files)
    assert reasons == {}
    assert fields[("TEST_pair_260302001.txt", 1)] == ['say "hi" now', "x"]
    assert fields[("TEST_pair_260302001.txt", 2)] == ["a\tb", "x"]
    assert fields[("TEST_pair_260302001.txt", 3)] == ["onetwo", "x"]
    assert fields[("TEST_pair_260302002.txt", 1)] == ["a", "b"]
    assert fields[("TEST_pair_260302002.txt", 2)] == ['c""d', "e"]
    assert fields[("TEST_pair_260302003.txt", 1)] == [None, None]
    assert fields[("TEST_pair_260302003.txt", 2)] == ["café", None]


def test_separators_cut_by_a_line_break_count(spark):
    files = {
        "TEST_pair_260302031.txt": HEADER + b'"x"\n\t"y"\n"p"\t"q"\n',
        "TEST_pair_260302032.txt": HEADER + b'"x"\t\r\n"y"\n"p"\t"q"\n',
    }
    fields, reasons, _, _ = scan(spark, files)
    assert reasons == {}
    for name in files:
        assert [fields[name, n] for n in (1, 2)] == [["x", "y"], ["p", "q"]]


@given(st.integers(1, 4), st.text(alphabet='"\t\n\ra', max_size=60))
def test_records_equal_a_plain_split(width, body):
    """Random text against joining the lines again and again until enough separators are there."""
    header = "\t".join(['"h"'] * width)
    want, text = [], ""
    for line in (x.rstrip("\r") for x in body.split("\n")):
        text += line
        if line and text.count(splitting.SEPARATOR) >= width - 1:
            want.append(text)
            text = ""
    want += [text] if text else []
    assert list(splitting.split_records(f"{header}\n{body}".encode("latin-1"))) == [header, *want]


@given(st.integers(1, 4), st.text(alphabet='"\t\n\ra', max_size=60), st.integers(1, 9))
def test_chunks_agree_on_where_records_end(width, body, size):
    """Every chunk split from the state that the ones before it leave gives the records of the whole file."""
    header = "\t".join(['"h"'] * width)
    content = f"{header}\n{body}".encode("latin-1")
    state, texts, start, open_text = 0, [], 0, ""
    while start < len(content):
        end = content.find(b"\n", start + size - 1) + 1 or len(content)
        lines = splitting.filled_lines(content[start:end])
        found = list(splitting.split_lines(lines, splitting.walk_from(width - 1, state)))
        after, ended = splitting.outcomes(lines, width - 1)
        assert ended[state] == sum(done for _, done in found)
        for text, done in found:
            open_text += text
            if done:
                texts.append(open_text)
                open_text = ""
        state, start = after[state], end
    assert texts + [open_text] * bool(open_text) == list(splitting.split_records(content))


def test_large_files_are_split_in_chunks(spark):
    """Bodies made up of text in which records, lines and separators end anywhere."""
    random = Random(5)
    bodies = ["".join(random.choices('"\t\n\ra\xe9', [5, 5, 2, 1, 3, 1], k=3000)) for _ in range(3)]
    whole = "".join(f'"{i}"\t"line\n{i}"\n' for i in range(400))
    files = {f"TEST_pair_26030204{i}.txt": HEADER + body.encode("latin-1") for i, body in enumerate([*bodies, whole, ""])}
    landing = listing(spark, files)
    discovered = L.discover(landing, spark.createDataFrame([], "holiday_date date"), PAIRS)
    scans = [splitting.file_records(landing, discovered, size) for size in (1 << 20, 200)]
    one, many = ([tuple(r) for r in scan.sort("path", "record_number").collect()] for scan in scans)
    assert one == many and len(one) > 500
    chunks = splitting.chunked_texts(landing.join(discovered.select("path", "source_name"), "path").select(
        "source_name", "path", "content"), 200)
    assert chunks.groupBy("path", "record_number").count().where("count > 1").isEmpty()


def test_rejections_in_order(spark):
    files = {
        "TEST_pair_260302011.txt": HEADER + b'"a"\t"b"\t"c"\n',
        "TEST_pair_260302012.txt": HEADER + b'"a"\t"b"\n"a"\n',
        "TEST_pair_260302013.txt": b'A\tB\n"a"\t"b"\n',
        "TEST_pair_260302014.txt": b'"A"\t"C"\n"a"\t"b"\n',
        "TEST_pair_260302015.txt": b"",
        "TEST_pair_261399016.txt": HEADER,
        "TEST_pair_latest.txt": HEADER + b'"a"\t"b"\n',
        "TEST_pair_260302017.txt": HEADER,
        "TEST_pair_260302018.txt": b'""\t"B"\n',
    }
    fields, reasons, discovered, _ = scan(spark, files)
    assert reasons["TEST_pair_260302011.txt"] == ("TOO_MANY_FIELDS", [])
    assert reasons["TEST_pair_260302012.txt"] == ("SHORT_LAST_RECORD", [])
    assert reasons["TEST_pair_260302013.txt"] == ("UNQUOTED_HEADER", [])
    assert reasons["TEST_pair_260302014.txt"] == ("MISSING_COLUMNS", ["b"])
    assert reasons["TEST_pair_260302015.txt"] == ("EMPTY_HEADER", [])
    assert reasons["TEST_pair_261399016.txt"] == ("BAD_FILE_DATE", [])
    assert reasons["TEST_pair_260302018.txt"] == ("EMPTY_HEADER", [])
    assert "TEST_pair_latest.txt" not in reasons
    assert "TEST_pair_260302017.txt" not in reasons
    assert not any(k[0] == "TEST_pair_260302017.txt" for k in fields)
    dates = {r["file_name"]: (r["file_date"], r["date_error"], r["data_as_of_date"]) for r in discovered.collect()}
    assert dates["TEST_pair_latest.txt"] == (None, False, None)
    assert dates["TEST_pair_261399016.txt"] == (None, True, None)
    assert dates["TEST_pair_260302001.txt" if "TEST_pair_260302001.txt" in dates else "TEST_pair_260302011.txt"][2] \
        == dt.date(2026, 2, 27)


def test_repeated_headers_and_aliases(spark):
    files = {"TEST_pair_260302021.txt": b'"Bee"\t"A"\t"A"\t"Other\xa0"\n"1"\t"2"\t"3"\t"4"\n'}
    landing = listing(spark, files)
    discovered = L.discover(landing, spark.createDataFrame([], "holiday_date date"), PAIRS)
    mapping = L.header_mapping(splitting.file_records(landing, discovered), PAIRS)
    got = [(r["position"], r["header"], r["column_name"], r["is_known"])
           for r in mapping.orderBy("position").collect()]
    assert got == [(1, "Bee", "b", True), (2, "A", "a", True), (3, "A", "A.1", False),
                   (4, "Other ", "Other ", False)]


def test_signature_text(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 3, 2, 5, 42, 0, 45978), ), (dt.datetime(2026, 3, 2, 5, 42),)],
                               "t timestamp")
    got = [r[0] for r in df.select(L.epoch_seconds_text(F.col("t"))).collect()]
    assert got == ["1772430120.045978", "1772430120"]


def test_duplicate_copies(spark):
    from daybook.plans.landing import content_hashes
    files = {"c.txt": b"same", "a.txt": b"same", "b.txt": b"same", "u.txt": b"unique", "e.txt": b""}
    got = {r["path"].split("/")[-1]: (r["duplicate_of"].split("/")[-1] if r["duplicate_of"] else None, r["sha256"])
           for r in content_hashes(listing(spark, files)).collect()}
    assert got["a.txt"][0] == "b.txt"
    assert got["b.txt"][0] == "a.txt"
    assert got["c.txt"][0] == "a.txt"
    assert got["u.txt"][0] is None
    assert got["e.txt"] == (None, "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855")
