"""Landing files: discovery, header mapping and the contract check.

Input is a binary file listing (``path, modification_time, length, content``), as
``spark.read.format("binaryFile")`` returns it, and the records that ``splitting.file_records``
finds in it. Files are quoted and tab-separated, with one header line.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.operators.calendar import file_date, file_date_digits, previous_business_days
from daybook.sources.feeds import FEEDS, NULL_TOKENS, FeedSpec

REJECT_REASONS = ("BAD_FILE_DATE", "EMPTY_HEADER", "UNQUOTED_HEADER", "MISSING_COLUMNS", "TOO_MANY_FIELDS",
                  "SHORT_LAST_RECORD")


def file_name(path: Column) -> Column:
    return F.substring_index(path, "/", -1)


def epoch_seconds_text(ts: Column) -> Column:
    """Epoch seconds as the shortest exact decimal text (no exponent, no trailing zeros)."""
    micros = F.unix_micros(ts).cast("decimal(20,0)")
    exact = (micros / F.lit(1000000)).cast("decimal(26,6)").cast("string")
    return F.regexp_replace(exact, r"\.?0+$", "")


def metadata_signature(name: Column, length: Column, mtime: Column) -> Column:
    """File identity text: name, size and modification time in epoch seconds, joined by '_'."""
    return F.concat_ws("_", name, length.cast("string"), epoch_seconds_text(mtime))


def matching_feeds(name: Column, feeds: Mapping[str, FeedSpec] = FEEDS) -> Column:
    """Array of the feeds whose file-name pattern matches ``name`` (a file may match several)."""
    hits = [F.when(name.rlike(spec.name_regex), F.lit(spec.name)) for spec in feeds.values()]
    return F.filter(F.array(*hits), lambda x: x.isNotNull())


def discover(landing: DataFrame, holidays: DataFrame, feeds: Mapping[str, FeedSpec] = FEEDS) -> DataFrame:
    """One row per (file, matching feed) with file date, date error, as-of date and signature."""
    named = landing.select("path", "length", "modification_time", file_name(F.col("path")).alias("file_name"))
    pairs = named.select("*", F.explode(matching_feeds(F.col("file_name"), feeds)).alias("source_name"))
    dated = pairs.select(
        "*", file_date(F.col("file_name")).alias("file_date"),
        file_date_digits(F.col("file_name")).alias("__digits"))
    dated = dated.withColumn("date_error", F.col("__digits").isNotNull() & F.col("file_date").isNull())
    as_of = previous_business_days(dated.select(F.col("file_date").alias("day")), holidays)
    return (dated.join(as_of.withColumnRenamed("day", "file_date"), "file_date", "left")
            .select("path", "source_name", "file_name", "length", "modification_time", "file_date", "date_error",
                    F.col("previous_business_day").alias("data_as_of_date"),
                    metadata_signature(F.col("file_name"), F.col("length"), F.col("modification_time"))
                    .alias("raw_file_metadata_signature")))


def headers(scanned: DataFrame) -> DataFrame:
    """Per (file, feed): whether the header line is quoted, and its fields."""
    return scanned.filter("record_number = 0").select("path", "source_name", "is_quoted",
                                                      F.col("fields").alias("header_fields"))


def renamed_headers(heads: DataFrame) -> DataFrame:
    """(path, source_name, position, header, renamed): repeats become X, X.1, X.2 from left to right."""
    exploded = heads.select("path", "source_name", F.posexplode("header_fields").alias("p", "header"))
    occurrence = F.row_number().over(Window.partitionBy("path", "source_name", "header").orderBy("p")) - 1
    return exploded.select("path", "source_name", (F.col("p") + 1).alias("position"), "header",
                           F.when(occurrence == 0, F.col("header"))
                           .otherwise(F.concat(F.col("header"), F.lit("."), occurrence.cast("string")))
                           .alias("renamed"))


def alias_table(spark, feeds: Mapping[str, FeedSpec] = FEEDS) -> DataFrame:
    """(source_name, renamed, column_name) for every accepted header text; a fixed-size table."""
    rows = [(spec.name, header, column) for spec in feeds.values() for header, column in spec.aliases]
    return spark.createDataFrame(rows, "source_name string, renamed string, column_name string")


def header_mapping(scanned: DataFrame, feeds: Mapping[str, FeedSpec] = FEEDS) -> DataFrame:
    """(path, source_name, position, header, column_name, is_known) for quoted headers."""
    aliases = alias_table(scanned.sparkSession, feeds).dropDuplicates(["source_name", "renamed"])
    mapped = renamed_headers(headers(scanned).filter("is_quoted")).join(
        F.broadcast(aliases), ["source_name", "renamed"], "left")
    return mapped.select("path", "source_name", "position", "header",
                         F.coalesce(F.col("column_name"), F.col("renamed")).alias("column_name"),
                         F.col("column_name").isNotNull().alias("is_known"))


def contract_check(discovered: DataFrame, scanned: DataFrame, feeds: Mapping[str, FeedSpec] = FEEDS,
                   mapping: DataFrame | None = None) -> DataFrame:
    """Rejected (path, feed) pairs with the first applicable reason and the missing columns."""
    spark = discovered.sparkSession
    mapping = header_mapping(scanned, feeds) if mapping is None else mapping
    widths = scanned.groupBy("path", "source_name").agg(F.max("surplus").alias("most"), F.min("surplus").alias("least"))
    required = spark.createDataFrame([(s.name, s.column_names) for s in feeds.values()],
                                     "source_name string, required array<string>")
    found = mapping.groupBy("path", "source_name").agg(F.collect_set("column_name").alias("found"))
    missing = (discovered.select("path", "source_name").join(F.broadcast(required), "source_name")
               .join(found, ["path", "source_name"], "left")
               .select("path", "source_name",
                       F.array_sort(F.array_except("required", F.coalesce(F.col("found"), F.array().cast(
                           "array<string>")))).alias("missing_columns")))
    facts = (discovered.select("path", "source_name", "date_error")
             .join(headers(scanned), ["path", "source_name"], "left")
             .join(widths, ["path", "source_name"], "left")
             .join(missing, ["path", "source_name"], "left"))
    empty_header = F.col("header_fields").isNull() | F.exists("header_fields", lambda x: x == "")
    reason = (F.when(F.col("date_error"), "BAD_FILE_DATE")
              .when(empty_header, "EMPTY_HEADER")
              .when(~F.col("is_quoted"), "UNQUOTED_HEADER")
              .when(F.size("missing_columns") > 0, "MISSING_COLUMNS")
              .when(F.col("most") > 0, "TOO_MANY_FIELDS")
              .when(F.col("least") < 0, "SHORT_LAST_RECORD"))
    checked = facts.select("path", "source_name", reason.alias("reason"), "missing_columns")
    return (checked.filter(F.col("reason").isNotNull())
            .withColumn("missing_columns",
                        F.when(F.col("reason") == "MISSING_COLUMNS", F.col("missing_columns"))
                        .otherwise(F.array().cast("array<string>"))))


def records(scanned: DataFrame, accepted: DataFrame) -> DataFrame:
    """(path, source_name, record_number, fields) of accepted (file, feed) pairs.

    Null spellings and empty fields become NULL; nothing is trimmed.
    """
    nulled = F.transform("fields", lambda x: F.when((x != "") & ~x.isin(list(NULL_TOKENS)), x))
    return (scanned.filter("record_number > 0").join(accepted, ["path", "source_name"], "left_semi")
            .select("path", "source_name", "record_number", nulled.alias("fields")))


def record_fields(record_rows: DataFrame) -> DataFrame:
    """Long form: one row per (path, record_number, field_number, value)."""
    return record_rows.select("path", "record_number",
                              F.posexplode("fields").alias("p", "value")).select(
        "path", "record_number", (F.col("p") + 1).cast("int").alias("field_number"), "value")


def feed_table(record_rows: DataFrame, mapping: DataFrame, source_name: str,
               columns: list[str] | Mapping[str, str]) -> DataFrame:
    """Wide records of one feed: each requested column taken from its first mapped position.

    ``columns`` may map each column to the name that it gets.
    """
    named = columns if isinstance(columns, Mapping) else {c: c for c in columns}
    layout = (mapping.filter(F.col("source_name") == source_name)
              .groupBy("path").agg(F.sort_array(F.collect_list(F.struct("position", "column_name")))
                                   .alias("layout"))
              .select("path", F.transform("layout", lambda s: s["column_name"]).alias("names")))
    joined = record_rows.filter(F.col("source_name") == source_name).join(layout, "path")

    def pick(c: str) -> Column:
        position = F.array_position(F.col("names"), F.lit(c)).cast("int")
        return F.when(position > 0, F.try_element_at(F.col("fields"), position)).alias(named[c])

    return joined.select("path", "record_number", *[pick(c) for c in named])
