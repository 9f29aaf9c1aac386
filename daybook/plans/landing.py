"""Landing-folder jobs: what arrived, what is new, and what each file holds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.operators.calendar import market_holidays
from daybook.sources import landing as L
from daybook.sources.feeds import FEEDS
from daybook.sources.splitting import file_records
from daybook.session import materialize, save_once
from daybook.tables import read_table


class LandingScan:
    """A landing listing with its discovery, records, header mapping and contract check.

    Each piece is planned once and shared. With ``reuse`` the files are split once for all
    feeds, and the records saved by feed.
    """

    def __init__(self, landing: DataFrame, holiday_rows: DataFrame, feeds: list[str] | None = None,
                 reuse: bool = True):
        self.landing = landing
        discovered = L.discover(landing, market_holidays(holiday_rows))
        if feeds is not None:
            discovered = discovered.filter(F.col("source_name").isin(list(feeds)))
        self.discovered = materialize(discovered) if reuse else discovered
        scanned = file_records(landing, self.discovered)
        self.scanned = save_once(scanned, "source_name") if reuse else scanned
        mapping = L.header_mapping(self.scanned)
        self.mapping = materialize(mapping) if reuse else mapping
        rejected = L.contract_check(self.discovered, self.scanned, mapping=self.mapping)
        self.rejected = materialize(rejected) if reuse else rejected

    @property
    def accepted_pairs(self) -> DataFrame:
        return self.discovered.join(self.rejected.select("path", "source_name"), ["path", "source_name"],
                                    "left_anti")

    def records(self) -> DataFrame:
        return L.records(self.scanned, self.accepted_pairs)

    def feed_table(self, source_name: str, columns: list[str] | dict[str, str] | None = None) -> DataFrame:
        """Accepted records of one feed, wide, with the file's as-of date and delivery time."""
        columns = columns or FEEDS[source_name].column_names
        wide = L.feed_table(self.records(), self.mapping, source_name, columns)
        facts = self.discovered.filter(F.col("source_name") == source_name).select(
            "path", "data_as_of_date", F.col("modification_time").alias("delivered_at"))
        return wide.join(facts, "path")


def scan_landing(landing: DataFrame, holiday_rows: DataFrame, feeds: list[str] | None = None,
                 reuse: bool = True) -> LandingScan:
    return LandingScan(landing, holiday_rows, feeds, reuse)


def scan(spark: SparkSession, folder: str, feeds: list[str] | None = None) -> LandingScan:
    return scan_landing(read_table(spark, folder, "landing_files"), read_table(spark, folder, "holiday_rows"), feeds)


def current_spec_hashes(ledger: DataFrame) -> DataFrame:
    """Per feed: the spec hash of its newest ledger row (by load time)."""
    return ledger.groupBy("source_name").agg(F.max_by("spec_hash", "loaded_at_utc").alias("spec_hash"))


def pending(discovered: DataFrame, ledger: DataFrame, spec_hashes: DataFrame | None = None) -> DataFrame:
    """Discovered (file, feed) pairs whose identity (feed, signature, spec hash) is not in the ledger.

    A feed with no ledger row and no given hash uses the hash of its current spec.
    """
    spark = discovered.sparkSession
    own = spark.createDataFrame([(s.name, s.spec_hash()) for s in FEEDS.values()],
                                "source_name string, own_hash string")
    hashes = (own.join(spec_hashes if spec_hashes is not None else current_spec_hashes(ledger), "source_name", "left")
              .select("source_name", F.coalesce("spec_hash", "own_hash").alias("spec_hash")))
    candidates = discovered.join(F.broadcast(hashes), "source_name", "left")
    identity = ["source_name", "raw_file_metadata_signature", "spec_hash"]
    new = candidates.join(ledger.select(*identity), identity, "left_anti")
    earlier = ledger.select("source_name", F.col("raw_file_path").alias("path")).distinct() \
        .withColumn("__seen", F.lit(True))
    return (new.join(earlier, ["source_name", "path"], "left")
            .select("path", "source_name", "raw_file_metadata_signature", "spec_hash",
                    F.coalesce(F.col("__seen"), F.lit(False)).alias("is_reload"),
                    "data_as_of_date", "file_name", "modification_time", "date_error"))


def landing_file_discovery(spark: SparkSession, folder: str) -> DataFrame:
    return scan(spark, folder).discovered


def pending_files(spark: SparkSession, folder: str) -> DataFrame:
    found = pending(scan(spark, folder).discovered, read_table(spark, folder, "load_ledger"))
    return found.select("path", "source_name", "raw_file_metadata_signature", "spec_hash", "is_reload")


def content_hashes(landing: DataFrame) -> DataFrame:
    """SHA-256 per file and the smallest other path with the same digest.

    The two smallest paths per digest come from two ``min`` aggregations, combined map-side,
    so a digest shared by a great many copies never gathers its files in one task.
    """
    digests = save_once(landing.select("path", "length", F.sha2(F.col("content"), 256).alias("sha256")))
    first = digests.groupBy("sha256").agg(F.min("path").alias("__first"))
    second = (digests.join(first, "sha256").filter(F.col("path") != F.col("__first"))
              .groupBy("sha256").agg(F.min("path").alias("__second")))
    return (digests.join(first, "sha256").join(second, "sha256", "left")
            .select("path", "length", "sha256",
                    F.when(F.col("path") == F.col("__first"), F.col("__second"))
                    .otherwise(F.col("__first")).alias("duplicate_of")))


def file_content_hashes(spark: SparkSession, folder: str) -> DataFrame:
    return content_hashes(read_table(spark, folder, "landing_files"))


def feed_record_scan(spark: SparkSession, folder: str) -> DataFrame:
    return L.record_fields(scan(spark, folder).records().dropDuplicates(["path", "record_number"]))


def feed_header_mapping(spark: SparkSession, folder: str) -> DataFrame:
    return scan(spark, folder).mapping


def feed_contract_check(spark: SparkSession, folder: str) -> DataFrame:
    return scan(spark, folder).rejected


def schema_evolution(scan_result: LandingScan) -> DataFrame:
    """Per feed: columns in first-seen order over accepted files taken in path order."""
    accepted = scan_result.accepted_pairs.select("path", "source_name")
    cols = scan_result.mapping.join(accepted, ["path", "source_name"], "left_semi")
    first = cols.groupBy("source_name", "column_name").agg(
        F.min(F.struct("path", "position")).alias("first"))
    ordinal = F.row_number().over(Window.partitionBy("source_name").orderBy("first.path", "first.position"))
    return first.select("source_name", "column_name", F.col("first.path").alias("first_path"),
                        ordinal.cast("int").alias("ordinal"))


def bronze_schema_evolution(spark: SparkSession, folder: str) -> DataFrame:
    return schema_evolution(scan(spark, folder))
