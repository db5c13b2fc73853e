"""Continuous ingest of feed archives as they land.

Archives are read as a stream of listing rows (path, modification_time,
length, head) — from a folder of listing files, or straight from the landing
folder with the ``binaryFile`` source.  Each micro-batch keeps the latest
archive per feed, restricts the parsed feed tables to those feeds, computes
their status and writes their raw tables and ledger rows.

Every write replaces the partitions of the feeds it touches, so a micro-batch
replayed after a restart from the checkpoint rewrites the same partitions:
no feed is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from railyard import config
from railyard.operators.cleaning import per_feed
from railyard.operators.ingest import feed_discovery
from railyard.plans.day import ServiceDay
from railyard.plans.snapshot import write_ledger, write_raw_snapshot
from railyard.sources.tables import ARCHIVES_SCHEMA, FEED_COLUMNS, Feeds


def listing_stream(spark: SparkSession, listing_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Archive listing rows read from Parquet files as they appear, oldest files first."""
    return (spark.readStream.schema(ARCHIVES_SCHEMA)
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(listing_dir))


def landing_stream(spark: SparkSession, landing_root: str, files_per_batch: int = 100) -> DataFrame:
    """Archive listing rows read from the landing folder itself (only files named gtfs.zip)."""
    files = (spark.readStream.format("binaryFile")
             .option("pathGlobFilter", "gtfs.zip")
             .option("recursiveFileLookup", "true")
             .option("maxFilesPerTrigger", files_per_batch)
             .load(landing_root))
    return files.select("path", F.col("modificationTime").alias("modification_time"), "length",
                        F.substring("content", 1, 4).alias("head"))


def latest_per_feed(archives: DataFrame) -> DataFrame:
    """Of the archives in a batch, the most recent one of each feed."""
    found = feed_discovery(archives).select("dataset_id", "path")
    named = archives.join(found, "path")
    best = named.groupBy("dataset_id").agg(F.max(F.struct("modification_time", "path")).alias("m"))
    return named.join(best.select("dataset_id", F.col("m.path").alias("path")), ["dataset_id", "path"],
                      "left_semi").drop("dataset_id")


def feeds_of(feeds: Feeds, archives: DataFrame) -> Feeds:
    """The parsed tables restricted to the feeds of ``archives``, with those archives."""
    ids = per_feed(feed_discovery(archives).select("dataset_id").distinct())
    paths = archives.select(F.col("path").alias("archive_path"))
    tables = {t: feeds.table(t).join(ids, "dataset_id", "left_semi") for t in FEED_COLUMNS}
    members = feeds.members.join(F.broadcast(paths), "archive_path", "left_semi")
    return feeds.with_tables(archives=archives, members=members, **tables)


class ArchiveIngest:
    """foreachBatch handler writing each landed feed's raw tables and ledger row."""

    def __init__(self, feeds: Feeds, snapshot_root: str, service_date: str = config.DEFAULT_SERVICE_DATE,
                 write_tables: bool = True):
        self.feeds = feeds
        self.snapshot_root = snapshot_root
        self.service_date = service_date
        self.write_tables = write_tables

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        archives = latest_per_feed(batch)
        batch_feeds = feeds_of(self.feeds, archives)
        day = ServiceDay(batch_feeds, self.service_date, materialize=False)
        # The batch's ledger rows feed every write below: computed once, kept for the batch.
        status = day.status.persist()
        try:
            if self.write_tables:
                write_raw_snapshot(batch_feeds, status, self.snapshot_root, self.service_date)
            else:
                write_ledger(status, self.snapshot_root, self.service_date)
        finally:
            status.unpersist()


def seed_ledger(listed: DataFrame, snapshot_root: str, service_date: str) -> None:
    """Start the ledger with every listed feed as 'not found' until its archive lands."""
    write_ledger(listed.select("dataset_id").distinct()
                 .withColumn("result", F.lit(config.STATUS_NOT_FOUND)), snapshot_root, service_date)


def start_ingest(stream: DataFrame, feeds: Feeds, snapshot_root: str, checkpoint: str,
                 service_date: str = config.DEFAULT_SERVICE_DATE, write_tables: bool = True,
                 available_now: bool = True) -> StreamingQuery:
    """Start the ingest query; with ``available_now`` it stops once all landed input is consumed."""
    writer = (stream.writeStream.foreachBatch(ArchiveIngest(feeds, snapshot_root, service_date, write_tables))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
