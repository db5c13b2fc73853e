"""Counts of a run: feeds processed and succeeded, rows per feed, feeds matched to an aggregate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def run_summary(status: DataFrame, picks: DataFrame, report: DataFrame) -> DataFrame:
    """One row per feed of the ledger: result, station-route rows before the cross-feed
    steps (0 if none), and whether its catalogue resource lies in a regional aggregate."""
    rows = picks.groupBy("dataset_id").agg(F.count("*").alias("n_rows"))
    matched = (report.where(F.col("agregat_resources_id").isNotNull())
               .select(F.col("resource_transport_id").alias("_rid")).distinct())
    rid = F.col("dataset_id").try_cast("bigint")
    return (status.join(rows, "dataset_id", "left")
            .join(matched, rid == F.col("_rid"), "left")
            .select("dataset_id", "result", F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
                    F.col("_rid").isNotNull().alias("matched")))


def run_totals(summary: DataFrame) -> DataFrame:
    """Totals of a run summary: feeds, successes, rows, matched feeds."""
    return summary.agg(F.count("*").alias("feeds"),
                       F.count_if(F.col("result") == "success").alias("succeeded"),
                       F.sum("n_rows").alias("rows"),
                       F.count_if("matched").alias("matched"))
