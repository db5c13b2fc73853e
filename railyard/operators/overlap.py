"""How much of a local feed reappears inside the regional aggregate that contains it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railyard import config
from railyard.functions.values import grid_cell, plain_number
from railyard.operators.ingest import feed_discovery


def aggregate_overlap(matches: DataFrame, picks: DataFrame, stations: DataFrame, archives: DataFrame,
                      decimals: int = config.GRID_DECIMALS) -> DataFrame:
    """Per (local feed, aggregate feed) pair: the local feed's station-line rows, how many of
    them the aggregate also has (same reduced name, short name, label and station cell),
    and the share.

    The comparison is an equi-join on the full key, after the aggregate side is
    reduced to distinct keys, so repeated rows never multiply matches.
    """
    cells = stations.select("dataset_id", "station_id",
                            grid_cell(plain_number(F.col("station_lat")), decimals).alias("cla"),
                            grid_cell(plain_number(F.col("station_lon")), decimals).alias("clo"))
    keyed = picks.join(cells, ["dataset_id", "station_id"], "left")
    key = ["stop_name_red", "route_short_name", "label", "cla", "clo"]
    pairs = (matches.where(F.col("agregat_resources_id").isNotNull())
             .select("resources_id", "agregat_resources_id").distinct()
             .select("resources_id", "agregat_resources_id",
                     F.col("resources_id").cast("string").alias("local_id"),
                     F.col("agregat_resources_id").cast("string").alias("agg_id")))
    landed = feed_discovery(archives).select("dataset_id").distinct()
    pairs = (pairs.join(landed.withColumnRenamed("dataset_id", "local_id"), "local_id", "left_semi")
             .join(landed.withColumnRenamed("dataset_id", "agg_id"), "agg_id", "left_semi"))
    # A landed feed without service on the date has no rows and still makes a pair.
    local = pairs.join(keyed.withColumnRenamed("dataset_id", "local_id"), "local_id")
    in_pairs = keyed.join(pairs.select(F.col("agg_id").alias("dataset_id")).distinct(), "dataset_id", "left_semi")
    agg_keys = (in_pairs.select(F.col("dataset_id").alias("agg_id"), *key).distinct()
                .withColumn("shared", F.lit(True)))
    joined = local.join(agg_keys, ["agg_id", *key], "left")
    counts = joined.groupBy("resources_id", "agregat_resources_id").agg(
        F.count("*").alias("n_rows"), F.count_if(F.col("shared").isNotNull()).alias("n_shared"))
    return (pairs.select("resources_id", "agregat_resources_id")
            .join(counts, ["resources_id", "agregat_resources_id"], "left")
            .select("resources_id", "agregat_resources_id",
                    F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
                    F.coalesce("n_shared", F.lit(0)).alias("n_shared"))
            .withColumn("share", F.when(F.col("n_rows") > 0, F.col("n_shared") / F.col("n_rows"))))
