"""Approximate national indicators over the station × route table.

Both use Spark's mergeable sketches (HyperLogLog++ and the Greenwald-Khanna
quantile summary), so each task summarises its rows and only the small
sketches are shuffled, whatever the size of a mode's group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railyard import config
from railyard.functions.values import grid_cell


def approx_distinct_stations(rows: DataFrame, rsd: float = 0.01,
                             decimals: int = config.GRID_DECIMALS) -> DataFrame:
    """Estimated distinct physical stations (reduced name, grid cell) per mode label."""
    station = F.struct("stop_name_red", grid_cell(F.col("latitude"), decimals).alias("la"),
                       grid_cell(F.col("longitude"), decimals).alias("lo"))
    return rows.groupBy("route_type").agg(F.approx_count_distinct(station, rsd).alias("n_stations"))


def approx_peak_quantiles(rows: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Row count, approximate median and 90th percentile of peak frequency per mode label."""
    q = F.percentile_approx("freq_ppm_max", [0.5, 0.9], accuracy)
    return (rows.groupBy("route_type").agg(F.count("*").alias("n_rows"), q.alias("q"))
            .select("route_type", "n_rows", F.col("q")[0].cast("long").alias("p50"),
                    F.col("q")[1].cast("long").alias("p90")))
