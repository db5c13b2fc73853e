"""Earliest arrivals by timetable: how far a traveller gets from one station of each feed.

Arrivals spread in rounds, one ride each: whoever reached a station boards any later call there, rides on, and may
leave at each following call.  Only stations that were reached earlier than before can make a difference in the
next round, so a round reads the calls at those stations and the trips that leave from them, and the rounds end
when no arrival gets earlier.  Everything is keyed by feed and trip or feed and station, so one very large feed is
spread over all tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railyard.functions.values import time_seconds, whole_number
from railyard.operators.cleaning import ROWS_PER_TASK
from railyard.operators.network import is_peak
from railyard.storage import bucketed, checkpointed

#: The GTFS code of calls at which one may not board (pickup) or leave (drop-off).
NOT_AVAILABLE = "1"


def busiest_stations(calls: DataFrame) -> DataFrame:
    """The station of each feed with most peak calls, ties to the smallest id: ``dataset_id, station_id``."""
    counted = calls.where("is_peak").groupBy("dataset_id", "station_id").agg(F.count("*").alias("n"))
    best = counted.groupBy("dataset_id").agg(F.min(F.struct(-F.col("n"), "station_id")).alias("best"))
    return best.select("dataset_id", "best.station_id")


def timed_calls(calls: DataFrame) -> DataFrame:
    """Stop calls with their time in seconds and place in the trip as numbers (NULL if unreadable), written out."""
    timed = calls.select("dataset_id", "trip_id", "station_id", whole_number(F.col("stop_sequence")).alias("place"),
                         time_seconds(F.col("arrival_time")).alias("time"), F.coalesce(is_peak(), F.lit(False)).alias("is_peak"),
                         (F.col("pickup_type") != NOT_AVAILABLE).alias("boards"),
                         (F.col("drop_off_type") != NOT_AVAILABLE).alias("leaves"))
    return checkpointed(timed, "timed-calls")


def ride(at_stations: DataFrame, on_trips: DataFrame, reached: DataFrame, parts: int) -> DataFrame:
    """Earliest arrival at each station after one ride from ``reached`` (``dataset_id, station_id, arrival, before``).

    Both tables hold the same calls, stored by station and by trip in ``parts`` parts.  Calls from the station's
    arrival of ``before`` on were boarded when that was found, so only earlier ones are boarded now.
    """
    boarded = (at_stations.where("boards").join(reached, ["dataset_id", "station_id"])
               .where("time >= arrival AND (before IS NULL OR time < before)")
               .select("dataset_id", "trip_id", "place", F.col("time").alias("boarded_at"))
               .repartition(parts, "dataset_id", "trip_id"))
    trips = boarded.select("dataset_id", "trip_id").distinct()
    stations = (on_trips.where("leaves").join(trips, ["dataset_id", "trip_id"], "left_semi")
                .select("dataset_id", "trip_id", "station_id", "place", "time"))
    # Along a trip, the earliest boarding at any earlier place decides whether one can leave at a call.
    earlier = Window.partitionBy("dataset_id", "trip_id").orderBy("place").rangeBetween(Window.unboundedPreceding, -1)
    return (stations.unionByName(boarded, allowMissingColumns=True)
            .withColumn("boarded_at", F.min("boarded_at").over(earlier))
            .where("station_id IS NOT NULL AND boarded_at <= time")
            .groupBy("dataset_id", "station_id").agg(F.min("time").alias("arrival")))


def earliest_arrivals(calls: DataFrame, origins: DataFrame, start: int) -> DataFrame:
    """Travel time in seconds from each feed's origin to every station that can be reached, any number of changes.

    ``calls`` are the timed calls of a day, ``origins`` one station per feed (``dataset_id, station_id``) where the
    traveller is at ``start`` (seconds after midnight).  A change takes no time, and feeds are not connected.
    """
    calls = calls.where(F.col("place").isNotNull() & (F.col("time") >= start)).drop("is_peak")
    origins = checkpointed(origins, "origins")
    reached = checkpointed(origins.select("dataset_id", "station_id", F.lit(start).cast("long").alias("arrival"),
                                          F.lit(None).cast("long").alias("before"), F.lit(True).alias("is_new")), "arrivals")
    parts = max(calls.sparkSession.sparkContext.defaultParallelism, -(-calls.count() // ROWS_PER_TASK))
    # Every round reads all calls, so they are dealt once, not in every round.
    with bucketed(calls, parts, "dataset_id", "station_id") as at_stations, bucketed(calls, parts, "dataset_id", "trip_id") as on_trips:
        while not (latest := reached.where("is_new")).isEmpty():
            after = ride(at_stations, on_trips, latest.drop("is_new"), parts).withColumnRenamed("arrival", "next")
            sooner = F.col("arrival").isNull() | (F.col("next") < F.col("arrival"))
            reached = checkpointed(reached.drop("is_new", "before").join(after, ["dataset_id", "station_id"], "full").select(
                "dataset_id", "station_id", F.least("arrival", "next").alias("arrival"), F.col("arrival").alias("before"),
                F.coalesce(sooner, F.lit(False)).alias("is_new")), "arrivals")
    return (reached.join(origins.withColumnRenamed("station_id", "origin_station_id"), "dataset_id")
            .select("dataset_id", "station_id", "origin_station_id", (F.col("arrival") - start).alias("travel_seconds")))
