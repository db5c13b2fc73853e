"""Length and commercial speed of routes, from drawn shapes and the timetable.

A shape's length is the sum of the distances between successive points.  Points are grouped by feed and shape,
never by feed alone, so the shapes of one very large feed are spread over all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railyard.functions.values import plain_number, time_seconds, whole_number
from railyard.operators.cleaning import first_per_key

EARTH_RADIUS_KM = 6371.0


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Distance on a sphere between two points in degrees (haversine formula)."""
    a = (F.pow(F.sin((F.radians(lat2) - F.radians(lat1)) / 2), 2)
         + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin((F.radians(lon2) - F.radians(lon1)) / 2), 2))
    # Rounding may lift opposite points just above 1; a missing coordinate gives no distance.
    return F.when(a.isNotNull(), F.asin(F.sqrt(F.least(a, F.lit(1.0)))) * (2 * EARTH_RADIUS_KM))


def shape_points(shapes: DataFrame) -> DataFrame:
    """Points with readable coordinates and place, one per place: the first in file order."""
    points = (shapes.select("dataset_id", "row_no", "shape_id", whole_number(F.col("shape_pt_sequence")).alias("place"),
                            plain_number(F.col("shape_pt_lat")).alias("lat"), plain_number(F.col("shape_pt_lon")).alias("lon"))
              .where("shape_id IS NOT NULL AND place IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL"))
    return first_per_key(points, ["dataset_id", "shape_id", "place"]).drop("row_no")


def shape_lengths(shapes: DataFrame) -> DataFrame:
    """``dataset_id, shape_id, length_km`` of every shape with two points or more."""
    along = Window.partitionBy("dataset_id", "shape_id").orderBy("place")
    step = great_circle_km(F.lag("lat").over(along), F.lag("lon").over(along), F.col("lat"), F.col("lon"))
    return (shape_points(shapes).withColumn("step", step)
            .groupBy("dataset_id", "shape_id").agg(F.sum("step").alias("length_km")).where("length_km IS NOT NULL"))


def trip_durations(stop_times: DataFrame) -> DataFrame:
    """Seconds between the earliest and the latest readable arrival of each trip."""
    time = time_seconds(F.col("arrival_time"))
    return (stop_times.where(F.col("trip_id").isNotNull()).groupBy("dataset_id", "trip_id")
            .agg((F.max(time) - F.min(time)).alias("seconds")))


def route_length_speed(shapes: DataFrame, trips_active: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Per route of the day: trips with a drawn shape, the longest of their shapes, and their speed.

    Speed is the summed length over the summed duration of the trips that take any time, NULL if none does.
    """
    keys = ["dataset_id", "route_id", "trip_id", "shape_id"]
    drawn = (trips_active.select(*keys).dropna().distinct()
             .join(shape_lengths(shapes), ["dataset_id", "shape_id"]))
    timed = drawn.join(trip_durations(stop_times.join(drawn.select("dataset_id", "trip_id").distinct(),
                                                      ["dataset_id", "trip_id"], "left_semi")), ["dataset_id", "trip_id"], "left")
    moving = F.col("seconds") > 0
    return timed.groupBy("dataset_id", "route_id").agg(
        F.count("*").alias("n_trips"), F.max("length_km").alias("length_km"),
        (F.sum(F.when(moving, F.col("length_km"))) * 3600 / F.sum(F.when(moving, F.col("seconds")))).alias("speed_kmh"))
