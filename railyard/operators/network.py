"""The calls of a service day and the measures taken on them.

``stop_calls`` is the fact table: every stop time of an active trip, with the
station of its stop and its route.  Peak frequency and on-demand flags are
computed from one aggregation of the calls at the grain (feed, station, route,
platform, position); station × route pairs and route flags roll that up, so
the large table is shuffled once for all measures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railyard import config
from railyard.functions.values import arrival_hour
from railyard.operators.cleaning import first_per_key

CALL_COLUMNS = ["dataset_id", "trip_id", "stop_id", "station_id", "route_id", "route_type",
                "route_short_name", "arrival_time", "stop_sequence", "pickup_type", "drop_off_type"]


def first_stops(stops: DataFrame) -> DataFrame:
    """One stop row per (feed, stop_id): the first in file order."""
    return first_per_key(stops.where(F.col("stop_id").isNotNull()), ["dataset_id", "stop_id"])


def parent_station(stops_first: DataFrame) -> DataFrame:
    """Station of each stop: its parent when given (one level only), else itself."""
    parent = F.col("parent_station")
    return stops_first.select(
        "dataset_id", "stop_id",
        F.when(parent.isNotNull() & (parent != ""), parent).otherwise(F.col("stop_id")).alias("station_id"))


def station_attributes(stops_first: DataFrame) -> DataFrame:
    """Every stop with its station's name and coordinates as text; a dangling parent gives NULLs."""
    stations = stops_first.select("dataset_id", F.col("stop_id").alias("station_id"),
                                  F.col("stop_name").alias("station_name"),
                                  F.col("stop_lat").alias("station_lat"),
                                  F.col("stop_lon").alias("station_lon"))
    return parent_station(stops_first).join(stations, ["dataset_id", "station_id"], "left").select(
        "dataset_id", "stop_id", "station_id", "station_name", "station_lat", "station_lon")


def first_routes(routes_named: DataFrame) -> DataFrame:
    """One route row per (feed, route_id): the first in file order."""
    return first_per_key(routes_named.where(F.col("route_id").isNotNull()), ["dataset_id", "route_id"])


def stop_calls(stop_times: DataFrame, trips_active: DataFrame, stations: DataFrame,
               routes_first: DataFrame, with_service: bool = False) -> DataFrame:
    """Stop times of active trips with their station and route, on demand also their service; orphans drop out.

    The trip join comes first because it is the selective one: only calls of
    the day's trips survive it.  Repeated stop-time lines are removed after
    it, on the joined rows (the trips are distinct rows, so this equals
    removing them before), which lets the distinct reuse the join's
    partitioning on (feed, trip) instead of shuffling every stop time twice.
    Trips get their route before that, as they are far fewer than their calls.
    Pickup and drop-off types default to regular after the distinct.
    """
    used = ["dataset_id", "trip_id", "arrival_time", "stop_id", "stop_sequence", "pickup_type", "drop_off_type"]
    trip_cols = [c for c in trips_active.columns if c not in ("dataset_id", "trip_id")]
    routes = routes_first.select("dataset_id", F.col("route_id").alias("_t_route_id"), "route_type", "route_short_name")
    trips = trips_active.where(F.col("trip_id").isNotNull()).select(
        "dataset_id", "trip_id", *[F.col(c).alias(f"_t_{c}") for c in trip_cols]).join(routes, ["dataset_id", "_t_route_id"])
    day_calls = (stop_times.where(F.col("trip_id").isNotNull()).select(*used)
                 .join(trips, ["dataset_id", "trip_id"])
                 .distinct()
                 .fillna("0", subset=["pickup_type", "drop_off_type"])
                 .withColumnRenamed("_t_route_id", "route_id"))
    return (day_calls
            .join(stations.select("dataset_id", "stop_id", "station_id"), ["dataset_id", "stop_id"])
            .select(*CALL_COLUMNS, *[F.col("_t_service_id").alias("service_id")] * with_service))


def is_peak(first_hour: int = config.PEAK_FIRST_HOUR, last_hour: int = config.PEAK_LAST_HOUR):
    """Predicate of a passenger call arriving within the peak hours (no wrap past midnight)."""
    serves = (F.col("pickup_type") == "0") | (F.col("drop_off_type") == "0")
    # As a list of hours: for a range, Spark would work out the hour twice.
    return serves & arrival_hour(F.col("arrival_time")).isin(list(range(first_hour, last_hour + 1)))


def peak_calls(calls: DataFrame, first_hour: int = config.PEAK_FIRST_HOUR,
               last_hour: int = config.PEAK_LAST_HOUR) -> DataFrame:
    """Calls serving passengers in the peak hours, with their arrival hour."""
    return (calls.where(is_peak(first_hour, last_hour))
            .withColumn("hour", arrival_hour(F.col("arrival_time"))))


def peak_counts(peak: DataFrame) -> DataFrame:
    """Peak calls per platform, station, route, route type and position in the trip."""
    return (peak.groupBy("dataset_id", "stop_id", "station_id", "route_id", "route_type", "stop_sequence")
            .agg(F.count("*").alias("n")))


def peak_frequency(counts: DataFrame) -> DataFrame:
    """Largest peak count of each route at each station over platforms and positions."""
    return (counts.groupBy("dataset_id", "station_id", "route_id", "route_type")
            .agg(F.max("n").alias("freq_ppm_max")))


GROUP_KEYS = ["dataset_id", "station_id", "route_id", "stop_id", "stop_sequence"]


def call_groups(calls: DataFrame, first_hour: int = config.PEAK_FIRST_HOUR,
                last_hour: int = config.PEAK_LAST_HOUR) -> DataFrame:
    """Calls aggregated once at (feed, station, route, platform, position), and by service if they carry it.

    Carries the peak count and the on-demand facts of the group, from which
    pairs, frequencies and route flags are all rolled up.
    """
    on_demand = F.col("drop_off_type") == "2"
    return (calls.groupBy(*GROUP_KEYS, *[c for c in calls.columns if c == "service_id"])
            .agg(F.count_if(is_peak(first_hour, last_hour)).alias("n_peak"),
                 F.bool_and(on_demand).alias("all_on_demand"),
                 F.bool_or(on_demand).alias("any_on_demand")))


def groups_of_services(groups: DataFrame, services: DataFrame) -> DataFrame:
    """Call groups of the given services, rolled up from groups by service."""
    return (groups.join(services, ["dataset_id", "service_id"], "left_semi").groupBy(*GROUP_KEYS)
            .agg(F.sum("n_peak").alias("n_peak"), F.bool_and("all_on_demand").alias("all_on_demand"),
                 F.bool_or("any_on_demand").alias("any_on_demand")))


def on_demand_flags(groups: DataFrame) -> DataFrame:
    """Per route: wholly on demand (every call drops off on request) or partly."""
    agg = groups.groupBy("dataset_id", "route_id").agg(
        F.bool_and("all_on_demand").alias("all2"), F.bool_or("any_on_demand").alias("any2"))
    return agg.select("dataset_id", "route_id", F.col("all2").alias("ligne_ad"),
                      (F.col("any2") & ~F.col("all2")).alias("ligne_ad_partiel"))


def station_route_pairs(groups: DataFrame, routes_first: DataFrame) -> DataFrame:
    """One row per (feed, station, route) served on the day, with peak frequency and flags.

    The route type is the route's raw code; frequency is 0 without peak calls.
    """
    pairs = groups.groupBy("dataset_id", "station_id", "route_id").agg(
        F.max("n_peak").alias("freq_ppm_max"))
    types = routes_first.select("dataset_id", "route_id", "route_type")
    return (pairs.join(types, ["dataset_id", "route_id"])
            .join(on_demand_flags(groups), ["dataset_id", "route_id"])
            .select("dataset_id", "station_id", "route_id", "route_type",
                    F.col("freq_ppm_max").cast("long").alias("freq_ppm_max"), "ligne_ad", "ligne_ad_partiel"))


def hourly_calls(calls: DataFrame) -> DataFrame:
    """Calls and distinct routes per station and arrival hour (hours past 23 kept)."""
    return (calls.withColumn("hour", arrival_hour(F.col("arrival_time")))
            .where(F.col("hour").isNotNull())
            .groupBy("dataset_id", "station_id", "hour")
            .agg(F.count("*").alias("n_calls"), F.countDistinct("route_id").alias("n_routes")))
