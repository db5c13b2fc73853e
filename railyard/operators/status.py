"""Per-feed status ledger: the first failure that applies to a feed, else success.

A Spark job has no per-feed ``try``: every failure is derived as data from
per-feed facts (what was landed, what the headers declare, what rows exist).
Each fact is a table with one row per feed, so all of them are broadcast and
joined on the feed id without shuffling the feed tables by feed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railyard import config
from railyard.operators.cleaning import per_feed
from railyard.operators.ingest import feed_discovery, readable_archives, required_columns, required_files


def manifest_map(manifest: DataFrame) -> DataFrame:
    """(dataset_id, tables): readable feed tables → declared columns, one row per feed."""
    return per_feed(manifest.where("readable").groupBy("dataset_id").agg(
        F.map_from_entries(F.collect_list(F.struct("table_name", "columns"))).alias("tables")))


def declares(table: str, column: str) -> Column:
    """Whether the feed's ``table`` header declares ``column`` (false when the table is absent)."""
    return F.coalesce(F.array_contains(F.try_element_at(F.col("tables"), F.lit(table)), column), F.lit(False))


def _feeds_of(df: DataFrame, name: str) -> DataFrame:
    return per_feed(df.select("dataset_id").distinct().withColumn(name, F.lit(True)))


def feed_status(archives: DataFrame, picked: DataFrame, manifest: DataFrame, stops: DataFrame,
                calendar: DataFrame, calendar_dates: DataFrame, services: DataFrame,
                peak_feeds: DataFrame, listed: DataFrame | None = None,
                service_date: str = config.DEFAULT_SERVICE_DATE) -> DataFrame:
    """One (dataset_id, result) per landed or listed feed.

    ``picked`` are the wanted archive members, ``services`` the active services
    of the date, ``peak_feeds`` the feeds with peak calls, ``listed`` the
    catalogue's resource ids as text (optional).
    """
    day = config.weekday_of(service_date)
    landed = feed_discovery(archives).select("dataset_id").distinct()
    universe = landed if listed is None else landed.unionByName(listed.select("dataset_id")).distinct()
    facts = [
        _feeds_of(landed, "is_landed"),
        _feeds_of(readable_archives(archives), "is_zip"),
        _feeds_of(picked, "has_members"),
        per_feed(required_files(archives, picked)),
        _feeds_of(required_columns(picked), "bad_schema"),
        _feeds_of(stops.where(F.col("stop_id").isNotNull()), "has_stops"),
        _feeds_of(calendar, "calendar_rows"),
        _feeds_of(calendar_dates, "dates_rows"),
        _feeds_of(calendar_dates.where(F.col("date") == service_date), "dates_on_day"),
        _feeds_of(services, "has_services"),
        _feeds_of(peak_feeds, "has_peak"),
        manifest_map(manifest),
    ]
    f = reduce(lambda acc, t: acc.join(t, "dataset_id", "left"), facts, universe)

    def flag(name):
        return F.coalesce(F.col(name), F.lit(False))

    calendar_broken = flag("calendar_rows") & declares("calendar", day) & (
        ~declares("calendar", "service_id") | ~declares("calendar", "start_date")
        | ~declares("calendar", "end_date"))
    dates_broken = flag("dates_rows") & (
        ~declares("calendar_dates", "date")
        | (flag("dates_on_day") & (~declares("calendar_dates", "service_id")
                                   | ~declares("calendar_dates", "exception_type"))))
    later_broken = (~declares("trips", "service_id") | ~declares("routes", "route_type")
                    | ~(declares("routes", "route_short_name") | declares("routes", "route_long_name"))
                    | ~declares("stops", "stop_name") | ~declares("stops", "stop_lat")
                    | ~declares("stops", "stop_lon")
                    | (~declares("stop_times", "stop_sequence") & flag("has_peak")))
    result = (F.when(~flag("is_landed"), F.lit(config.STATUS_NOT_FOUND))
              .when(~flag("is_zip") | ~flag("has_members"), F.lit(config.STATUS_FAILED_EXTRACT))
              .when(F.col("missing").isNotNull(), F.concat(F.lit(config.STATUS_MISSING), F.col("missing")))
              .when(flag("bad_schema"), F.lit(config.STATUS_INVALID_SCHEMA))
              .when(~flag("has_stops"), F.lit(config.STATUS_NO_STOPS))
              .when(calendar_broken | dates_broken, F.lit(config.STATUS_PROCESSING_ERROR))
              .when(~flag("has_services"), F.lit(config.STATUS_NO_SERVICES))
              .when(later_broken, F.lit(config.STATUS_PROCESSING_ERROR))
              .otherwise(F.lit(config.STATUS_SUCCESS)))
    return f.select("dataset_id", result.alias("result"))


VALIDATED_EXCLUDED = (config.STATUS_NOT_FOUND, config.STATUS_FAILED_EXTRACT, config.STATUS_INVALID_SCHEMA)


def validated_feeds(status: DataFrame) -> DataFrame:
    """Feeds that passed file and column validation (later failures included)."""
    r = F.col("result")
    return status.where(~r.isin(*VALIDATED_EXCLUDED) & ~r.startswith(config.STATUS_MISSING))
