"""Per-table cleaning of parsed feeds: quotes, id namespaces, keys, defaults, types.

Defaults that depend on whether a feed's file declares a column read the
manifest.  The manifest has one row per feed and table, so joining it on the
feed id alone is broadcast: a shuffle on the feed id would send a large feed's
rows to a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from railyard.functions.text import strip_quotes as _strip
from railyard.functions.values import blank_to_null, plain_int, prefixed, yyyymmdd_date
from railyard.sources.tables import FEED_COLUMNS, Feeds

# Ids that get a feed prefix, per table.
ID_COLUMNS = {
    "stops": ("stop_id", "parent_station"),
    "routes": ("route_id", "agency_id"),
    "trips": ("trip_id", "route_id", "service_id"),
    "stop_times": ("trip_id", "stop_id"),
    "agency": ("agency_id",),
    "calendar": ("service_id",),
    "calendar_dates": ("service_id",),
}


#: Rows of a large table that one task is given to sort or aggregate.
ROWS_PER_TASK = 1_000_000


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Deal the rows of a large table to tasks by ``keys``, in as many parts as keep the memory of each task bounded.

    Stop times hardly repeat, so combining them before the shuffle only fills the memory of the tasks that read them.
    The number of parts is fixed as soon as every core has one: left to Spark, parts are merged by their compressed
    size, and rows of timetables compress so well that a task would get many times more of them.
    """
    parts = -(-df.count() // ROWS_PER_TASK)
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(parts, *keys) if parts > cores else df.repartition(*keys)


def per_feed(df: DataFrame) -> DataFrame:
    """Mark a per-feed table (one row per feed) for broadcast: its size is bounded by the feed count."""
    return F.broadcast(df)


def column_flags(manifest: DataFrame, table: str, columns) -> DataFrame:
    """(dataset_id, has_<column>...) for the feeds whose ``table`` header is readable."""
    m = manifest.where((F.col("table_name") == table) & F.col("readable"))
    return per_feed(m.select("dataset_id", *[
        F.array_contains("columns", c).alias(f"has_{c}") for c in columns]))


def strip_quotes(df: DataFrame, keep=("dataset_id",)) -> DataFrame:
    """Remove every '"' from every text cell; nothing else changes."""
    return df.select(*[
        _strip(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.StringType) and f.name not in keep else F.col(f.name)
        for f in df.schema.fields])


def clean_feeds(feeds: Feeds) -> Feeds:
    """All feed tables with '"' removed from every cell."""
    return feeds.with_tables(**{t: strip_quotes(feeds.table(t)) for t in FEED_COLUMNS})


def namespace_ids(df: DataFrame, table: str) -> DataFrame:
    """Prefix every id of ``table`` with its feed id; NULL and '' stay NULL."""
    ids = [c for c in ID_COLUMNS[table] if c in df.columns]
    return df.withColumns({c: prefixed(F.col("dataset_id"), F.col(c)) for c in ids})


def drop_null_keys(df: DataFrame, table: str) -> DataFrame:
    """Drop rows lacking the key they need; an empty string counts as NULL.

    Stops need stop_id, routes route_id, stop times trip_id, and trips a trip or a route id.
    """
    def present(c):
        return blank_to_null(F.col(c)).isNotNull()

    if table == "trips":
        return df.where(present("trip_id") | present("route_id"))
    key = {"stops": "stop_id", "routes": "route_id", "stop_times": "trip_id"}.get(table)
    return df.where(present(key)) if key else df


def distinct_rows(df: DataFrame) -> DataFrame:
    """Whole-row distinct, leaving out the line number.

    Stop times are dealt by trip: the calls of a trip look alike, so side by side they compress to a fraction of what
    scattered rows take.  A feed may lack trip ids altogether; such rows are dealt by all their cells.
    """
    rows = df.drop("row_no")
    if "trip_id" not in rows.columns:
        return spread(rows, *rows.columns).distinct()
    named, nameless = rows.where(F.col("trip_id") != ""), rows.where("trip_id IS NULL OR trip_id = ''")
    return spread(named, "dataset_id", "trip_id").distinct().unionByName(nameless.distinct())


def first_per_key(df: DataFrame, keys, order: str = "row_no") -> DataFrame:
    """One row per key: the one with the smallest ``order`` (file order).

    Written as a min over a struct so the pick is combined map-side before the
    shuffle, which a hot key would otherwise overload.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys and c != order]
    best = df.groupBy(*keys).agg(F.min(F.struct(order, *rest)).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in [order, *rest]]).select(*df.columns)


def stop_defaults(stops: DataFrame) -> DataFrame:
    """location_type '0' when NULL or empty; parent_station NULL when absent or empty."""
    return stops.withColumns({
        "location_type": F.coalesce(blank_to_null(F.col("location_type")), F.lit("0")),
        "parent_station": blank_to_null(F.col("parent_station")),
    })


def route_name_fallback(routes: DataFrame, manifest: DataFrame) -> DataFrame:
    """Fill a route's names from each other; feeds with neither name column drop out.

    A missing long-name column copies the short name and a missing short-name
    column copies the long name; then a NULL or empty short name takes the long name.
    """
    flags = column_flags(manifest, "routes", ["route_short_name", "route_long_name"])
    r = routes.join(flags, "dataset_id").where(F.col("has_route_short_name") | F.col("has_route_long_name"))
    short0 = F.when(F.col("has_route_short_name"), F.col("route_short_name")).otherwise(F.col("route_long_name"))
    long0 = F.when(F.col("has_route_long_name"), F.col("route_long_name")).otherwise(F.col("route_short_name"))
    r = r.withColumns({"route_short_name": short0, "route_long_name": long0})
    r = r.withColumn("route_short_name",
                     F.coalesce(blank_to_null(F.col("route_short_name")), F.col("route_long_name")))
    return r.drop("has_route_short_name", "has_route_long_name")


def agency_defaults(agency: DataFrame, routes: DataFrame, manifest: DataFrame) -> DataFrame:
    """Every routed feed's agencies, with a placeholder for feeds that list none.

    agency_id is '' when the agency header lacks it (a header that cannot be
    read declares nothing); the placeholder has row_no NULL, agency_id '' and
    NULL name and language.
    """
    feeds = routes.select("dataset_id").distinct()
    flags = column_flags(manifest, "agency", ["agency_id"])
    listed = (agency.join(feeds, "dataset_id", "left_semi").join(flags, "dataset_id", "left")
              .select("dataset_id", "row_no",
                      F.when(F.coalesce(F.col("has_agency_id"), F.lit(False)), F.col("agency_id"))
                      .otherwise(F.lit("")).alias("agency_id"),
                      "agency_name", "agency_lang"))
    placeholder = (feeds.join(agency.select("dataset_id"), "dataset_id", "left_anti")
                   .select("dataset_id", F.lit(None).cast("long").alias("row_no"),
                           F.lit("").alias("agency_id"), F.lit(None).cast("string").alias("agency_name"),
                           F.lit(None).cast("string").alias("agency_lang")))
    return listed.unionByName(placeholder)


def routes_with_agency(routes: DataFrame, agencies: DataFrame, manifest: DataFrame) -> DataFrame:
    """Routes of feeds whose routes header lacks agency_id take the feed's first agency id."""
    flags = column_flags(manifest, "routes", ["agency_id"])
    first = per_feed(agencies.groupBy("dataset_id").agg(
        F.min(F.struct(F.coalesce(F.col("row_no"), F.lit(2 ** 63 - 1)).alias("o"),
                       F.col("agency_id").alias("a"))).alias("first")))
    r = routes.join(flags, "dataset_id", "left").join(first, "dataset_id", "left")
    return (r.withColumn("agency_id",
                         F.when(F.coalesce(F.col("has_agency_id"), F.lit(False)), F.col("agency_id"))
                         .otherwise(F.col("first.a")))
            .drop("has_agency_id", "first"))


def stop_time_defaults(stop_times: DataFrame) -> DataFrame:
    """Used columns of stop times with a trip id, distinct, then pickup/drop-off NULL → '0'.

    The distinct comes first, so two calls differing only by NULL and '0' both stay.
    """
    cols = ["dataset_id", "trip_id", "arrival_time", "stop_id", "stop_sequence", "pickup_type",
            "drop_off_type"]
    return (spread(stop_times.select(*cols), *cols).where(F.col("trip_id").isNotNull()).distinct()
            .fillna("0", subset=["pickup_type", "drop_off_type"]))


def typed_calendar(calendar: DataFrame) -> DataFrame:
    """Weekday flags as integers, bounds as dates; unparseable values become NULL."""
    days = ["monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday"]
    out = calendar.withColumns({d: plain_int(F.col(d)) for d in days})
    out = out.withColumns({c: yyyymmdd_date(F.col(c)) for c in ("start_date", "end_date")})
    return out.select("dataset_id", "row_no", "service_id", *days, "start_date", "end_date")


def typed_table(df: DataFrame, table: str) -> DataFrame:
    """Typed view of any feed table: dates, integer codes and coordinates converted."""
    from railyard.functions.values import plain_number

    kinds = {
        "date": ("start_date", "end_date", "date"),
        "int": ("monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday",
                "exception_type", "location_type", "wheelchair_boarding", "route_type",
                "direction_id", "stop_sequence", "pickup_type", "drop_off_type"),
        "double": ("stop_lat", "stop_lon", "shape_dist_traveled"),
    }
    conv = {"date": yyyymmdd_date, "int": plain_int, "double": plain_number}
    out = {}
    for kind, cols in kinds.items():
        for c in cols:
            if c in df.columns and c in FEED_COLUMNS.get(table, ()):
                out[c] = conv[kind](F.col(c))
    return df.withColumns(out)
