"""Entry points: each job reads the landed tables under ``root`` and returns a DataFrame.

Every function takes ``(spark, root)`` and optional parameters with defaults
(the service date first).  Jobs that write outputs take an output folder or,
when none is given, use a fresh folder under the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railyard import config
from railyard.functions.text import reduce_stop_name as reduce_name
from railyard.functions.text import title_case as title
from railyard.functions.values import agency_lang as lang
from railyard.functions.values import plain_number, short_id, prefixed
from railyard.operators import catalog as cat
from railyard.operators import classifier, cleaning, clusters, coverage, estimates, ingest, journeys, network, overlap, service, shapes
from railyard.plans import daily
from railyard.plans import report as rep
from railyard.plans import snapshot as snap
from railyard.plans import stop_table, summary
from railyard.plans.day import ServiceDay, service_groups
from railyard.sources import archives, lookups
from railyard.sources.tables import FEED_COLUMNS, load_authorities, load_catalog, load_feeds, read_table
from railyard.storage import checkpointed, fresh_folder
from railyard.streaming import landing

D = config.DEFAULT_SERVICE_DATE


def _listed(spark: SparkSession, root: str) -> DataFrame:
    res = cat.catalog_resources(load_catalog(spark, root))
    return res.select(F.col("resources_id").cast("string").alias("dataset_id")).where("dataset_id IS NOT NULL")


def _day(spark: SparkSession, root: str, service_date: str = D, with_catalog: bool = False) -> ServiceDay:
    listed = _listed(spark, root) if with_catalog else None
    return ServiceDay(load_feeds(spark, root), service_date, listed=listed)


# Feed tables, one at a time ---------------------------------------------------

def strip_quotes(spark, root):
    """Stops with every '"' removed from every cell."""
    return cleaning.strip_quotes(load_feeds(spark, root).stops)


def namespace_ids(spark, root):
    """Trips with trip, route and service ids prefixed by their feed id."""
    trips = cleaning.namespace_ids(load_feeds(spark, root).trips, "trips")
    return trips.select("dataset_id", "row_no", "trip_id", "route_id", "service_id")


def drop_null_keys(spark, root):
    """Trips that have a trip id or a route id."""
    trips = cleaning.drop_null_keys(load_feeds(spark, root).trips, "trips")
    return trips.select("dataset_id", "row_no", "trip_id", "route_id", "service_id")


def distinct_rows(spark, root):
    """Stop times without repeated rows (line numbers ignored)."""
    return cleaning.distinct_rows(load_feeds(spark, root).stop_times)


def first_stop_per_id(spark, root):
    """The first stop row of each stop id of each feed."""
    return network.first_stops(load_feeds(spark, root).stops)


def stop_defaults(spark, root):
    """Stops with default location type and parent station."""
    return cleaning.stop_defaults(load_feeds(spark, root).stops).select(
        "dataset_id", "row_no", "stop_id", "location_type", "parent_station")


def route_name_fallback(spark, root):
    """Routes with short and long names filled from each other."""
    day = _day(spark, root)
    return cleaning.route_name_fallback(day.feeds.routes, day.manifest).select(
        "dataset_id", "row_no", "route_id", "route_short_name", "route_long_name")


def agency_defaults(spark, root):
    """Agencies of routed feeds, with placeholders and default ids."""
    return _day(spark, root).agencies


def stop_time_defaults(spark, root):
    """Used stop-time columns, distinct, pickup and drop-off defaulted to regular."""
    return cleaning.stop_time_defaults(load_feeds(spark, root).stop_times)


def typed_tables(spark, root):
    """The weekly calendar with integer weekday flags and date bounds."""
    return cleaning.typed_calendar(load_feeds(spark, root).calendar)


def stop_coordinates(spark, root):
    """Stop coordinates parsed leniently to doubles."""
    stops = load_feeds(spark, root).stops
    return stops.select("dataset_id", "row_no", plain_number(F.col("stop_lat")).alias("latitude"),
                        plain_number(F.col("stop_lon")).alias("longitude"))


def short_ids(spark, root):
    """Short readable stop ids."""
    s = network.first_stops(load_feeds(spark, root).stops)
    pid = prefixed(F.col("dataset_id"), F.col("stop_id"))
    return s.select("dataset_id", "stop_id",
                    short_id(pid, reduce_name(F.col("stop_name"))).alias("stop_id_red"))


def title_case(spark, root):
    """Display form of each distinct stop name."""
    names = load_feeds(spark, root).stops.where(F.col("stop_name").isNotNull()).select("stop_name").distinct()
    return names.select("stop_name", title(F.col("stop_name")).alias("title"))


def reduce_stop_name(spark, root):
    """Comparable key of each distinct stop name."""
    names = load_feeds(spark, root).stops.select("stop_name").distinct()
    return names.select("stop_name", reduce_name(F.col("stop_name")).alias("stop_name_red"))


def agency_lang(spark, root):
    """Normalised agency language codes."""
    a = load_feeds(spark, root).agency
    return a.select("dataset_id", "row_no", lang(F.col("agency_lang")).alias("agency_lang"))


def feed_counts(spark, root):
    """Stop and route rows per feed before cleaning."""
    f = load_feeds(spark, root)
    s = f.stops.groupBy("dataset_id").agg(F.count("*").alias("n_stops"))
    r = f.routes.groupBy("dataset_id").agg(F.count("*").alias("n_routes"))
    return (s.join(r, "dataset_id", "full")
            .select("dataset_id", F.coalesce("n_stops", F.lit(0)).alias("n_stops"),
                    F.coalesce("n_routes", F.lit(0)).alias("n_routes")))


# Calendar -------------------------------------------------------------------

def weekly_services(spark, root, service_date=D):
    return service.weekly_services(load_feeds(spark, root).calendar, service_date)


def active_services(spark, root, service_date=D):
    return _day(spark, root, service_date).services


def active_trips(spark, root, service_date=D):
    return _day(spark, root, service_date).trips_active


def active_routes(spark, root, service_date=D):
    day = _day(spark, root, service_date)
    return service.active_routes(day.feeds.routes, day.trips_active)


def service_span(spark, root):
    f = load_feeds(spark, root)
    return service.service_span(f.calendar, f.calendar_dates)


def daily_active_trips(spark, root, first_day="20260525", last_day="20260607"):
    f = load_feeds(spark, root)
    return service.daily_active_trips(f.trips, f.calendar, f.calendar_dates, first_day, last_day)


# Stations, calls, measures -----------------------------------------------------

def parent_station(spark, root):
    return _day(spark, root).stations


def station_attributes(spark, root):
    return network.station_attributes(_day(spark, root).stops_first)


def route_agency(spark, root, service_date=D):
    """Active routes of the date with their agency name and language."""
    day = _day(spark, root, service_date)
    active = service.active_routes(day.feeds.routes, day.trips_active).select("dataset_id", "route_id").distinct()
    routes = network.first_routes(day.feeds.routes).join(active, ["dataset_id", "route_id"], "left_semi")
    with_agency = cleaning.routes_with_agency(routes, day.agencies, day.manifest)
    order = F.coalesce(F.col("row_no"), F.lit(2 ** 63 - 1))
    agencies = cleaning.first_per_key(day.agencies.where(F.col("agency_id").isNotNull())
                                      .withColumn("_o", order).drop("row_no"),
                                      ["dataset_id", "agency_id"], order="_o").drop("_o")
    return (with_agency.join(agencies, ["dataset_id", "agency_id"], "left")
            .select("dataset_id", "route_id", "agency_id", "agency_name", "agency_lang"))


def stop_calls(spark, root, service_date=D):
    return _day(spark, root, service_date).calls


def peak_calls(spark, root, service_date=D):
    return network.peak_calls(_day(spark, root, service_date).calls)


def peak_counts(spark, root, service_date=D):
    return network.peak_counts(network.peak_calls(_day(spark, root, service_date).calls))


def peak_frequency(spark, root, service_date=D):
    calls = _day(spark, root, service_date).calls
    return network.peak_frequency(network.peak_counts(network.peak_calls(calls)))


def on_demand_flags(spark, root, service_date=D):
    return network.on_demand_flags(_day(spark, root, service_date).groups)


def station_route_pairs(spark, root, service_date=D):
    return _day(spark, root, service_date).pairs


def hourly_calls(spark, root, service_date=D):
    return network.hourly_calls(_day(spark, root, service_date).calls)


def route_modes(spark, root, service_date=D):
    return _day(spark, root, service_date).modes


def principal_line(spark, root, service_date=D):
    return _day(spark, root, service_date).lines.select(
        "dataset_id", "station_id", "route_id", "route_short_name", "label", "freq_ppm_max")


def station_line_pick(spark, root, service_date=D):
    return _day(spark, root, service_date).picks.select(
        "dataset_id", "station_id", "route_id", "route_short_name", "label", "freq_ppm_max", "stop_name_red")


def rare_mode_relabel(spark, root, service_date=D):
    rows = stop_table.located_picks(_day(spark, root, service_date))
    return rows.select("dataset_id", "station_id", "route_id", "route_type")


_DEDUP_COLUMNS = ["stop_id", "route_id", "dataset_id", "stop_name_red", "route_short_name", "route_type",
                  "agency_id", "latitude", "longitude", "freq_ppm_max"]


def _success_rows(spark, root, service_date):
    day = ServiceDay(cleaning.clean_feeds(load_feeds(spark, root)), service_date)
    ok = day.status.where(F.col("result") == config.STATUS_SUCCESS)
    return stop_table.stop_rows(day, ok)


def dedup_exact(spark, root, service_date=D):
    return stop_table.dedup_exact(_success_rows(spark, root, service_date)).select(*_DEDUP_COLUMNS)


def dedup_identity(spark, root, service_date=D):
    rows = stop_table.dedup_exact(_success_rows(spark, root, service_date))
    return stop_table.dedup_identity(rows).select(*_DEDUP_COLUMNS)


def stop_service_table(spark, root, service_date=D, out_root=None):
    """Flagship: run the service date with all its outputs; return its station × principal route table."""
    out_root = out_root or fresh_folder(spark, "service-day")
    daily.run_service_day(load_feeds(spark, root), None, out_root, service_date)
    return daily.read_output(spark, out_root, "all_stops_data", service_date)


# Ingest and validation --------------------------------------------------------

def feed_table_scan(spark, root):
    """Every data line of the wanted files of the newly landed archives, cells by column name."""
    files = read_table(spark, root, "archive_files")
    ids = ingest.feed_discovery(archives.archive_listing(files)).select("dataset_id", F.col("path").alias("archive_path"))
    return (archives.feed_table_rows(archives.archive_lines(files)).join(ids, "archive_path")
            .select("dataset_id", "archive_path", "table_name", "row_no", "cells"))


def feed_discovery(spark, root):
    return ingest.feed_discovery(load_feeds(spark, root).archives)


def archive_members(spark, root):
    return _day(spark, root).picked


def header_normalize(spark, root):
    return ingest.header_normalize(_day(spark, root).picked)


def table_aliases(spark, root):
    day = _day(spark, root)
    return ingest.table_aliases(day.feeds.archives, day.picked)


def required_files(spark, root):
    day = _day(spark, root)
    return ingest.required_files(day.feeds.archives, day.picked)


def required_columns(spark, root):
    return ingest.required_columns(_day(spark, root).picked)


def feed_status(spark, root, service_date=D, snapshot_root=None):
    """Write the status ledger of every landed or listed feed; return its rows of the date."""
    snapshot_root = snapshot_root or fresh_folder(spark, "ledger")
    snap.write_ledger(_day(spark, root, service_date, with_catalog=True).status, snapshot_root, service_date)
    return snap.read_ledger(spark, snapshot_root, service_date)


# Catalogue ----------------------------------------------------------------------

def catalog_resources(spark, root, service_date=D, out_root=None):
    """Write the catalogue extract of the date and its repeated ids; return the extract."""
    return daily.write_catalog_extract(load_catalog(spark, root), out_root or fresh_folder(spark, "catalogue"), service_date)


def catalog_flags(spark, root):
    return cat.catalog_flags(load_catalog(spark, root))


def catalog_offers(spark, root):
    return cat.catalog_offers(load_catalog(spark, root))


def catalog_duplicate_ids(spark, root):
    return cat.catalog_duplicate_ids(cat.catalog_resources(load_catalog(spark, root)))


def catalog_wide(spark, root, out_root=None):
    """Write the flat catalogue as CSV; return its rows with their nested columns."""
    wide = cat.catalog_wide(load_catalog(spark, root))
    lookups.write_lookup(rep.flatten_nested(wide), f"{out_root or fresh_folder(spark, 'catalogue')}/catalogue_csv")
    return wide


def catalog_distinct_resources(spark, root):
    return cat.catalog_distinct_resources(cat.catalog_wide(load_catalog(spark, root)))


def aggregates_by_title(spark, root):
    rows = cat.aggregates_by_title(cat.catalog_wide(load_catalog(spark, root)))
    return rows.select("catalog_pos", "resource_pos", "dataset_id", "dataset_title", "resource_id")


def region_code(spark, root):
    return coverage.region_code(cat.aggregates_by_title(cat.catalog_wide(load_catalog(spark, root))))


def missing_authorities(spark, root):
    catalog = load_catalog(spark, root)
    regions = coverage.region_code(cat.aggregates_by_title(cat.catalog_wide(catalog)))
    return coverage.missing_authorities(regions, catalog, load_authorities(spark, root))


def missing_by_region(spark, root):
    return coverage.missing_by_region(missing_authorities(spark, root))


def authority_coverage(spark, root, out_root=None):
    """Write the authorities missing from each aggregate as CSV, with counts per region; return them."""
    out_root = out_root or fresh_folder(spark, "audit")
    daily.run_authority_audit(load_catalog(spark, root), load_authorities(spark, root), out_root)
    return daily.read_missing(spark, out_root)


def aggregate_match(spark, root):
    return cat.aggregate_match(cat.catalog_resources(load_catalog(spark, root)))


def fetch_plan(spark, root, extract_date="2026-06-01", redownload=False):
    res = cat.catalog_resources(load_catalog(spark, root), extract_date)
    return cat.fetch_plan(res, load_feeds(spark, root).archives, extract_date, redownload)


def fetch_report(spark, root, extract_date="2026-06-01"):
    res = cat.catalog_resources(load_catalog(spark, root), extract_date)
    return cat.fetch_report(res, load_feeds(spark, root).archives, extract_date)


# Report ---------------------------------------------------------------------------

def agency_names(spark, root):
    day = _day(spark, root)
    return rep.agency_names(day.feeds.agency, day.picked, day.manifest)


def observed_networks(spark, root, service_date=D, out_root=None):
    """Write what was observed of each validated feed on the date, and return it."""
    return daily.write_observed(_day(spark, root, service_date, with_catalog=True), out_root or fresh_folder(spark, "observed"))


def report_dates(spark, root, service_date=D):
    return rep.report_dates(observed_networks(spark, root, service_date))


def catalog_observed(spark, root, service_date=D):
    res = cat.catalog_resources(load_catalog(spark, root), config.iso_date(service_date))
    obs = rep.observed_for(_day(spark, root, service_date, with_catalog=True))
    return rep.catalog_observed(res, obs).select(
        "catalog_pos", "resource_pos", "resources_id", "agency_name", "date_min_observed",
        "date_max_observed", "hors_periode")


def network_report(spark, root, service_date=D, out_root=None):
    """Write the catalogue extract, the observed networks and the report made of them; return the report."""
    out_root = out_root or fresh_folder(spark, "report")
    catalog_resources(spark, root, service_date, out_root)
    observed_networks(spark, root, service_date, out_root)
    return daily.run_network_report(spark, out_root, service_date)


def report_csv_export(spark, root, service_date=D, out_root=None):
    """Write the network report as Parquet and flat CSV; return the CSV as read back."""
    out_root = out_root or fresh_folder(spark, "report")
    network_report(spark, root, service_date, out_root)
    flat = rep.read_report_csv(spark, daily.report_csv_path(out_root, service_date))
    return flat.select("dataset_id", "resource_transport_id", "resource_features", "resource_modes",
                       "covered_area", "offer_ids", "offer_names", "legal_owners", "start_date", "end_date",
                       "agregat_resources_id", "service_dates_valid")


def run_summary(spark, root, service_date=D):
    """Per feed: status, station-route rows before the cross-feed steps, aggregate match."""
    day = _day(spark, root, service_date, with_catalog=True)
    res = cat.catalog_resources(load_catalog(spark, root), config.iso_date(service_date))
    report = rep.network_report(res, rep.observed_for(day))
    return summary.run_summary(day.status, day.picks, report)


# Snapshot and history ---------------------------------------------------------------

def raw_snapshot_load(spark, root, service_date=D, snapshot_root=None):
    """Load every valid landed feed into the raw snapshot; return its stop-times table."""
    snapshot_root = snapshot_root or fresh_folder(spark, "snapshot")
    day = _day(spark, root, service_date)
    snap.write_raw_snapshot(day.feeds, day.status, snapshot_root, service_date)
    return snap.read_snapshot(spark, snapshot_root, "stop_times", service_date).select(
        "dataset_id", "date_extraction", "row_no", *FEED_COLUMNS["stop_times"])


def consolidate_tables(spark, root, service_date=D, snapshot_root=None, out_root=None):
    """Load the raw snapshot, then consolidate each table of the date; return the stops."""
    snapshot_root = snapshot_root or fresh_folder(spark, "snapshot")
    out_root = out_root or fresh_folder(spark, "consolidated")
    day = _day(spark, root, service_date)
    snap.write_raw_snapshot(day.feeds, day.status, snapshot_root, service_date)
    snap.consolidate(spark, snapshot_root, service_date, out_root)
    return snap.read_consolidated(spark, out_root, "stops", service_date)


def landing_update(spark, root, service_date=D, snapshot_root=None):
    """Take in newer archives as they land; return what changed per feed and table.

    A new snapshot starts from the feed tables; an existing one is brought up to date.  The stream's checkpoint lies
    beside the snapshot, so a later call goes on with the archives that landed since.
    """
    snapshot_root = snapshot_root or fresh_folder(spark, "snapshot")
    if not snap.last_version(spark, snapshot_root):
        snap.adopt_tables(load_feeds(spark, root), snapshot_root, service_date)
    before = snap.last_version(spark, snapshot_root)
    landing.start_landing(landing.archive_stream(spark, root), snapshot_root, f"{snapshot_root}/_landing",
                          service_date).awaitTermination()
    return snap.snapshot_changes(spark, snapshot_root, service_date, before)


def results_history_merge(spark, root, earlier_date="20260525", service_date=D, history_root=None):
    """Build a history from two runs, then merge a new run of the later date into it."""
    history_root = history_root or fresh_folder(spark, "history")
    feeds = cleaning.clean_feeds(load_feeds(spark, root))
    by_service = service_groups(feeds, [earlier_date, service_date])
    for d in (earlier_date, service_date, service_date):
        day = ServiceDay(feeds, d, by_service=by_service)
        snap.merge_history(stop_table.stop_service_table(feeds, d, day=day), history_root, d)
    return snap.read_history(spark, history_root, stop_table.OUTPUT_COLUMNS)


# Network-wide indicators --------------------------------------------------------------

def station_clusters(spark, root):
    """The same physical station across all feeds, grouped into clusters."""
    return clusters.station_clusters(network.first_stops(load_feeds(spark, root).stops))


def station_clusters_report(spark, root, service_date=D):
    """Feeds, modes and peak frequency of each physical station, to rank those that feeds repeat."""
    day = _day(spark, root, service_date)
    resources = cat.catalog_resources(load_catalog(spark, root), config.iso_date(service_date))
    aggregates = resources.where("is_agregat").select(F.col("resources_id").cast("string").alias("dataset_id"))
    day.groups
    return clusters.clusters_report(clusters.station_clusters(day.stops_first), day.pairs, day.modes, aggregates)


def approx_distinct_stations(spark, root, service_date=D):
    """Estimated distinct stations served per mode on the date."""
    return estimates.approx_distinct_stations(stop_table.stop_service_table(load_feeds(spark, root), service_date))


def approx_peak_quantiles(spark, root, service_date=D):
    """Approximate median and 90th percentile of peak frequency per mode."""
    return estimates.approx_peak_quantiles(stop_table.stop_service_table(load_feeds(spark, root), service_date))


def aggregate_overlap(spark, root, service_date=D):
    """Share of each local feed's station lines found again in its regional aggregate."""
    day = _day(spark, root, service_date)
    matches = cat.aggregate_match(cat.catalog_resources(load_catalog(spark, root)))
    return overlap.aggregate_overlap(matches, day.picks, day.station_names, day.feeds.archives)


def earliest_arrivals(spark, root, service_date=D, start="07:00:00"):
    """Stations within reach of each feed's busiest station from ``start`` on, with the shortest travel time."""
    calls = journeys.timed_calls(_day(spark, root, service_date).calls)
    hours, minutes, seconds = map(int, start.split(":"))
    return journeys.earliest_arrivals(calls, journeys.busiest_stations(calls), hours * 3600 + minutes * 60 + seconds)


def route_length_speed(spark, root, service_date=D):
    """Length of each route's longest drawn shape on the date, and its commercial speed."""
    day = _day(spark, root, service_date)
    return shapes.route_length_speed(read_table(spark, root, "feed_shapes"), day.trips_active, day.feeds.stop_times)


def route_mode_classifier(spark, root):
    """Predicted transport mode of routes whose type code is unknown."""
    f = load_feeds(spark, root)
    features = classifier.route_features(f.routes, f.trips, f.stop_times, f.agency)
    features = checkpointed(features, "route-features")
    return classifier.predict_unknown(classifier.train(features), features)


# Reference SQL (DuckDB, tables as views under their names) for simple per-table jobs.
FEED_COUNTS_SQL = """
WITH s AS (SELECT dataset_id, count(*) AS n FROM feed_stops GROUP BY 1),
     r AS (SELECT dataset_id, count(*) AS n FROM feed_routes GROUP BY 1)
SELECT coalesce(s.dataset_id, r.dataset_id) AS dataset_id, CAST(coalesce(s.n, 0) AS BIGINT) AS n_stops,
       CAST(coalesce(r.n, 0) AS BIGINT) AS n_routes
FROM s FULL OUTER JOIN r ON s.dataset_id = r.dataset_id
"""

AGENCY_LANG_SQL = """
SELECT dataset_id, row_no, replace(nullif(upper(agency_lang), ''), 'FR-FR', 'FR') AS agency_lang FROM feed_agency
"""

DISTINCT_STOP_TIMES_SQL = """
SELECT DISTINCT dataset_id, trip_id, arrival_time, departure_time, stop_id, stop_sequence, pickup_type,
       drop_off_type, shape_dist_traveled FROM feed_stop_times
"""

STOP_TIME_DEFAULTS_SQL = """
SELECT dataset_id, trip_id, arrival_time, stop_id, stop_sequence, coalesce(pickup_type, '0') AS pickup_type,
       coalesce(drop_off_type, '0') AS drop_off_type
FROM (SELECT DISTINCT dataset_id, trip_id, arrival_time, stop_id, stop_sequence, pickup_type, drop_off_type
      FROM feed_stop_times WHERE trip_id IS NOT NULL)
"""

FIRST_STOP_PER_ID_SQL = """
SELECT DISTINCT ON (dataset_id, stop_id) * FROM feed_stops WHERE stop_id IS NOT NULL
ORDER BY dataset_id, stop_id, row_no
"""

PARENT_STATION_SQL = """
SELECT dataset_id, stop_id, CASE WHEN parent_station IS NOT NULL AND parent_station <> '' THEN parent_station
       ELSE stop_id END AS station_id
FROM (SELECT DISTINCT ON (dataset_id, stop_id) * FROM feed_stops WHERE stop_id IS NOT NULL
      ORDER BY dataset_id, stop_id, row_no)
"""

NAMESPACE_IDS_SQL = """
SELECT dataset_id, row_no,
  CASE WHEN trip_id <> '' THEN dataset_id || '_' || trip_id END AS trip_id,
  CASE WHEN route_id <> '' THEN dataset_id || '_' || route_id END AS route_id,
  CASE WHEN service_id <> '' THEN dataset_id || '_' || service_id END AS service_id
FROM feed_trips
"""

FEED_DISCOVERY_SQL = """
SELECT regexp_extract(path, '([^/]*)/gtfs\\.zip$', 1) AS dataset_id, path, length, modification_time
FROM feed_archives WHERE regexp_matches(path, '(^|/)gtfs\\.zip$')
"""


def feed_freshness(spark, root, service_date=D):
    """Days left before each validated feed's observed service period ends."""
    return rep.feed_freshness(observed_networks(spark, root, service_date), service_date)

STRIP_QUOTES_SQL = """
SELECT dataset_id, row_no, replace(stop_id, '"', '') AS stop_id, replace(stop_code, '"', '') AS stop_code,
  replace(stop_name, '"', '') AS stop_name, replace(stop_lat, '"', '') AS stop_lat,
  replace(stop_lon, '"', '') AS stop_lon, replace(location_type, '"', '') AS location_type,
  replace(parent_station, '"', '') AS parent_station, replace(wheelchair_boarding, '"', '') AS wheelchair_boarding
FROM feed_stops
"""

DROP_NULL_KEYS_SQL = """
SELECT dataset_id, row_no, trip_id, route_id, service_id FROM feed_trips
WHERE nullif(trip_id, '') IS NOT NULL OR nullif(route_id, '') IS NOT NULL
"""

STOP_COORDINATES_SQL = """
SELECT dataset_id, row_no,
  CASE WHEN regexp_full_match(trim(stop_lat), '[+-]?[0-9]+(\\.[0-9]+)?') THEN CAST(trim(stop_lat) AS DOUBLE) END AS latitude,
  CASE WHEN regexp_full_match(trim(stop_lon), '[+-]?[0-9]+(\\.[0-9]+)?') THEN CAST(trim(stop_lon) AS DOUBLE) END AS longitude
FROM feed_stops
"""

STOP_DEFAULTS_SQL = """
SELECT dataset_id, row_no, stop_id, coalesce(nullif(location_type, ''), '0') AS location_type,
  nullif(parent_station, '') AS parent_station
FROM feed_stops
"""

STATION_ATTRIBUTES_SQL = """
WITH f AS (SELECT DISTINCT ON (dataset_id, stop_id) * FROM feed_stops WHERE stop_id IS NOT NULL
           ORDER BY dataset_id, stop_id, row_no),
p AS (SELECT dataset_id, stop_id, CASE WHEN parent_station <> '' THEN parent_station ELSE stop_id END AS station_id
      FROM f)
SELECT p.dataset_id, p.stop_id, p.station_id, s.stop_name AS station_name, s.stop_lat AS station_lat,
  s.stop_lon AS station_lon
FROM p LEFT JOIN f s ON s.dataset_id = p.dataset_id AND s.stop_id = p.station_id
"""

TYPED_CALENDAR_SQL = """
SELECT dataset_id, row_no, service_id,
  CASE WHEN regexp_full_match(trim(monday), '[+-]?[0-9]+') THEN TRY_CAST(trim(monday) AS INTEGER) END AS monday,
  CASE WHEN regexp_full_match(trim(tuesday), '[+-]?[0-9]+') THEN TRY_CAST(trim(tuesday) AS INTEGER) END AS tuesday,
  CASE WHEN regexp_full_match(trim(wednesday), '[+-]?[0-9]+') THEN TRY_CAST(trim(wednesday) AS INTEGER) END AS wednesday,
  CASE WHEN regexp_full_match(trim(thursday), '[+-]?[0-9]+') THEN TRY_CAST(trim(thursday) AS INTEGER) END AS thursday,
  CASE WHEN regexp_full_match(trim(friday), '[+-]?[0-9]+') THEN TRY_CAST(trim(friday) AS INTEGER) END AS friday,
  CASE WHEN regexp_full_match(trim(saturday), '[+-]?[0-9]+') THEN TRY_CAST(trim(saturday) AS INTEGER) END AS saturday,
  CASE WHEN regexp_full_match(trim(sunday), '[+-]?[0-9]+') THEN TRY_CAST(trim(sunday) AS INTEGER) END AS sunday,
  CASE WHEN regexp_full_match(trim(start_date), '[0-9]{8}') THEN CAST(try_strptime(trim(start_date), '%Y%m%d') AS DATE) END AS start_date,
  CASE WHEN regexp_full_match(trim(end_date), '[0-9]{8}') THEN CAST(try_strptime(trim(end_date), '%Y%m%d') AS DATE) END AS end_date
FROM feed_calendar
"""
