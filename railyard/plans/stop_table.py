"""Station × route table of a service date, deduplicated across feeds.

Per feed: station × route pairs of the day → principal lines → one variant per
station and short name → located rows.  Across feeds: unknown modes relabelled
when rare, then one row per grid cell of (reduced name, short name, mode,
rounded coordinates), keeping the most frequent.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railyard import config
from railyard.functions.text import title_case
from railyard.functions.values import agency_lang, grid_cell, plain_number, prefixed, short_id
from railyard.operators.cleaning import clean_feeds, per_feed
from railyard.operators.lines import best_per_group, rare_mode_relabel
from railyard.plans.day import ServiceDay
from railyard.sources.tables import FEED_COLUMNS, Feeds

OUTPUT_COLUMNS = ["stop_id", "stop_name", "stop_name_red", "route_id", "route_type", "route_short_name",
                  "route_long_name", "agency_id", "agency_name", "agency_lang", "freq_ppm_max", "ligne_ad",
                  "ligne_ad_partiel", "date_extraction", "dataset_id", "latitude", "longitude",
                  "stop_id_red", "route_id_red"]

BEST_ORDER = [("freq_ppm_max", True), ("dataset_id", False), ("stop_id", False), ("route_id", False)]


def located_picks(day: ServiceDay, feeds: DataFrame | None = None) -> DataFrame:
    """Route-variant picks of the day with their station's name and parsed coordinates,
    restricted to ``feeds`` when given, rows without a latitude dropped, modes relabelled."""
    picks = day.picks
    if feeds is not None:
        picks = picks.join(per_feed(feeds.select("dataset_id")), "dataset_id", "left_semi")
    stations = day.station_names.select("dataset_id", "station_id", "station_name", "station_lat",
                                        "station_lon")
    rows = (picks.join(stations, ["dataset_id", "station_id"], "left")
            .withColumn("latitude", plain_number(F.col("station_lat")))
            .withColumn("longitude", plain_number(F.col("station_lon")))
            .where(F.col("latitude").isNotNull())
            .withColumn("route_type", F.col("label")))
    return rare_mode_relabel(rows)


def stop_rows(day: ServiceDay, feeds: DataFrame | None = None) -> DataFrame:
    """Output rows of every feed before the cross-feed cell step."""
    routes = day.route_agency.select("dataset_id", "route_id", "route_long_name", "agency_id",
                                     "agency_name", "agency_lang")
    rows = located_picks(day, feeds).join(routes, ["dataset_id", "route_id"], "left")
    ds = F.col("dataset_id")
    stop_id = prefixed(ds, F.col("station_id"))
    route_id = prefixed(ds, F.col("route_id"))
    return rows.select(
        stop_id.alias("stop_id"),
        title_case(F.col("station_name")).alias("stop_name"),
        "stop_name_red",
        route_id.alias("route_id"),
        "route_type",
        "route_short_name",
        title_case(F.col("route_long_name")).alias("route_long_name"),
        # The placeholder '' of feeds without agencies stays as it is.
        F.coalesce(prefixed(ds, F.col("agency_id")), "agency_id").alias("agency_id"), "agency_name",
        agency_lang(F.col("agency_lang")).alias("agency_lang"),
        F.col("freq_ppm_max").cast("long").alias("freq_ppm_max"),
        "ligne_ad", "ligne_ad_partiel",
        F.lit(config.iso_date(day.service_date)).alias("date_extraction"),
        "dataset_id", "latitude", "longitude",
        short_id(stop_id, F.col("stop_name_red")).alias("stop_id_red"),
        short_id(route_id, F.col("route_short_name")).alias("route_id_red"),
    )


def dedup_exact(rows: DataFrame) -> DataFrame:
    """Most frequent row per (reduced name, short name, mode, exact coordinates)."""
    return best_per_group(rows, ["stop_name_red", "route_short_name", "route_type", "latitude", "longitude"],
                          BEST_ORDER)


def dedup_identity(rows: DataFrame) -> DataFrame:
    """Most frequent row per (station id, reduced name, route id, agency id)."""
    return best_per_group(rows, ["stop_id", "stop_name_red", "route_id", "agency_id"], BEST_ORDER)


def dedup_grid(rows: DataFrame, decimals: int = config.GRID_DECIMALS) -> DataFrame:
    """Most frequent row per (reduced name, short name, mode, grid cell); the winner
    keeps its exact coordinates."""
    cells = rows.withColumns({"_lat": grid_cell(F.col("latitude"), decimals),
                              "_lon": grid_cell(F.col("longitude"), decimals)})
    best = best_per_group(cells, ["stop_name_red", "route_short_name", "route_type", "_lat", "_lon"],
                          BEST_ORDER)
    return best.drop("_lat", "_lon")


def stop_service_table(feeds: Feeds, service_date: str = config.DEFAULT_SERVICE_DATE,
                       day: ServiceDay | None = None, status: DataFrame | None = None) -> DataFrame:
    """One row per station and principal route of all successful feeds on the date.

    Quotes left in cells are removed first; a ``day`` that is given should be built on clean feeds.
    Exact duplicates and identity duplicates are implied by the grid step
    (equal coordinates share a cell and rows are already unique per station
    and route), so only the grid dedup runs.
    """
    day = day or ServiceDay(clean_feeds(feeds), service_date)
    # Build the call groups first: the ledger then reads its peak facts from them.
    day.groups
    status = status if status is not None else day.status
    ok = status.where(F.col("result") == config.STATUS_SUCCESS)
    return dedup_grid(stop_rows(day, ok)).select(*OUTPUT_COLUMNS)


def _station_table_steps() -> str:
    import os

    with open(os.path.join(os.path.dirname(__file__), "stop_service_table.sql"), encoding="utf-8") as f:
        return f.read()


def _over_clean_feeds(sql: str) -> str:
    """The same statement over feed tables whose cells hold no quotes."""
    steps = []
    for table, columns in FEED_COLUMNS.items():
        sql = re.sub(rf"\bfeed_{table}\b", f"clean_{table}", sql)
        cells = ", ".join(f"replace({c}, '\"', '') AS {c}" for c in columns)
        steps.append(f"clean_{table} AS (SELECT dataset_id, row_no, {cells} FROM feed_{table}),")
    return sql.replace("WITH\n", "WITH\n" + "\n".join(steps) + "\n", 1)


def stop_service_table_sql() -> str:
    """Reference SQL (DuckDB) stating the station-route table of 2026-06-01 over the landed tables."""
    return _over_clean_feeds(_station_table_steps())


def feed_status_sql() -> str:
    """Reference SQL (DuckDB) stating the status ledger of 2026-06-01 over the landed tables."""
    import os

    with open(os.path.join(os.path.dirname(__file__), "feed_status.sql"), encoding="utf-8") as f:
        return f.read()


# Final statements over the reference SQL's steps, one per intermediate job of the station table.
STEP_SELECTS = {
    "active_trips": "SELECT * FROM trips_active",
    "parent_station": "SELECT dataset_id, stop_id, station_id FROM stations",
    "stop_calls": "SELECT * EXCLUDE (hour) FROM calls",
    "peak_calls": "SELECT * FROM calls WHERE (pickup_type = '0' OR drop_off_type = '0') AND hour BETWEEN 7 AND 8",
    "peak_counts": "SELECT * FROM peak_counts",
    "peak_frequency": ("SELECT dataset_id, station_id, route_id, route_type, max(n) AS freq_ppm_max "
                       "FROM peak_counts GROUP BY ALL"),
    "on_demand_flags": "SELECT * FROM flags",
    "station_route_pairs": "SELECT * FROM pairs",
    "route_modes": ("SELECT DISTINCT dataset_id, route_id, route_type, label, CASE label WHEN 'train' THEN 1 "
                    "WHEN 'métro' THEN 2 WHEN 'tramway' THEN 3 WHEN 'bus' THEN 4 WHEN 'bus TAD' THEN 4 "
                    "ELSE 999 END AS priority FROM modes"),
    "principal_line": ("SELECT dataset_id, station_id, route_id, route_short_name, label, freq_ppm_max "
                       "FROM principal"),
    "station_line_pick": ("SELECT dataset_id, station_id, route_id, route_short_name, label, freq_ppm_max, "
                          "stop_name_red FROM picks"),
    "hourly_calls": ("SELECT dataset_id, station_id, hour, count(*) AS n_calls, count(DISTINCT route_id) AS n_routes "
                     "FROM calls WHERE hour IS NOT NULL GROUP BY ALL"),
    "agency_defaults": "SELECT dataset_id, row_no, agency_id, agency_name, agency_lang FROM agencies",
    "route_name_fallback": (
        "SELECT r.dataset_id, r.row_no, r.route_id, coalesce(nullif(CASE WHEN fl.routes_short THEN "
        "r.route_short_name ELSE r.route_long_name END, ''), CASE WHEN fl.routes_long THEN r.route_long_name "
        "ELSE r.route_short_name END) AS route_short_name, CASE WHEN fl.routes_long THEN r.route_long_name "
        "ELSE r.route_short_name END AS route_long_name FROM feed_routes r JOIN fl USING (dataset_id) "
        "WHERE fl.routes_short OR fl.routes_long"),
    "route_agency": (
        "SELECT r.dataset_id, r.route_id, r.agency_id, ab.agency_name, ab.agency_lang FROM ("
        "SELECT f.dataset_id, f.route_id, CASE WHEN coalesce(fl.routes_agency_id, false) THEN f.agency_id "
        "ELSE fa.agency_id END AS agency_id FROM (SELECT DISTINCT ON (dataset_id, route_id) * FROM feed_routes "
        "WHERE route_id IS NOT NULL ORDER BY dataset_id, route_id, row_no) f LEFT JOIN fl USING (dataset_id) "
        "LEFT JOIN first_agency fa USING (dataset_id) WHERE EXISTS (SELECT 1 FROM trips_active t "
        "WHERE t.dataset_id = f.dataset_id AND t.route_id = f.route_id)) r "
        "LEFT JOIN agency_by_id ab ON ab.dataset_id = r.dataset_id AND ab.agency_id = r.agency_id"),
    "dedup_exact": (
        "SELECT stop_id, route_id, dataset_id, stop_name_red, route_short_name, route_type, agency_id, latitude, "
        "longitude, freq_ppm_max FROM out_rows QUALIFY row_number() OVER (PARTITION BY stop_name_red, "
        "route_short_name, route_type, latitude, longitude ORDER BY freq_ppm_max DESC, dataset_id, stop_id, "
        "route_id) = 1"),
    "dedup_identity": (
        "SELECT * FROM (SELECT stop_id, route_id, dataset_id, stop_name_red, route_short_name, route_type, "
        "agency_id, latitude, longitude, freq_ppm_max FROM out_rows QUALIFY row_number() OVER (PARTITION BY "
        "stop_name_red, route_short_name, route_type, latitude, longitude ORDER BY freq_ppm_max DESC, dataset_id, "
        "stop_id, route_id) = 1) QUALIFY row_number() OVER (PARTITION BY stop_id, stop_name_red, route_id, "
        "agency_id ORDER BY freq_ppm_max DESC, dataset_id, stop_id, route_id) = 1"),
}


def step_sql(name: str) -> str:
    """Reference SQL (DuckDB) of one intermediate job: the station table's steps, then its own select."""
    full = _station_table_steps()
    sql = full[:full.rindex("\nSELECT stop_id,")] + "\n" + STEP_SELECTS[name] + "\n"
    return _over_clean_feeds(sql) if name in ("dedup_exact", "dedup_identity") else sql
