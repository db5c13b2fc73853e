"""Which services, trips and routes run on a date, and each feed's service span.

Dates are ``YYYYMMDD`` text and are compared as text, exactly as feeds write
them, so a malformed bound takes part in comparisons instead of failing a run.
Every join carries the feed id: local ids such as ``WK`` repeat across feeds.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railyard import config
from railyard.operators.cleaning import drop_null_keys


def weekly_services(calendar: DataFrame, service_date: str = config.DEFAULT_SERVICE_DATE) -> DataFrame:
    """Services whose weekly pattern runs on the date: bounds include it and its weekday is '1'."""
    d = F.lit(service_date)
    day = config.weekday_of(service_date)
    return (calendar
            .where((F.col("start_date") <= d) & (d <= F.col("end_date")) & (F.col(day) == "1")
                   & F.col("service_id").isNotNull())
            .select("dataset_id", "service_id").distinct())


def active_services(calendar: DataFrame, calendar_dates: DataFrame,
                    service_date: str = config.DEFAULT_SERVICE_DATE) -> DataFrame:
    """Weekly services plus those added on the date, minus those removed on it (removal wins)."""
    on_day = calendar_dates.where((F.col("date") == service_date) & F.col("service_id").isNotNull())
    added = on_day.where(F.col("exception_type") == "1").select("dataset_id", "service_id")
    removed = on_day.where(F.col("exception_type") == "2").select("dataset_id", "service_id")
    return (weekly_services(calendar, service_date).unionByName(added).distinct()
            .join(removed, ["dataset_id", "service_id"], "left_anti"))


def clean_trips(trips: DataFrame) -> DataFrame:
    """Trips with a trip or route id, one per distinct row (line numbers ignored)."""
    return drop_null_keys(trips, "trips").drop("row_no").distinct()


def clean_routes(routes: DataFrame) -> DataFrame:
    """Routes with a route id, one per distinct row (line numbers ignored)."""
    return drop_null_keys(routes, "routes").drop("row_no").distinct()


def active_trips(trips: DataFrame, services: DataFrame) -> DataFrame:
    """Distinct trips whose (feed, service) runs on the date."""
    t = clean_trips(trips)
    return t.join(services, ["dataset_id", "service_id"], "left_semi").select(*t.columns)


def active_routes(routes: DataFrame, trips_active: DataFrame) -> DataFrame:
    """Distinct routes with at least one active trip."""
    r = clean_routes(routes)
    return r.join(trips_active.select("dataset_id", "route_id"), ["dataset_id", "route_id"],
                  "left_semi").select(*r.columns)


def service_span(calendar: DataFrame, calendar_dates: DataFrame) -> DataFrame:
    """Earliest and latest date per feed over weekly bounds and all dated exceptions, as text."""
    bounds = calendar.select("dataset_id", F.explode(F.array("start_date", "end_date")).alias("d"))
    dated = calendar_dates.select("dataset_id", F.col("date").alias("d"))
    return (bounds.unionByName(dated).groupBy("dataset_id")
            .agg(F.min("d").alias("date_min"), F.max("d").alias("date_max")))


def _days(first_day: str, last_day: str) -> list[str]:
    a = datetime.datetime.strptime(first_day, "%Y%m%d").date()
    b = datetime.datetime.strptime(last_day, "%Y%m%d").date()
    return [(a + datetime.timedelta(n)).strftime("%Y%m%d") for n in range((b - a).days + 1)]


def daily_active_services(calendar: DataFrame, calendar_dates: DataFrame,
                          first_day: str, last_day: str) -> DataFrame:
    """(dataset_id, day, service_id) for every day of the range on which the service runs.

    Each calendar row is expanded over the days of the range, a short literal
    list, so the work stays row-local: no join against a table of days.
    """
    days = _days(first_day, last_day)
    weekday_col = {d: config.weekday_of(d) for d in days}
    day_arr = F.array(*[F.struct(F.lit(d).alias("day"), F.col(weekday_col[d]).alias("flag"))
                        for d in days])
    weekly = (calendar.where(F.col("service_id").isNotNull())
              .select("dataset_id", "service_id", "start_date", "end_date",
                      F.explode(day_arr).alias("x"))
              .where((F.col("start_date") <= F.col("x.day")) & (F.col("x.day") <= F.col("end_date"))
                     & (F.col("x.flag") == "1"))
              .select("dataset_id", F.col("x.day").alias("day"), "service_id"))
    in_range = calendar_dates.where(F.col("date").isin(days) & F.col("service_id").isNotNull())
    added = in_range.where(F.col("exception_type") == "1").select("dataset_id", F.col("date").alias("day"),
                                                                  "service_id")
    removed = in_range.where(F.col("exception_type") == "2").select("dataset_id", F.col("date").alias("day"),
                                                                    "service_id")
    return (weekly.unionByName(added).distinct()
            .join(removed, ["dataset_id", "day", "service_id"], "left_anti"))


def daily_active_trips(trips: DataFrame, calendar: DataFrame, calendar_dates: DataFrame,
                       first_day: str = "20260525", last_day: str = "20260607") -> DataFrame:
    """Per feed and day of the range, how many services and distinct trips run.

    Trips are first counted per (feed, service) so the join with the daily
    services works on aggregates, not on the trips themselves.
    """
    services = daily_active_services(calendar, calendar_dates, first_day, last_day)
    per_service = (clean_trips(trips).where(F.col("service_id").isNotNull())
                   .groupBy("dataset_id", "service_id").agg(F.count("*").alias("trips")))
    per_day = (services.join(per_service, ["dataset_id", "service_id"], "left")
               .groupBy("dataset_id", "day")
               .agg(F.count("*").alias("n_services"), F.coalesce(F.sum("trips"), F.lit(0)).alias("n_trips")))
    feeds = (calendar.select("dataset_id").unionByName(calendar_dates.select("dataset_id")).distinct()
             .select("dataset_id", F.explode(F.array(*[F.lit(d) for d in _days(first_day, last_day)])).alias("day")))
    return (feeds.join(per_day, ["dataset_id", "day"], "left")
            .select("dataset_id", "day",
                    F.coalesce("n_services", F.lit(0)).cast("long").alias("n_services"),
                    F.coalesce("n_trips", F.lit(0)).cast("long").alias("n_trips")))


# Reference SQL (DuckDB, tables as views under their names) stating what the calendar jobs return.
WEEKLY_SERVICES_SQL = """
SELECT DISTINCT dataset_id, service_id FROM feed_calendar
WHERE start_date <= '20260601' AND '20260601' <= end_date AND monday = '1' AND service_id IS NOT NULL
"""

ACTIVE_SERVICES_SQL = """
SELECT dataset_id, service_id FROM (
  SELECT dataset_id, service_id FROM feed_calendar
  WHERE start_date <= '20260601' AND '20260601' <= end_date AND monday = '1' AND service_id IS NOT NULL
  UNION
  SELECT dataset_id, service_id FROM feed_calendar_dates
  WHERE date = '20260601' AND exception_type = '1' AND service_id IS NOT NULL
) s
WHERE NOT EXISTS (SELECT 1 FROM feed_calendar_dates r WHERE r.dataset_id = s.dataset_id
                  AND r.service_id = s.service_id AND r.date = '20260601' AND r.exception_type = '2')
"""

SERVICE_SPAN_SQL = """
SELECT dataset_id, min(d) AS date_min, max(d) AS date_max FROM (
  SELECT dataset_id, start_date AS d FROM feed_calendar
  UNION ALL SELECT dataset_id, end_date FROM feed_calendar
  UNION ALL SELECT dataset_id, date FROM feed_calendar_dates
) GROUP BY dataset_id
"""

DAILY_ACTIVE_TRIPS_SQL = """
WITH days AS (
  SELECT strftime(d, '%Y%m%d') AS day, lower(dayname(d)) AS wd
  FROM range(DATE '2026-05-25', DATE '2026-06-08', INTERVAL 1 DAY) t(d)),
weekly AS (
  SELECT c.dataset_id, d.day, c.service_id FROM feed_calendar c, days d
  WHERE c.service_id IS NOT NULL AND c.start_date <= d.day AND d.day <= c.end_date
    AND CASE d.wd WHEN 'monday' THEN c.monday WHEN 'tuesday' THEN c.tuesday WHEN 'wednesday' THEN c.wednesday
                  WHEN 'thursday' THEN c.thursday WHEN 'friday' THEN c.friday WHEN 'saturday' THEN c.saturday
                  ELSE c.sunday END = '1'),
dated AS (
  SELECT dataset_id, date AS day, service_id, exception_type FROM feed_calendar_dates
  WHERE service_id IS NOT NULL AND date IN (SELECT day FROM days)),
active AS (
  SELECT * FROM (SELECT * FROM weekly
                 UNION SELECT dataset_id, day, service_id FROM dated WHERE exception_type = '1') s
  WHERE NOT EXISTS (SELECT 1 FROM dated r WHERE r.exception_type = '2' AND r.dataset_id = s.dataset_id
                    AND r.day = s.day AND r.service_id = s.service_id)),
trips AS (
  SELECT DISTINCT dataset_id, route_id, service_id, trip_id, trip_headsign, direction_id, shape_id
  FROM feed_trips WHERE trip_id IS NOT NULL OR route_id IS NOT NULL),
feeds AS (SELECT dataset_id FROM feed_calendar UNION SELECT dataset_id FROM feed_calendar_dates)
SELECT f.dataset_id, d.day,
  (SELECT count(*) FROM active a WHERE a.dataset_id = f.dataset_id AND a.day = d.day) AS n_services,
  (SELECT count(*) FROM trips t JOIN active a ON a.dataset_id = t.dataset_id AND a.service_id = t.service_id
   WHERE t.dataset_id = f.dataset_id AND a.day = d.day) AS n_trips
FROM feeds f, days d
"""
