"""Landed archives → feeds, wanted members and the per-feed column manifest.

A feed is a folder holding ``gtfs.zip``; its id is the folder name.  From each
readable archive the first entry (in archive order) whose base name is a wanted
GTFS file supplies that table, and its header line becomes the manifest of the
columns the feed really declares.  The manifest is what tells an absent column
apart from an empty one once all feeds share one table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from railyard import config
from railyard.functions.text import clean_column_name


def feed_discovery(archives: DataFrame) -> DataFrame:
    """One row per landed ``gtfs.zip`` (exact, case-sensitive name); id = its folder."""
    return (archives
            .where(F.col("path").rlike(r"(^|/)gtfs\.zip$"))
            .select(F.regexp_extract("path", r"([^/]*)/gtfs\.zip$", 1).alias("dataset_id"),
                    "path", "length", "modification_time"))


def readable_archives(archives: DataFrame) -> DataFrame:
    """Discovered archives whose first bytes are a zip signature."""
    zips = archives.where(F.col("head") == F.lit(bytearray(config.ZIP_MAGIC)))
    return feed_discovery(zips)


def archive_members(archives: DataFrame, members: DataFrame,
                    wanted=config.WANTED_FILES) -> DataFrame:
    """Per readable archive and wanted file name, the entry with the lowest entry_no.

    Names match the base name (after the last '/') exactly, at any depth, so
    ``export/stops.txt`` counts and ``__MACOSX/._stops.txt`` does not.
    """
    feeds = readable_archives(archives).select("dataset_id", F.col("path").alias("archive_path"))
    entries = (members
               .withColumn("file_name", F.regexp_extract("entry_name", r"[^/]*$", 0))
               .where(F.col("file_name").isin(list(wanted))))
    first = (entries.join(feeds, "archive_path")
             .groupBy("dataset_id", "file_name")
             .agg(F.min(F.struct("entry_no", "entry_name", "header_line")).alias("e")))
    return first.select("dataset_id", "file_name", "e.entry_name", "e.entry_no", "e.header_line")


def _header_names(header_line):
    """Split a raw header on commas outside double quotes, quotes dropped."""
    no_bom = F.regexp_replace(header_line, "^\uFEFF", "")
    parts = F.split(no_bom, r',(?=(?:[^"]*"[^"]*")*[^"]*$)')
    return F.transform(parts, lambda p: F.translate(p, '"', ""))


def header_normalize(members: DataFrame) -> DataFrame:
    """Clean column names of each wanted file: one row per (feed, table, position).

    ``readable`` is false for every column of a file in which two clean names are
    equal: such a file cannot be bound by name and counts as absent.
    """
    raw = _header_names(F.col("header_line"))
    clean = F.transform(raw, clean_column_name)
    per_file = members.select(
        "dataset_id",
        F.regexp_replace("file_name", r"\.txt$", "").alias("table_name"),
        F.arrays_zip(raw.alias("raw_name"), clean.alias("column_name")).alias("cols"),
        (F.size(F.array_distinct(clean)) == F.size(clean)).alias("readable"),
    )
    return (per_file
            .select("dataset_id", "table_name", "readable", F.posexplode("cols").alias("pos", "c"))
            .select("dataset_id", "table_name", (F.col("pos") + 1).cast("int").alias("position"),
                    F.col("c.raw_name").alias("raw_name"), F.col("c.column_name").alias("column_name"),
                    "readable"))


def table_aliases(archives: DataFrame, members: DataFrame) -> DataFrame:
    """Which file serves as each readable feed's weekly calendar: calendar, else calendars."""
    present = (members.where(F.col("file_name").isin("calendar.txt", "calendars.txt"))
               .groupBy("dataset_id")
               .agg(F.bool_or(F.col("file_name") == "calendar.txt").alias("has_calendar"),
                    F.bool_or(F.col("file_name") == "calendars.txt").alias("has_calendars")))
    feeds = readable_archives(archives).select("dataset_id").distinct()
    return (feeds.join(present, "dataset_id", "left")
            .select("dataset_id",
                    F.when(F.col("has_calendar"), F.lit("calendar"))
                    .when(F.col("has_calendars"), F.lit("calendars")).alias("calendar_source")))


def manifest(members: DataFrame) -> DataFrame:
    """Columns each feed declares per feed table: (dataset_id, table_name, columns, readable).

    ``calendars`` serves as ``calendar`` only when the feed has no calendar.txt.
    """
    per_file = members.select(
        "dataset_id",
        F.regexp_replace("file_name", r"\.txt$", "").alias("file_table"),
        F.transform(_header_names(F.col("header_line")), clean_column_name).alias("columns"),
    ).withColumn("readable", F.size(F.array_distinct("columns")) == F.size("columns"))
    # A feed has at most eight wanted files, so this window's groups stay tiny.
    has_calendar = F.bool_or(F.col("file_table") == "calendar").over(Window.partitionBy("dataset_id"))
    return (per_file
            .withColumn("has_calendar", has_calendar)
            .where((F.col("file_table") != "calendars") | ~F.col("has_calendar"))
            .select("dataset_id",
                    F.when(F.col("file_table") == "calendars", F.lit("calendar"))
                    .otherwise(F.col("file_table")).alias("table_name"),
                    "columns", "readable"))


def required_files(archives: DataFrame, members: DataFrame,
                   required=config.REQUIRED_FILES) -> DataFrame:
    """Per readable feed with wanted files, the required files it lacks, joined by ','.

    A file whose header cannot be bound counts as lacking.
    """
    present = (manifest(members).where("readable")
               .groupBy("dataset_id").agg(F.collect_set("table_name").alias("tables")))
    feeds = members.select("dataset_id").distinct()
    lacking = F.filter(F.array(*[F.lit(t) for t in required]),
                       lambda t: ~F.coalesce(F.array_contains(F.col("tables"), t), F.lit(False)))
    return (feeds.join(present, "dataset_id", "left")
            .select("dataset_id", F.array_join(lacking, ",").alias("missing"))
            .where(F.col("missing") != ""))


def required_columns(members: DataFrame, rules=config.REQUIRED_COLUMNS) -> DataFrame:
    """Required columns absent from each readable required file, in rule order."""
    rule = F.create_map(*[x for t, cols in rules.items()
                          for x in (F.lit(t), F.array(*[F.lit(c) for c in cols]))])
    m = manifest(members).where("readable").withColumn("need", F.try_element_at(rule, F.col("table_name")))
    return (m.where(F.col("need").isNotNull())
            .select("dataset_id", "table_name",
                    F.filter("need", lambda c: ~F.array_contains(F.col("columns"), c)).alias("missing"))
            .where(F.size("missing") > 0))


# Final statements over the status ledger's reference SQL steps, one per ingest job.
INGEST_SELECTS = {
    "archive_members": "SELECT dataset_id, file_name, entry_name, entry_no, header_line FROM picked",
    "table_aliases": (
        "SELECT z.dataset_id, CASE WHEN bool_or(p.file_name = 'calendar.txt') THEN 'calendar' "
        "WHEN bool_or(p.file_name = 'calendars.txt') THEN 'calendars' END AS calendar_source "
        "FROM (SELECT DISTINCT dataset_id FROM readable_zip) z LEFT JOIN picked p USING (dataset_id) "
        "GROUP BY z.dataset_id"),
    "required_files": (
        "SELECT dataset_id, array_to_string(list_filter(['stops', 'routes', 'trips', 'stop_times'], "
        "lambda x: NOT list_contains(coalesce(fl.tables, []), x)), ',') AS missing "
        "FROM (SELECT DISTINCT dataset_id FROM picked) LEFT JOIN fl USING (dataset_id) "
        "WHERE missing <> ''"),
    "header_normalize": (
        "SELECT n.dataset_id, replace(n.file_name, '.txt', '') AS table_name, CAST(i AS INTEGER) AS position, "
        "string_split(replace(replace(p.header_line, chr(65279), ''), '\"', ''), ',')[i] AS raw_name, "
        "n.names[i] AS column_name, len(list_distinct(n.names)) = len(n.names) AS readable "
        "FROM named_files n JOIN picked p USING (dataset_id, file_name), "
        "LATERAL (SELECT unnest(range(1, len(n.names) + 1)) AS i)"),
    "required_columns": (
        "SELECT dataset_id, table_name, list_filter(need, lambda c: NOT list_contains(names, c)) AS missing "
        "FROM (SELECT *, CASE table_name WHEN 'stops' THEN ['stop_id'] WHEN 'routes' THEN ['route_id'] "
        "WHEN 'trips' THEN ['trip_id', 'route_id'] WHEN 'stop_times' THEN ['trip_id', 'stop_id'] END AS need "
        "FROM manifest) WHERE need IS NOT NULL AND len(list_filter(need, lambda c: NOT list_contains(names, c))) > 0"),
}


def ingest_sql(name: str) -> str:
    """Reference SQL (DuckDB) of one ingest job: the ledger's steps, then its own select."""
    import os

    path = os.path.join(os.path.dirname(os.path.dirname(__file__)), "plans", "feed_status.sql")
    with open(path, encoding="utf-8") as f:
        full = f.read()
    steps = full[:full.index("\nSELECT dataset_id, result FROM status")].rstrip()
    return steps + "\n" + INGEST_SELECTS[name] + "\n"
