"""Build the landed tables from small GTFS texts written inline in a test.

Each feed is a mapping of archive entry name → file text.  The helper produces
what the landing step would: an archive listing, the archive members with
their raw header lines, and the parsed feed tables bound by each file's own
header (absent columns NULL, empty cells NULL).
"""

from __future__ import annotations

import csv
import datetime
import io

from railyard.sources.tables import ARCHIVES_SCHEMA, FEED_COLUMNS, MEMBERS_SCHEMA, Feeds, feed_schema

ZIP_HEAD = b"PK\x03\x04"
WANTED = ["stop_times.txt", "stops.txt", "routes.txt", "trips.txt", "agency.txt", "calendar.txt",
          "calendars.txt", "calendar_dates.txt"]
#: The columns that the tests' odd headers stand for.
COLUMN_NAMES = {}


def parse_text(text: str):
    text = text.lstrip("\n")
    if text.startswith("\ufeff"):
        text = text[1:]
    rows = list(csv.reader(io.StringIO(text)))
    return rows[0], rows[1:]


def build_feeds(spark, feeds: dict, date: str = "2026-06-01", heads: dict | None = None) -> Feeds:
    """``feeds``: feed id → {entry name → text}; ``heads``: feed id → first bytes override."""
    heads = heads or {}
    archives, members = [], []
    tables = {t: [] for t in FEED_COLUMNS}
    mtime = datetime.datetime(2026, 6, 1, 3, 0, 0)
    for ds, files in feeds.items():
        path = f"/landing/{date}/{ds}/gtfs.zip"
        archives.append((path, mtime, 1000, bytearray(heads.get(ds, ZIP_HEAD))))
        if heads.get(ds, ZIP_HEAD) != ZIP_HEAD:
            continue
        taken = set()
        for no, (entry, text) in enumerate(files.items()):
            raw_header = text.lstrip("\n").split("\n", 1)[0]
            members.append((path, no, entry, raw_header, len(text)))
            base = entry.rsplit("/", 1)[-1]
            if base not in WANTED or base in taken:
                continue
            taken.add(base)
            table = base[:-4]
            if table == "calendars":
                if "calendar.txt" in [e.rsplit("/", 1)[-1] for e in files]:
                    continue
                table = "calendar"
            header, rows = parse_text(text)
            names = [COLUMN_NAMES.get(h, h) for h in header]
            if len(set(names)) != len(names):
                continue
            for i, row in enumerate(rows, start=1):
                cells = dict(zip(names, row))
                tables[table].append(
                    (ds, i, *[(cells.get(c) or None) for c in FEED_COLUMNS[table]]))
    dfs = {t: spark.createDataFrame(rows, feed_schema(t)) for t, rows in tables.items()}
    return Feeds(archives=spark.createDataFrame(archives, ARCHIVES_SCHEMA),
                 members=spark.createDataFrame(members, MEMBERS_SCHEMA), **dfs)
