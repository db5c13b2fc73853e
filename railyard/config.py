"""Fixed vocabularies and defaults of the timetable jobs.

Every value here is part of what the outputs mean (labels, word lists, code
ranges), so they are kept together, in plain text, and passed as defaults to
the operators that use them.
"""

from __future__ import annotations

# Service date used when a job is not given one (a Monday).
DEFAULT_SERVICE_DATE = "20260601"

# Morning-peak hours, first and last, inclusive: arrivals from 07:00 to 08:59.
PEAK_FIRST_HOUR = 7
PEAK_LAST_HOUR = 8

# The seven feed tables, in the order they are loaded.
FEED_TABLES = (
    "stops",
    "routes",
    "trips",
    "stop_times",
    "agency",
    "calendar",
    "calendar_dates",
)

# File names taken from an archive; calendars.txt stands in for calendar.txt.
WANTED_FILES = (
    "stop_times.txt",
    "stops.txt",
    "routes.txt",
    "trips.txt",
    "agency.txt",
    "calendar.txt",
    "calendars.txt",
    "calendar_dates.txt",
)

# Files a feed cannot do without, in the order they are reported.
REQUIRED_FILES = ("stops", "routes", "trips", "stop_times")

# Columns each required file must declare, in the order they are reported.
REQUIRED_COLUMNS = {
    "stops": ("stop_id",),
    "routes": ("route_id",),
    "trips": ("trip_id", "route_id"),
    "stop_times": ("trip_id", "stop_id"),
}

# Magic bytes of a zip archive.
ZIP_MAGIC = b"PK\x03\x04"

# Stop words removed from reduced stop names (45 words; 'est' is kept on purpose).
STOP_WORDS = (
    "le la les de du des un une et en au aux à par sur sous pour dans ce se sa son ses "
    "que qui ne pas plus ou y il elle ils elles je tu nous vous mon ton rer terminus hall "
    "depart arrivee"
).split()

# Abbreviations applied to reduced stop names, word for word.
ABBREVIATIONS = {
    "saint": "st",
    "sainte": "ste",
    "route": "rte",
    "chemin": "ch",
    "boulevard": "bd",
    "avenue": "av",
}

# GTFS route_type codes of each transport mode; ranges are inclusive.
MODE_CODES = {
    "bus": [3, 11, (200, 209), (700, 716), 800],
    "tramway": [0, 5, (900, 906)],
    "métro": [1, (400, 405)],
    "train": [2, (100, 117)],
    "autres": [4, 6, 7, 12, 1000, 1100, 1200, (1300, 1307), 1400, (1500, 1507), (1700, 1702)],
}
UNKNOWN_MODE = "non renseigné"
OTHER_MODE = "autres"
ON_DEMAND_SUFFIX = " TAD"

# Mode priority when routes share a short name: lower wins; anything else is 999.
MODE_PRIORITY = {"train": 1, "métro": 2, "tramway": 3, "bus": 4, "bus TAD": 4}
DEFAULT_PRIORITY = 999

# Unknown modes are relabelled 'autres' when strictly rarer than this share of rows.
RARE_MODE_SHARE = 0.001

# Coordinates are compared on a grid of 10**-GRID_DECIMALS degrees.
GRID_DECIMALS = 3

# Width of a geographic scope: an aggregate may contain feeds of equal or narrower scope.
GEO_RANK = {"commune": 0, "epci": 1, "departement": 2, "region": 3, "pays": 4}
DEFAULT_GEO_RANK = 99

# Tag that marks a regional aggregate feed in the catalogue.
AGGREGATE_TAG = "agrégat_region"

# Region names, as found in aggregate titles once normalised, and their INSEE codes.
REGION_CODES = {
    "centre val de loire": "24",
    "normandie": "28",
    "grand est": "44",
    "pays de la loire": "52",
    "bretagne": "53",
    "nouvelle aquitaine": "75",
    "auvergne rhone alpes": "84",
}

# Patterns after which an aggregate title names its region, tried in this order.
REGION_TITLE_PATTERNS = ("interurbains des ", "de ", "du ", "d'")

# Authority SIRENs never reported missing: duplicates of regional authorities in the list.
EXCLUDED_SIRENS = (
    "200053767",
    "200053726",
    "233500016",
    "234500023",
    "200076958",
    "200052264",
    "239730013",
    "200053742",
    "229850003",
    "200053403",
    "200053759",
    "200053791",
    "234400034",
    "231300021",
)

# Feed status labels, in the order they are tested.
STATUS_NOT_FOUND = "not found"
STATUS_FAILED_EXTRACT = "failed extract"
STATUS_MISSING = "missing "
STATUS_INVALID_SCHEMA = "invalid schema"
STATUS_NO_STOPS = "no stops"
STATUS_NO_SERVICES = "no services"
STATUS_PROCESSING_ERROR = "processing error"
STATUS_SUCCESS = "success"

WEEKDAYS = ("monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday")


def weekday_of(service_date: str) -> str:
    """Lower-case English weekday name of a YYYYMMDD date."""
    import datetime

    d = datetime.datetime.strptime(service_date, "%Y%m%d").date()
    return WEEKDAYS[d.weekday()]


def iso_date(service_date: str) -> str:
    """YYYYMMDD → YYYY-MM-DD."""
    return f"{service_date[0:4]}-{service_date[4:6]}-{service_date[6:8]}"


def compact_date(date_text: str) -> str:
    """YYYY-MM-DD or YYYYMMDD → YYYYMMDD."""
    return date_text.replace("-", "")
