"""Scalar column expressions for codes, numbers, dates and ids of timetable data."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from railyard import config
from railyard.functions.text import fold_accents, strip_ws

_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"
_INTEGER = r"^[+-]?[0-9]+$"


def blank_to_null(c: Column) -> Column:
    """'' → NULL, anything else unchanged."""
    return F.when(c != "", c)


def prefixed(dataset_id: Column, c: Column) -> Column:
    """``<feed>_<id>``; NULL and '' stay NULL, so ids of different feeds never collide."""
    return F.when(c.isNotNull() & (c != ""), F.concat(dataset_id, F.lit("_"), c))


def plain_number(c: Column) -> Column:
    """Text → double when it is a plain decimal number once trimmed, else NULL.

    '48,85', 'NaN', '1e3' and '' give NULL; there is no range check.
    """
    t = strip_ws(c)
    return F.when(t.rlike(_DECIMAL), t.try_cast("double"))


def plain_int(c: Column) -> Column:
    """Text → int when it is an optionally signed run of digits once trimmed, else NULL."""
    t = strip_ws(c)
    return F.when(t.rlike(_INTEGER), t.try_cast("int"))


def yyyymmdd_date(c: Column) -> Column:
    """Text YYYYMMDD → date; malformed or impossible dates (20260230) give NULL."""
    t = strip_ws(c)
    return F.when(t.rlike(r"^[0-9]{8}$"), F.try_to_date(t, "yyyyMMdd"))


def arrival_hour(c: Column) -> Column:
    """Hour of a GTFS time: the digits before the first ':' as an int, else NULL.

    Hours past midnight stay as they are (25 for 25:10:00); '7h30' gives NULL.
    """
    # Nearly every time starts with two digits and ':'; patterns take many times longer, so only other times need them.
    usual = F.substring(c, 1, 3).isin([f"{hour:02d}:" for hour in range(100)])
    head = strip_ws(F.substring_index(c, ":", 1))
    return (F.when(usual, F.substring(c, 1, 2).try_cast("int"))
            .when(head.rlike(r"^[0-9]+$"), head.try_cast("int")))


def _codes(spec) -> list[str]:
    out = []
    for item in spec:
        if isinstance(item, tuple):
            out.extend(str(v) for v in range(item[0], item[1] + 1))
        else:
            out.append(str(item))
    return out


def mode_category(route_type: Column, modes=config.MODE_CODES) -> Column:
    """Transport mode of a GTFS route_type text; codes match as exact decimal text.

    Surrounding white space is ignored; '03', unknown codes and NULL are 'non renseigné'.
    """
    code = strip_ws(route_type)
    expr = None
    for mode, spec in modes.items():
        cond = code.isin(_codes(spec))
        expr = F.when(cond, F.lit(mode)) if expr is None else expr.when(cond, F.lit(mode))
    return expr.otherwise(F.lit(config.UNKNOWN_MODE))


def mode_label(mode: Column, on_demand: Column) -> Column:
    """Mode, with ' TAD' appended for a route that is wholly on demand."""
    return F.when(on_demand, F.concat(mode, F.lit(config.ON_DEMAND_SUFFIX))).otherwise(mode)


def _lookup(c: Column, mapping: dict, default) -> Column:
    m = F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in mapping.items()))
    return F.coalesce(F.try_element_at(m, c), F.lit(default))


def mode_priority(label: Column) -> Column:
    """Rank of a mode label when routes share a short name: lower is preferred."""
    return _lookup(label, config.MODE_PRIORITY, config.DEFAULT_PRIORITY).cast("int")


def geo_rank(category: Column) -> Column:
    """Width of a geographic scope, commune 0 … pays 4; unknown or NULL is 99."""
    return _lookup(category, config.GEO_RANK, config.DEFAULT_GEO_RANK).cast("int")


def short_id(prefixed_id: Column, fallback: Column) -> Column:
    """Trailing run of letters, digits and '_' of a prefixed id, else ``fallback``."""
    tail = F.regexp_extract(prefixed_id, r"[\p{L}\p{N}_]+$", 0)
    return F.coalesce(F.when(tail != "", tail), fallback)


def agency_lang(c: Column) -> Column:
    """Upper-cased language code; '' → NULL; 'FR-FR' → 'FR'."""
    up = F.upper(c)
    return F.replace(F.when(up != "", up), F.lit("FR-FR"), F.lit("FR"))


def report_date(c: Column) -> Column:
    """YYYYMMDD text → DD/MM/YYYY; anything that is not a real date gives NULL."""
    return F.date_format(yyyymmdd_date(c), "dd/MM/yyyy")


def grid_cell(c: Column, decimals: int = config.GRID_DECIMALS) -> Column:
    """Coordinate rounded half-to-even on a 10**-decimals grid, as a long."""
    return F.rint(c * F.lit(10 ** decimals)).cast("long")


def region_code(title: Column, patterns=config.REGION_TITLE_PATTERNS,
                regions=config.REGION_CODES) -> Column:
    """INSEE region code named in an aggregate title, else NULL.

    The text after the first pattern that occurs (tried in order, leftmost
    occurrence) is lower-cased, '-' and '_' become spaces, accents are removed,
    and the result is looked up among the known region names.
    """
    tail = None
    for p in patterns:
        pos = F.instr(title, p)
        t = F.when(pos > 0, title.substr(pos + len(p), F.lit(1 << 30)))
        tail = t if tail is None else F.coalesce(tail, t)
    name = fold_accents(F.translate(F.lower(tail), "-_", "  "))
    m = F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in regions.items()))
    return F.try_element_at(m, name)


def whole_number(c: Column) -> Column:
    """Text → long when it is an optionally signed run of digits once trimmed, else NULL."""
    t = strip_ws(c)
    return F.when(t.rlike(_INTEGER), t.try_cast("long"))


def time_seconds(c: Column) -> Column:
    """Seconds of a GTFS time H:MM:SS, hours above 23 kept; any other text gives NULL."""
    parts = F.split(F.when(strip_ws(c).rlike(r"^[0-9]+:[0-5][0-9]:[0-5][0-9]$"), strip_ws(c)), ":")
    return (parts[0].try_cast("long") * 3600 + parts[1].cast("long") * 60 + parts[2].cast("long"))
