"""Catalogue listing → one row per GTFS resource, flags, offers, and fetch planning.

The catalogue is nested (datasets → resources); ``posexplode`` flattens it and
keeps each resource's position, so "first in catalogue order" is always
(catalog_pos, resource_pos) and never depends on how rows were shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railyard import config
from railyard.functions.text import strip_ws
from railyard.functions.values import geo_rank
from railyard.operators.ingest import feed_discovery
from railyard.operators.lines import best_per_group


def _has(array_col: str, value: str) -> Column:
    return F.coalesce(F.array_contains(F.col(array_col), value), F.lit(False))


def geo_category() -> Column:
    """Type of the first covered area; NULL for a NULL or empty list."""
    return F.get(F.col("covered_area"), 0).getField("type").alias("categorie_geo")


def flag_columns() -> list[Column]:
    """School, seasonal and aggregate flags; a NULL list gives false."""
    return [
        _has("sub_types", "school").alias("is_scolaire"),
        _has("sub_types", "seasonal").alias("is_saisonnier"),
        _has("tags", config.AGGREGATE_TAG).alias("is_agregat"),
    ]


def offer_columns() -> list[Column]:
    """Offer ids (non-NULL, list order) and trimmed commercial names (non-blank), filtered apart."""
    ids = F.filter(F.transform("offers", lambda o: o.getField("identifiant_offre")), lambda x: x.isNotNull())
    named = F.filter("offers", lambda o: o.getField("nom_commercial").isNotNull()
                     & (o.getField("nom_commercial") != ""))
    names = F.transform(named, lambda o: strip_ws(o.getField("nom_commercial")))
    empty_ids = F.array().cast("array<bigint>")
    empty_names = F.array().cast("array<string>")
    return [F.coalesce(ids, empty_ids).alias("offer_ids"), F.coalesce(names, empty_names).alias("offer_names")]


def catalog_flags(catalog: DataFrame) -> DataFrame:
    return catalog.select("catalog_pos", *flag_columns(), geo_category())


def catalog_offers(catalog: DataFrame) -> DataFrame:
    return catalog.select("catalog_pos", *offer_columns())


def _exploded(catalog: DataFrame) -> DataFrame:
    return catalog.select("*", F.posexplode("resources").alias("resource_pos", "r"))


def catalog_resources(catalog: DataFrame, extract_date: str = "2026-06-01") -> DataFrame:
    """One row per available GTFS resource with dataset, publisher and metadata fields lifted.

    A resource is kept unless ``is_available`` is false, and when its format,
    trimmed and upper-cased, is GTFS.  Repeated records give repeated rows.
    """
    r = F.col("r")
    e = _exploded(catalog).where(
        (r.is_available.isNull() | r.is_available) & (F.upper(strip_ws(r.format)) == "GTFS"))
    res = {f"resources_{k}": r.getField(k) for k in (
        "id", "datagouv_id", "title", "type", "updated", "url", "original_url", "page_url",
        "community_resource_publisher", "features", "modes")}
    return e.select(
        "catalog_pos", F.col("resource_pos").cast("int").alias("resource_pos"),
        "id", "datagouv_id", "title", "slug", "page_url",
        F.col("publisher.name").alias("publisher_name"),
        *[v.alias(k) for k, v in res.items()],
        r.metadata.start_date.alias("start_date"), r.metadata.end_date.alias("end_date"),
        r.metadata.stops_count.alias("stops_count"),
        geo_category(), "covered_area", *flag_columns(),
        *offer_columns(),
        "legal_owners", "created_at", "updated",
        F.lit(extract_date).alias("resources_extract_date"),
    )


def catalog_duplicate_ids(resources: DataFrame) -> DataFrame:
    """Data-portal resource ids seen in two or more resource rows (NULL is one value)."""
    return (resources.groupBy("resources_datagouv_id").agg(F.count("*").alias("n"))
            .where(F.col("n") >= 2))


def catalog_wide(catalog: DataFrame) -> DataFrame:
    """Flat catalogue of every resource whose format upper-cased is exactly GTFS."""
    r = F.col("r")
    e = _exploded(catalog).where(F.upper(r.format) == "GTFS")
    return e.select(
        "catalog_pos", F.col("resource_pos").cast("int").alias("resource_pos"),
        F.col("id").alias("dataset_id"), F.col("title").alias("dataset_title"),
        F.col("type").alias("dataset_type"), F.col("publisher.name").alias("publisher"),
        "covered_area", F.col("updated").alias("dataset_updated"),
        r.id.alias("resource_id"), r.title.alias("resource_title"), r.url.alias("resource_url"),
        r.updated.alias("resource_updated"))


def catalog_distinct_resources(wide: DataFrame) -> DataFrame:
    """First flat-catalogue row of each resource id, in catalogue order."""
    best = best_per_group(wide, ["resource_id"], [("catalog_pos", False), ("resource_pos", False)])
    return best.select("resource_id", "catalog_pos", "resource_pos", "dataset_id", "dataset_title",
                       "resource_url")


def aggregates_by_title(wide: DataFrame) -> DataFrame:
    """Flat-catalogue rows whose dataset title names an aggregate, in any letter case."""
    return wide.where(F.coalesce(F.lower("dataset_title").rlike("agr[eé]gat"), F.lit(False)))


def _destfile(resource_id: Column, extract_date: str, landing_root: str) -> Column:
    return F.concat(F.lit(f"{landing_root.rstrip('/')}/{extract_date}/"), resource_id.cast("string"),
                    F.lit("/gtfs.zip"))


def fetch_report(resources: DataFrame, archives: DataFrame, extract_date: str = "2026-06-01",
                 landing_root: str = "/landing") -> DataFrame:
    """Per resource row: where its archive lands and whether it is there."""
    landed = feed_discovery(archives).select(F.col("dataset_id").alias("_id")).distinct()
    rid = F.col("resources_id")
    return (resources.join(landed, rid.cast("string") == F.col("_id"), "left")
            .select(rid.alias("resource_id"), "slug",
                    _destfile(rid, extract_date, landing_root).alias("destfile"),
                    F.col("_id").isNotNull().alias("downloaded")))


def fetch_plan(resources: DataFrame, archives: DataFrame, extract_date: str = "2026-06-01",
               redownload: bool = False, landing_root: str = "/landing") -> DataFrame:
    """Resources (first row per id) whose archive still needs landing, URLs in try order."""
    first = best_per_group(resources, ["resources_id"], [("catalog_pos", False), ("resource_pos", False)])
    rid = F.col("resources_id")
    if not redownload:
        landed = feed_discovery(archives).select(F.col("dataset_id").alias("_id"))
        first = first.join(landed, rid.cast("string") == F.col("_id"), "left_anti")
    return first.select(rid.alias("resource_id"), "slug",
                        _destfile(rid, extract_date, landing_root).alias("destfile"),
                        F.array_compact(F.array("resources_url", "resources_original_url")).alias("urls"))


def aggregate_match(resources: DataFrame) -> DataFrame:
    """For each non-aggregate resource, the first aggregate in catalogue order that shares an
    offer id and whose geographic rank is at least the resource's own.

    Both sides are exploded on offer id and equi-joined.  Aggregates are first
    reduced to their best candidate per (offer, rank), so an offer listed by
    many aggregates does not multiply the join.
    """
    ranked = resources.withColumn("rank", geo_rank(F.col("categorie_geo")))
    aggs = (ranked.where("is_agregat")
            .select(F.explode(F.array_distinct("offer_ids")).alias("offer"), F.col("rank").alias("a_rank"),
                    F.struct(F.col("catalog_pos").alias("p"), F.col("resource_pos").alias("q"),
                             F.col("resources_id").alias("id")).alias("a"))
            .groupBy("offer", "a_rank").agg(F.min("a").alias("a")))
    local = (ranked.where(~F.col("is_agregat"))
             .select("catalog_pos", "resource_pos", "rank",
                     F.explode(F.array_distinct("offer_ids")).alias("offer")))
    matched = (local.join(aggs, "offer").where(F.col("a_rank") >= F.col("rank"))
               .groupBy("catalog_pos", "resource_pos").agg(F.min("a").alias("a")))
    return (ranked.select("catalog_pos", "resource_pos", "resources_id")
            .join(matched, ["catalog_pos", "resource_pos"], "left")
            .select("catalog_pos", "resource_pos", "resources_id",
                    F.col("a.id").alias("agregat_resources_id")))


# Reference SQL (DuckDB, tables as views under their names) for the catalogue flags.
CATALOG_FLAGS_SQL = """
SELECT catalog_pos,
  coalesce(list_contains(sub_types, 'school'), false) AS is_scolaire,
  coalesce(list_contains(sub_types, 'seasonal'), false) AS is_saisonnier,
  coalesce(list_contains(tags, 'agrégat_region'), false) AS is_agregat,
  covered_area[1].type AS categorie_geo
FROM catalog_datasets
"""

CATALOG_WIDE_SQL = """
SELECT c.catalog_pos, CAST(i - 1 AS INTEGER) AS resource_pos, c.id AS dataset_id, c.title AS dataset_title,
  c.type AS dataset_type, c.publisher.name AS publisher, c.covered_area, c.updated AS dataset_updated,
  c.resources[i].id AS resource_id, c.resources[i].title AS resource_title, c.resources[i].url AS resource_url,
  c.resources[i].updated AS resource_updated
FROM catalog_datasets c, LATERAL (SELECT unnest(range(1, len(c.resources) + 1)) AS i)
WHERE upper(c.resources[i].format) = 'GTFS'
"""

CATALOG_OFFERS_SQL = """
SELECT catalog_pos,
  coalesce(list_filter(list_transform(offers, lambda o: o.identifiant_offre), lambda x: x IS NOT NULL), []::BIGINT[]) AS offer_ids,
  coalesce(list_transform(list_filter(offers, lambda o: o.nom_commercial IS NOT NULL AND o.nom_commercial <> ''),
                          lambda o: trim(o.nom_commercial)), []::VARCHAR[]) AS offer_names
FROM catalog_datasets
"""

CATALOG_DISTINCT_RESOURCES_SQL = (
    "SELECT DISTINCT ON (resource_id) resource_id, catalog_pos, resource_pos, dataset_id, dataset_title, "
    "resource_url FROM (" + CATALOG_WIDE_SQL + ") ORDER BY resource_id, catalog_pos, resource_pos")

AGGREGATES_BY_TITLE_SQL = (
    "SELECT catalog_pos, resource_pos, dataset_id, dataset_title, resource_id FROM (" + CATALOG_WIDE_SQL
    + ") WHERE regexp_matches(lower(dataset_title), 'agr[eé]gat')")

REGION_CODE_SQL = """
SELECT catalog_pos, resource_pos, dataset_title,
  CASE strip_accents(translate(lower(tail), '-_', '  '))
    WHEN 'centre val de loire' THEN '24' WHEN 'normandie' THEN '28' WHEN 'grand est' THEN '44'
    WHEN 'pays de la loire' THEN '52' WHEN 'bretagne' THEN '53' WHEN 'nouvelle aquitaine' THEN '75'
    WHEN 'auvergne rhone alpes' THEN '84' END AS region_code
FROM (
  SELECT *, CASE
    WHEN position('interurbains des ' IN dataset_title) > 0
      THEN substr(dataset_title, position('interurbains des ' IN dataset_title) + 17)
    WHEN position('de ' IN dataset_title) > 0 THEN substr(dataset_title, position('de ' IN dataset_title) + 3)
    WHEN position('du ' IN dataset_title) > 0 THEN substr(dataset_title, position('du ' IN dataset_title) + 3)
    WHEN position('d''' IN dataset_title) > 0 THEN substr(dataset_title, position('d''' IN dataset_title) + 2)
  END AS tail
  FROM (""" + AGGREGATES_BY_TITLE_SQL + "))"
