import json
import os

import pytest
from pyspark.sql import functions as F

from railyard.operators import catalog as cat
from railyard.operators import coverage
from railyard.sources.tables import read_catalog_json

CATALOG_SCHEMA = (
    "catalog_pos bigint, id string, datagouv_id string, title string, slug string, page_url string, "
    "type string, licence string, created_at string, updated string, "
    "publisher struct<name:string,type:string>, "
    "covered_area array<struct<type:string,name:string,insee:string>>, sub_types array<string>, "
    "tags array<string>, offers array<struct<identifiant_offre:bigint,nom_commercial:string>>, "
    "legal_owners array<struct<type:string,siren:string,name:string>>, "
    "resources array<struct<id:bigint,datagouv_id:string,title:string,type:string,format:string,"
    "is_available:boolean,updated:string,url:string,original_url:string,page_url:string,"
    "community_resource_publisher:string,features:array<string>,modes:array<string>,filesize:bigint,"
    "schema:struct<name:string,version:string>,"
    "metadata:struct<start_date:string,end_date:string,stops_count:bigint>>>")


def resource(rid, fmt="GTFS", available=True, url="u", original="o"):
    return (rid, f"dg{rid}", f"res {rid}", "main", fmt, available, None, url, original, None, None, [], [],
            None, None, None)


def record(pos, title, area, offers, tags=None, owners=None, resources=None, sub_types=None):
    covered = [(area, "x", None)] if area else None
    return (pos, f"d{pos}", None, title, f"slug{pos}", None, "public-transit", None, None, None, ("p", "o"),
            covered, sub_types, tags, [(o, f"Offre {o}") for o in offers] if offers is not None else None,
            owners, resources)


def catalog(spark, rows):
    return spark.createDataFrame(rows, CATALOG_SCHEMA)


def test_aggregate_match_in_catalogue_order(spark):
    agg = ["agrégat_region"]
    rows = [
        record(0, "A", "region", [1, 2], tags=agg, resources=[resource(90)]),
        record(1, "B", "pays", [2, 3], tags=agg, resources=[resource(80)]),
        record(2, "C", "epci", [2], resources=[resource(1)]),
        record(3, "D", "pays", [2], resources=[resource(2)]),
        record(4, "E", None, [1], resources=[resource(3)]),
        record(5, "F", "commune", [], resources=[resource(4)]),
    ]
    res = cat.catalog_resources(catalog(spark, rows))
    got = {r.resources_id: r.agregat_resources_id for r in cat.aggregate_match(res).collect()}
    assert got == {90: None, 80: None, 1: 90, 2: 80, 3: None, 4: None}


def test_resources_filter_and_flags(spark):
    rows = [record(0, "T", "epci", [7, None], sub_types=["school", None], tags=None,
                   resources=[resource(1), resource(2, fmt=" gtfs "), resource(3, fmt="NeTEx"),
                              resource(4, available=False), resource(5, available=None),
                              resource(6, fmt=None)])]
    res = cat.catalog_resources(catalog(spark, rows)).orderBy("resource_pos").collect()
    assert [r.resources_id for r in res] == [1, 2, 5]
    assert [r.resource_pos for r in res] == [0, 1, 4]
    assert res[0].is_scolaire and not res[0].is_saisonnier and not res[0].is_agregat
    assert res[0].categorie_geo == "epci"
    assert res[0].offer_ids == [7]
    wide = cat.catalog_wide(catalog(spark, rows)).collect()
    assert sorted(r.resource_id for r in wide) == [1, 4, 5]


def test_offers_filtered_apart(spark):
    rows = [(0, [(1, " Réseau A "), (None, "B"), (3, ""), (4, None)]), (1, None)]
    df = spark.createDataFrame(rows, "catalog_pos bigint, offers array<struct<identifiant_offre:bigint,"
                                     "nom_commercial:string>>")
    got = {r.catalog_pos: (r.offer_ids, r.offer_names) for r in cat.catalog_offers(df).collect()}
    assert got == {0: ([1, 3, 4], ["Réseau A", "B"]), 1: ([], [])}


def test_fetch_plan_and_report(spark):
    rows = [record(0, "T", "epci", [1], resources=[resource(11), resource(12, url=None)]),
            record(1, "T", "epci", [1], resources=[resource(11)])]
    res = cat.catalog_resources(catalog(spark, rows))
    archives = spark.createDataFrame(
        [("/landing/2026-06-01/11/gtfs.zip", None, 1, bytearray(b"PK\x03\x04"))],
        "path string, modification_time timestamp, length bigint, head binary")
    plan = cat.fetch_plan(res, archives).collect()
    assert [(r.resource_id, r.destfile, r.urls) for r in plan] == [
        (12, "/landing/2026-06-01/12/gtfs.zip", ["o"])]
    report = cat.fetch_report(res, archives).collect()
    assert sorted((r.resource_id, r.downloaded) for r in report) == [(11, True), (11, True), (12, False)]


def test_missing_authorities(spark):
    owners = [("aom", "111", "A"), ("aom", None, "N"), ("other", "222", "B")]
    rows = [record(0, "Agrégat du Grand Est", "region", [], owners=owners, resources=[resource(5)])]
    c = catalog(spark, rows)
    wide = cat.catalog_wide(c)
    regions = coverage.region_code(cat.aggregates_by_title(wide))
    auth = spark.createDataFrame([("111", "A", "44", "Grand Est", "x"), ("222", "B", "44", "Grand Est", "x"),
                                  ("222", "B", "44", "Grand Est", "x"), ("200053767", "Z", "44", "Grand Est", "x"),
                                  ("333", "C", "52", "Pays", "x")],
                                 "siren string, aom_name string, region_code string, region_name string, "
                                 "legal_form string")
    got = coverage.missing_authorities(regions, c, auth).collect()
    assert sorted((r.aom_manquante, r.siren, r.region, r.agregat) for r in got) == [
        ("B", "222", "Grand Est", "Agrégat du Grand Est")] * 2
    counts = {r.region: r.n for r in coverage.missing_by_region(
        coverage.missing_authorities(regions, c, auth)).collect()}
    assert counts == {"Grand Est": 2}


def test_duplicate_ids(spark):
    rows = [record(0, "T", "epci", [1], resources=[resource(1), resource(2)]),
            record(1, "T", "epci", [1], resources=[resource(1)])]
    res = cat.catalog_resources(catalog(spark, rows)).withColumn(
        "resources_datagouv_id", F.when(F.col("resources_id") == 2, None).otherwise(F.col("resources_datagouv_id")))
    got = {r.resources_datagouv_id: r.n for r in cat.catalog_duplicate_ids(res).collect()}
    assert got == {"dg1": 2}


def test_published_catalogue_is_read_in_order(spark, scratch_dir):
    # Made-up records in the published form.
    records = [{"id": "b", "title": "Réseau B", "unknown": 1, "publisher": {"name": "P", "type": "org"},
                "resources": [{"id": 7, "format": "GTFS", "is_available": True, "metadata": {"stops_count": 3}}]},
               {"id": "a", "title": None, "resources": []}]
    path = os.path.join(scratch_dir, "catalogue.json")
    with open(path, "w", encoding="utf-8") as file:
        json.dump(records, file, indent=1)
    catalog = read_catalog_json(spark, path)
    assert [(r.catalog_pos, r.id, r.title) for r in catalog.collect()] == [(0, "b", "Réseau B"), (1, "a", None)]
    found = cat.catalog_resources(catalog).first()
    assert (found.resources_id, found.publisher_name, found.stops_count) == (7, "P", 3)

    with open(path, "w", encoding="utf-8") as file:
        file.write(json.dumps(records)[:-20])
    with pytest.raises(Exception, match="FAILFAST|MALFORMED"):
        read_catalog_json(spark, path).collect()
