"""Readers for the landed tables: parsed feed tables, archive listings and the catalogue.

Each feed table holds the rows of one GTFS text file of every feed at once, all
cells as nullable strings, with two leading columns: ``dataset_id`` (the feed)
and ``row_no`` (the line number within its file).  All feeds live in one
DataFrame per table so that every operator runs once over the whole network.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Columns of each feed table, in GTFS meaning; every one is a nullable string.
FEED_COLUMNS = {
    "stops": ("stop_id", "stop_code", "stop_name", "stop_lat", "stop_lon", "location_type",
              "parent_station", "wheelchair_boarding"),
    "routes": ("route_id", "agency_id", "route_short_name", "route_long_name", "route_type",
               "route_color"),
    "trips": ("route_id", "service_id", "trip_id", "trip_headsign", "direction_id", "shape_id"),
    "stop_times": ("trip_id", "arrival_time", "departure_time", "stop_id", "stop_sequence",
                   "pickup_type", "drop_off_type", "shape_dist_traveled"),
    "agency": ("agency_id", "agency_name", "agency_url", "agency_timezone", "agency_lang"),
    "calendar": ("service_id", "monday", "tuesday", "wednesday", "thursday", "friday",
                 "saturday", "sunday", "start_date", "end_date"),
    "calendar_dates": ("service_id", "date", "exception_type"),
}


def feed_schema(table: str) -> T.StructType:
    """Schema of a parsed feed table: feed id, line number, then text cells."""
    fields = [T.StructField("dataset_id", T.StringType()), T.StructField("row_no", T.LongType())]
    fields += [T.StructField(c, T.StringType()) for c in FEED_COLUMNS[table]]
    return T.StructType(fields)


ARCHIVES_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modification_time", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("head", T.BinaryType()),
])

MEMBERS_SCHEMA = T.StructType([
    T.StructField("archive_path", T.StringType()),
    T.StructField("entry_no", T.IntegerType()),
    T.StructField("entry_name", T.StringType()),
    T.StructField("header_line", T.StringType()),
    T.StructField("size", T.LongType()),
])

AUTHORITIES_SCHEMA = T.StructType([
    T.StructField("siren", T.StringType()),
    T.StructField("aom_name", T.StringType()),
    T.StructField("region_code", T.StringType()),
    T.StructField("region_name", T.StringType()),
    T.StructField("legal_form", T.StringType()),
])


#: Catalogue records as published, after their place in the listing.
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


def table_path(root: str, name: str) -> str:
    """Location of a table under ``root``: ``<name>.parquet`` as a file or a folder."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


@dataclass(frozen=True)
class Feeds:
    """The seven parsed feed tables of all feeds, plus what was landed and listed."""

    stops: DataFrame
    routes: DataFrame
    trips: DataFrame
    stop_times: DataFrame
    agency: DataFrame
    calendar: DataFrame
    calendar_dates: DataFrame
    archives: DataFrame
    members: DataFrame

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def with_tables(self, **tables: DataFrame) -> "Feeds":
        return replace(self, **tables)


def load_feeds(spark: SparkSession, root: str) -> Feeds:
    """Read the feed tables, archive listing and archive members found under ``root``."""
    tables = {t: read_table(spark, root, f"feed_{t}", feed_schema(t)) for t in FEED_COLUMNS}
    return Feeds(
        archives=read_table(spark, root, "feed_archives", ARCHIVES_SCHEMA),
        members=read_table(spark, root, "feed_members", MEMBERS_SCHEMA),
        **tables,
    )


def load_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue listing: one row per dataset record, resources nested."""
    return read_table(spark, root, "catalog_datasets")


def read_catalog_json(spark: SparkSession, path: str, page_number: str = r"(\d+)[^\d/]*$") -> DataFrame:
    """The catalogue as it is published: a JSON file with a list of dataset records, or a folder of such pages.

    ``catalog_pos`` puts records in the order of the listing: by page, then by place in the page.  ``page_number``
    finds a page's number in its path, by default the last one in its file name (``page-2.json`` comes before
    ``page-10.json``).  Fields outside the schema
    are ignored and missing ones are NULL; a file that is cut short, or a field of another type, raises when it is read.
    """
    schema = T.StructType(T.StructType.fromDDL(CATALOG_SCHEMA).fields[1:])
    records = (spark.read.schema(schema).option("multiLine", True).option("mode", "FAILFAST").json(path)
               .select("*", F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("row")))
    # One task reads a page from its first record to its last, so row ids ascend within it.
    place = F.row_number().over(Window.partitionBy("file").orderBy("row")) - 1
    page = F.coalesce(F.regexp_extract("file", page_number, 1).try_cast("long"), F.lit(0))
    return records.select((F.shiftleft(page, 32) + place).alias("catalog_pos"), *schema.names)


def load_authorities(spark: SparkSession, root: str) -> DataFrame:
    """Transport authorities with their SIREN and region."""
    return read_table(spark, root, "authorities", AUTHORITIES_SCHEMA)
