"""Lookup tables kept as CSV files with a header: the authority list and the flat catalogue.

Every cell is text, so codes keep their leading zeros; an empty cell is NULL; quoted cells may hold commas, quotes
and line breaks, and white space stays.  Columns are found by their names in the header, in any order.  In a file
whose lines end in CR LF, Spark gives a line break inside a cell as a plain LF.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railyard.functions.values import blank_to_null
from railyard.sources.tables import AUTHORITIES_SCHEMA

#: Cells as they are: quotes doubled, line breaks inside quotes, no trimming.
CSV_FORMAT = {"header": True, "escape": '"', "multiLine": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_lookup(rows: DataFrame, path: str) -> None:
    """Write a flat table as CSV that ``read_lookup`` gives back cell by cell."""
    # Quotes around every cell keep a lone carriage return from ending its line.
    rows.write.mode("overwrite").options(quoteAll=True, **CSV_FORMAT).csv(path)


def read_lookup(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """The named columns of a CSV file, or of a folder of files that share one header, as text.

    Names match in any letter case, white space and a byte-order mark ignored.  A missing column raises, and so does
    a folder whose files have different headers.
    """
    rows = spark.read.options(enforceSchema=False, **CSV_FORMAT).csv(path)
    found = {name.strip("﻿ \t").lower(): name for name in rows.columns}
    missing = [c for c in columns if c.lower() not in found]
    if missing:
        raise ValueError(f"{path} has no column {', '.join(missing)}; its header is {', '.join(rows.columns)}")
    cell = lambda c: F.col("`" + found[c.lower()].replace("`", "``") + "`")
    return rows.select(*[blank_to_null(cell(c)).alias(c) for c in columns])


def read_authorities_csv(spark: SparkSession, path: str) -> DataFrame:
    """The list of transport authorities from its CSV file."""
    return read_lookup(spark, path, AUTHORITIES_SCHEMA.names)


#: Columns of the flat catalogue, as ``catalog_wide`` gives them.
FLAT_CATALOG_COLUMNS = ["catalog_pos", "resource_pos", "dataset_id", "dataset_title", "dataset_type", "publisher", "covered_area",
                        "dataset_updated", "resource_id", "resource_title", "resource_url", "resource_updated"]


def read_flat_catalog_csv(spark: SparkSession, path: str) -> DataFrame:
    """The flat catalogue from its CSV file; the two positions and the resource id are numbers again."""
    rows = read_lookup(spark, path, FLAT_CATALOG_COLUMNS)
    return rows.withColumns({"catalog_pos": F.col("catalog_pos").cast("long"), "resource_pos": F.col("resource_pos").cast("int"),
                             "resource_id": F.col("resource_id").cast("long")})
