"""Which transport authorities of a region are missing from its regional aggregate feed.

The authority list is a fixed reference table (one row per authority of the
country), so Spark broadcasts it by itself; aggregates and their legal owners come from the
catalogue.  The comparison is a join on the region code and an anti join on
the owners' SIRENs, not a per-aggregate loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railyard import config
from railyard.functions.values import region_code as region_code_of


def region_code(aggregates: DataFrame) -> DataFrame:
    """Region code named in each aggregate's dataset title (NULL when none matches)."""
    return aggregates.select("catalog_pos", "resource_pos", "dataset_title",
                             region_code_of(F.col("dataset_title")).alias("region_code"))


def missing_authorities(regions: DataFrame, catalog: DataFrame, authorities: DataFrame,
                        excluded=config.EXCLUDED_SIRENS) -> DataFrame:
    """Per aggregate row, the authorities of its region that are not among its 'aom' owners.

    Repeated authority rows and repeated catalogue rows repeat the output.
    """
    aggs = (regions.where(F.col("region_code").isNotNull())
            .join(catalog.select("catalog_pos", "legal_owners"), "catalog_pos"))
    owners = (aggs.select("catalog_pos", "resource_pos", F.explode("legal_owners").alias("o"))
              .where(F.col("o.type") == "aom")
              .select("catalog_pos", "resource_pos", F.col("o.siren").alias("siren")))
    candidates = aggs.join(authorities, "region_code")
    return (candidates.join(owners, ["catalog_pos", "resource_pos", "siren"], "left_anti")
            .where(~F.col("siren").isin(*excluded))
            .select("catalog_pos", "resource_pos", F.col("aom_name").alias("aom_manquante"), "siren",
                    F.col("region_name").alias("region"), F.col("dataset_title").alias("agregat")))


def missing_by_region(missing: DataFrame) -> DataFrame:
    """Number of missing authorities per region (NULL is one region)."""
    return missing.groupBy("region").agg(F.count("*").alias("n"))
