"""CSV lookups read back cell by cell; catalogue pages in the order of the listing."""

import json
import os
import zipfile

import pytest

from railyard.operators.catalog import catalog_wide
from railyard.sources import lookups
from railyard.sources.tables import AUTHORITIES_SCHEMA, read_catalog_json

AUTHORITIES = [("012345678", 'Île "de", France', "01", " space kept ", None), ("2", "line\nbreak\r\nand\rmore", "94", "é,;\t#", "x"),
               ("2", "line\nbreak\r\nand\rmore", "94", "é,;\t#", "x"), (None, "\\", "1e3", '"', "#comment")]


def test_authorities_keep_every_cell(spark, scratch_dir):
    rows = spark.createDataFrame(AUTHORITIES, AUTHORITIES_SCHEMA)
    key = lambda r: [x or "" for x in r]
    for name, columns in (("a", rows.columns), ("b", sorted(rows.columns))):
        lookups.write_lookup(rows.select(*columns), f"{scratch_dir}/{name}")
        got = lookups.read_authorities_csv(spark, f"{scratch_dir}/{name}")
        assert sorted(map(tuple, got.collect()), key=key) == sorted(AUTHORITIES, key=key)
        assert got.schema == AUTHORITIES_SCHEMA


def test_a_file_as_others_write_it(spark, scratch_dir):
    path = os.path.join(scratch_dir, "list.csv")
    with open(path, "w", encoding="utf-8-sig", newline="") as f:
        f.write('Region_Code,note,SIREN, aom_name,legal_form,region_name\r\n01,,007,"a\r\nb","",Nord\r\n')
    assert [tuple(r) for r in lookups.read_authorities_csv(spark, path).collect()] == [("007", "a\nb", "01", "Nord", None)]
    with pytest.raises(ValueError, match="population"):
        lookups.read_lookup(spark, path, ["siren", "population"])


def test_pages_keep_the_order_of_the_listing(spark, scratch_dir):
    for page in range(12):
        with open(os.path.join(scratch_dir, f"page-{page}.json"), "w") as f:
            json.dump([{"id": f"{page}.{place}"} for place in range(11 - page % 3)], f)
    got = read_catalog_json(spark, scratch_dir).orderBy("catalog_pos").collect()
    assert [r.id for r in got] == [f"{page}.{place}" for page in range(12) for place in range(11 - page % 3)]
    assert len({r.catalog_pos for r in got}) == len(got)
