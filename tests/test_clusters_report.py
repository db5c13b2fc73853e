"""Global numbering and the report on repeated stations, over small made-up rows."""

import random

from pyspark.sql import functions as F

from railyard.operators.clusters import clusters_report
from railyard.operators.ranking import numbered


def test_numbers_equal_a_full_sort(spark):
    rng = random.Random(1)
    rows = [(rng.randrange(30), f"k{i}") for i in range(2000)] + [(7, f"hot{i}") for i in range(1500)]
    df = spark.createDataFrame(rows, "score long, key string").repartition(7)
    got = {r.key: r.place for r in numbered(df, [F.desc("score"), F.asc("key")], "place").collect()}
    want = sorted(rows, key=lambda r: (-r[0], r[1]))
    assert got == {key: n for n, (_, key) in enumerate(want, 1)}
    assert numbered(df.limit(0), [F.asc("key")], "place").count() == 0


def test_repeated_stations_are_ranked(spark):
    clusters = spark.createDataFrame(
        [("1", "A", "c1"), ("1", "B", "c1"), ("9", "A", "c1"), ("2", "A", "c2"), ("9", "B", "c2"), ("3", "A", "c2"),
         ("2", "Z", "c3"), ("9", "C", "c4"), ("1", "E", "c5"), ("9", "E", "c5")], "dataset_id string, stop_id string, cluster_id string")
    pairs = spark.createDataFrame(
        [("1", "A", "r1", 5), ("9", "A", "r1", 9), ("2", "A", "r1", 9), ("2", "A", "r2", 1), ("2", "Z", "r2", 3), ("7", "A", "r1", 99)],
        "dataset_id string, station_id string, route_id string, freq_ppm_max long")
    modes = spark.createDataFrame([("1", "r1", "bus"), ("9", "r1", "train"), ("2", "r1", "bus"), ("2", "r2", "bus TAD"), ("7", "r1", "bus")],
                                  "dataset_id string, route_id string, label string")
    aggregates = spark.createDataFrame([("9",), ("9",), (None,)], "dataset_id string")
    got = sorted(map(tuple, clusters_report(clusters, pairs, modes, aggregates).collect()))
    assert got == [("c1", 3, ["1", "9"], 1, 1, ["bus", "train"], 9, 2),
                   ("c2", 3, ["2", "3", "9"], 2, 1, ["bus", "bus TAD"], 9, 1),
                   ("c3", 1, ["2"], 1, 0, ["bus TAD"], 3, None), ("c4", 1, ["9"], 0, 1, [], 0, None),
                   ("c5", 2, ["1", "9"], 1, 1, [], 0, 3)]
