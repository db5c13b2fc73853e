import random

from pyspark.sql import functions as F

from feedkit import build_feeds
from golden import GOLDEN
from railyard.operators import clusters, estimates, lines, network
from railyard.plans.day import ServiceDay
from railyard.plans.stop_table import stop_service_table


def test_rare_mode_threshold(spark):
    def run(n_known, n_unknown):
        rows = [("bus",)] * n_known + [("non renseigné",)] * n_unknown + [("non renseigné TAD",)]
        df = spark.createDataFrame(rows, "route_type string")
        return {r.route_type: r.n for r in lines.rare_mode_relabel(df).groupBy("route_type")
                .agg(F.count("*").alias("n")).collect()}

    # 1 unknown among 1,000 rows stays; 1 among 1,001 is relabelled.
    assert run(998, 1)["non renseigné"] == 1
    assert "non renseigné" not in run(999, 1)
    assert run(999, 1)["non renseigné TAD"] == 1


def test_active_services_and_peak(spark):
    day = ServiceDay(build_feeds(spark, GOLDEN), "20260601")
    assert sorted(map(tuple, day.services.collect())) == [("1", "WK"), ("1", "XTRA"), ("2", "WK")]
    freq = {(r.station_id, r.route_id): r.freq_ppm_max
            for r in network.peak_frequency(network.peak_counts(network.peak_calls(day.calls)))
            .where("dataset_id = '1'").collect()}
    # Platform Q1 has two peak calls and Q2 one: the largest count, not the sum.
    assert freq[("Area:10", "L:T")] == 2


def test_principal_line_removes_bus_everywhere(spark):
    day = ServiceDay(build_feeds(spark, GOLDEN), "20260601")
    kept = {(r.dataset_id, r.route_id) for r in day.lines.collect()}
    assert ("1", "L:B") not in kept and ("1", "L:T") in kept


def union_find_clusters(nodes):
    parent = {p: p for p, _, _, _ in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for i, (p, n, a, b) in enumerate(nodes):
        for q, m, c, d in nodes[i + 1:]:
            if n == m and abs(a - c) <= 1 and abs(b - d) <= 1:
                ra, rb = find(p), find(q)
                parent[max(ra, rb)] = min(ra, rb)
    return {p: find(p) for p, _, _, _ in nodes}


def test_station_clusters_match_brute_force(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(300):
        name = rnd.choice(["Gare", "Mairie", "Église"])
        lat = 45.0 + rnd.randint(0, 12) * 0.001 + rnd.choice([0.0, 0.0004])
        lon = 4.0 + rnd.randint(0, 3) * 0.001
        rows.append((str(i % 3), i + 1, f"S{i}", None, name, f"{lat:.4f}", f"{lon:.4f}", None, None, None))
    rows.append(("0", 999, "Z", None, "Gare", "bad", "4.0", None, None, None))
    schema = ("dataset_id string, row_no bigint, stop_id string, stop_code string, stop_name string, "
              "stop_lat string, stop_lon string, location_type string, parent_station string, "
              "wheelchair_boarding string")
    stops = spark.createDataFrame(rows, schema)
    got = {f"{r.dataset_id}_{r.stop_id}": r.cluster_id for r in clusters.station_clusters(stops).collect()}
    nodes = [(f"{r.dataset_id}_{r.stop_id}", r.name, r.cell_lat, r.cell_lon)
             for r in clusters.station_nodes(stops).collect()]
    assert got == union_find_clusters(nodes)
    assert "0_Z" not in got


def test_estimates_close_to_exact(spark):
    rows = stop_service_table(build_feeds(spark, GOLDEN), "20260601")
    est = {r.route_type: r.n_stations for r in estimates.approx_distinct_stations(rows).collect()}
    assert est == {"tramway": 2, "bus TAD": 1, "bus": 1}
    q = {r.route_type: (r.n_rows, r.p50) for r in estimates.approx_peak_quantiles(rows).collect()}
    assert q["tramway"] == (2, 2)


def test_flagship_plan_has_no_python_or_cartesian_step(spark):
    out = stop_service_table(build_feeds(spark, GOLDEN), "20260601")
    plan = out._jdf.queryExecution().executedPlan().toString()
    for banned in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert banned not in plan
