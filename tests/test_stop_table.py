from pyspark.sql import functions as F

from feedkit import build_feeds
from golden import EXPECTED_ROWS, GOLDEN
from railyard.plans.day import ServiceDay
from railyard.plans.stop_table import OUTPUT_COLUMNS, dedup_exact, dedup_grid, stop_rows, stop_service_table


def main_columns(df):
    return {(r.stop_id, r.route_id, r.stop_name_red, r.route_short_name, r.route_type, r.freq_ppm_max,
             r.ligne_ad, r.ligne_ad_partiel) for r in df.collect()}


def test_golden_feeds_give_expected_rows(spark):
    feeds = build_feeds(spark, GOLDEN)
    out = stop_service_table(feeds, "20260601")
    assert out.columns == OUTPUT_COLUMNS
    assert main_columns(out) == EXPECTED_ROWS


def test_golden_details(spark):
    feeds = build_feeds(spark, GOLDEN)
    rows = {(r.stop_id, r.route_id): r for r in stop_service_table(feeds, "20260601").collect()}
    tram = rows[("1_Area:10", "1_L:T")]
    assert tram.agency_lang == "FR"
    assert tram.agency_name == "Réseau Un"
    assert tram.stop_name == "Gare De Saint-Denis"
    assert tram.stop_id_red == "10"
    assert tram.date_extraction == "2026-06-01"
    assert tram.latitude == 48.9351
    other = rows[("2_M", "2_L:T")]
    assert other.agency_id == ""
    assert other.route_long_name == "A"
    assert other.stop_id_red == "2_M"


def test_quotes_go_and_agencies_are_prefixed(spark):
    quoted = dict(GOLDEN["1"])
    quoted["stops.txt"] = quoted["stops.txt"].replace("M,avenue de l'église", 'M,"avenue ""de"" l\'église"')
    rows = {(r.stop_id, r.route_id): r for r in stop_service_table(build_feeds(spark, {"1": quoted, "2": GOLDEN["2"]})).collect()}
    assert {(r.stop_name, r.agency_id) for r in rows.values()} == {
        ("Gare De Saint-Denis", "1_A1"), ("Avenue De L'Église", "1_A1"), ("Av. Eglise", "")}
    assert {key[:2] for key in rows} == {row[:2] for row in EXPECTED_ROWS}


def test_status_of_golden_feeds(spark):
    feeds = build_feeds(spark, GOLDEN)
    status = {r.dataset_id: r.result for r in ServiceDay(feeds, "20260601").status.collect()}
    assert status == {"1": "success", "2": "success"}


def test_grid_step_implies_exact_step(spark):
    feeds = build_feeds(spark, GOLDEN)
    rows = stop_rows(ServiceDay(feeds, "20260601"))
    grid = dedup_grid(rows)
    assert sorted(map(tuple, dedup_grid(dedup_exact(rows)).collect())) == sorted(map(tuple, grid.collect()))
    # Applying the dedup twice changes nothing.
    assert sorted(map(tuple, dedup_grid(grid).collect())) == sorted(map(tuple, grid.collect()))


def test_repartitioning_changes_nothing(spark):
    feeds = build_feeds(spark, GOLDEN)
    spread = feeds.with_tables(stop_times=feeds.stop_times.repartition(7, F.col("row_no")))
    a = stop_service_table(feeds, "20260601").collect()
    b = stop_service_table(spread, "20260601").collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
