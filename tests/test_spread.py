"""Large tables are dealt to more tasks as they grow, with the same rows."""

from feedkit import build_feeds
from golden import GOLDEN
from railyard.operators import cleaning
from railyard.plans.day import ServiceDay, service_groups


def test_stop_times_get_tasks_by_their_rows(spark, monkeypatch):
    monkeypatch.setattr(cleaning, "ROWS_PER_TASK", 10)
    rows = spark.createDataFrame(
        [("a", n, str(n // 2), "07:00:00", "s", "1", None, "0") for n in range(200)],
        "dataset_id string, row_no long, trip_id string, arrival_time string, stop_id string, stop_sequence string, "
        "pickup_type string, drop_off_type string")
    for result in (cleaning.stop_time_defaults(rows), cleaning.distinct_rows(rows)):
        assert result.rdd.getNumPartitions() == 20
        assert result.count() == result.select("trip_id").distinct().count() == 100


def test_calls_of_a_day_too(spark, monkeypatch, capsys):
    monkeypatch.setattr(cleaning, "ROWS_PER_TASK", 1)
    feeds = build_feeds(spark, GOLDEN)
    ServiceDay(feeds, "20260601").calls.explain()
    assert f", {feeds.stop_times.count()}), REPARTITION_BY_NUM" in capsys.readouterr().out


def test_tasks_are_bounded_by_rows_as_soon_as_every_core_has_one(spark, monkeypatch):
    monkeypatch.setattr(cleaning, "ROWS_PER_TASK", 10)
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "50")
    try:
        dealt = cleaning.spread(spark.range(200).selectExpr("id % 40 AS trip_id"), "trip_id")
        assert dealt.rdd.getNumPartitions() == 20
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)


def test_calls_are_not_dealt_by_route(spark, capsys):
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        ServiceDay(build_feeds(spark, GOLDEN), "20260601").calls.explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
    last = next(line for line in capsys.readouterr().out.splitlines() if "Exchange hashpartitioning" in line)
    assert "stop_id" in last and "route_id" not in last


def test_distinct_stop_times_stay_side_by_side_by_trip(spark, capsys):
    rows = spark.createDataFrame([("a", 1, "t", "s"), ("a", 2, "t", "s"), ("a", 3, None, "s"), ("a", 4, None, "s"), ("a", 5, None, None),
                                  ("a", 6, "", "s"), ("a", 7, "", "s"), ("b", 1, "t", "s")],
                                 "dataset_id string, row_no long, trip_id string, stop_id string")
    result = cleaning.distinct_rows(rows)
    assert sorted(map(str, result.collect())) == sorted(map(str, rows.drop("row_no").distinct().collect()))
    assert result.count() == 5
    result.explain()
    exchange = next(line for line in capsys.readouterr().out.splitlines() if "REPARTITION" in line)
    assert "trip_id" in exchange and "stop_id" not in exchange


def test_dates_can_share_their_counted_calls(spark):
    feeds = build_feeds(spark, GOLDEN)
    dates = ["20260525", "20260601"]
    shared = service_groups(feeds, dates)
    for date in dates:
        alone = ServiceDay(feeds, date).groups
        rolled = ServiceDay(feeds, date, by_service=shared).groups
        assert sorted(map(str, rolled.select(alone.columns).collect())) == sorted(map(str, alone.collect()))
    assert ServiceDay(feeds, "20260601", by_service=shared).groups.count() > 0
