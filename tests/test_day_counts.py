"""Calls by hour, trips by day and the overlap of feeds, against rows worked out by hand."""

import datetime

from feedkit import ZIP_HEAD, build_feeds
from railyard.operators.network import hourly_calls
from railyard.operators.overlap import aggregate_overlap
from railyard.operators.service import daily_active_trips
from railyard.sources.tables import ARCHIVES_SCHEMA


def test_calls_by_hour(spark):
    calls = spark.createDataFrame([
        ("1", "A", "R1", "07:59:00"), ("1", "A", "R1", "08:00:00"), ("1", "A", "R2", "08:30:00"), ("1", "A", "R2", "08:59:59"),
        ("1", "A", "R1", "25:10:00"), ("1", "A", "R1", None), ("2", "A", "R1", "08:00:00")],
        "dataset_id string, station_id string, route_id string, arrival_time string")
    assert sorted((r.dataset_id, r.station_id, int(r.hour), r.n_calls, r.n_routes) for r in hourly_calls(calls).collect()) == [
        ("1", "A", 7, 1, 1), ("1", "A", 8, 3, 2), ("1", "A", 25, 1, 1), ("2", "A", 8, 1, 1)]


def test_trips_by_day(spark):
    feeds = build_feeds(spark, {"1": {
        "trips.txt": "route_id,service_id,trip_id\nR,WEEK,t1\nR,WEEK,t2\nR,WEEK,t2\nR,FAIR,t3\nR,,t4\n",
        "calendar.txt": "service_id,monday,tuesday,wednesday,thursday,friday,saturday,sunday,start_date,end_date\n"
                        "WEEK,1,1,1,1,1,0,0,20260101,20260602\n",
        "calendar_dates.txt": "service_id,date,exception_type\nFAIR,20260602,1\nWEEK,20260601,2\nEMPTY,20260603,1\n"}})
    got = daily_active_trips(feeds.trips, feeds.calendar, feeds.calendar_dates, "20260531", "20260604")
    # Sunday; Monday, taken out; Tuesday with the fair; a service without trips; after the calendar's end.
    assert sorted(map(tuple, got.collect())) == [
        ("1", "20260531", 0, 0), ("1", "20260601", 0, 0), ("1", "20260602", 2, 3), ("1", "20260603", 1, 0), ("1", "20260604", 0, 0)]


def test_overlap_of_a_feed_with_its_aggregate(spark):
    matches = spark.createDataFrame([(1, 9), (1, 9), (2, 9), (3, 8), (4, None)], "resources_id long, agregat_resources_id long")
    picks = spark.createDataFrame([
        ("1", "a", "gare", "T1", "tramway"), ("1", "b", "mairie", "5", "bus"), ("1", "c", "port", "5", "bus"), ("1", "d", "parc", "5", "bus"),
        ("9", "x", "gare", "T1", "tramway"), ("9", "y", "gare", "T1", "tramway"), ("9", "z", "mairie", "6", "bus"), ("9", "w", "port", "5", "bus")],
        "dataset_id string, station_id string, stop_name_red string, route_short_name string, label string")
    # The port of the aggregate lies elsewhere, its town hall has another line, and its station is listed twice.
    places = {"a": "48.1001", "x": "48.1002", "y": "48.1001", "b": "48.2", "z": "48.2", "c": "48.3", "w": "48.4", "d": "48.5"}
    stations = picks.select("dataset_id", "station_id").collect()
    stations = spark.createDataFrame([(d, s, places[s], "2.0") for d, s in stations],
                                     "dataset_id string, station_id string, station_lat string, station_lon string")
    landed = datetime.datetime(2026, 6, 1)
    archives = spark.createDataFrame([(f"/landing/2026-06-01/{d}/gtfs.zip", landed, 10, bytearray(ZIP_HEAD)) for d in (1, 2, 3, 9)],
                                     ARCHIVES_SCHEMA)
    got = aggregate_overlap(matches, picks, stations, archives)
    assert sorted(map(tuple, got.collect())) == [(1, 9, 4, 1, 0.25), (2, 9, 0, 0, None)]
