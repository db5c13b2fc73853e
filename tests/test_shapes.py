"""Route lengths and speeds on small made-up shapes, worked out by hand."""

import math

import pytest

from railyard.operators import shapes

DEGREE = 6371 * math.pi / 180  # kilometres along a meridian


def test_lengths_and_speeds_by_hand(spark):
    def point(row, feed, shape, lat, lon, place):
        return feed, row, shape, lat, lon, place

    drawn = spark.createDataFrame([
        # Out of file order; one place twice (the first line counts); a comma, a missing place and a missing value.
        point(4, "a", "s", "2.0", "0.0", "30"), point(1, "a", "s", "0.0", "0.0", " 5 "), point(2, "a", "s", "1.0", "0", "10"),
        point(3, "a", "s", "9.0", "9.0", "10"), point(5, "a", "s", "3,5", "0.0", "40"), point(6, "a", "s", "4.0", "0.0", "x"),
        point(7, "a", "s", None, "0.0", "50"),
        point(8, "a", "equator", "0", "179.5", "1"), point(9, "a", "equator", "0", "-179.5", "2"),
        point(10, "a", "dot", "1", "1", "1"), point(1, "b", "s", "0", "0", "1"), point(2, "b", "s", "0", "0", "2")],
        "dataset_id string, row_no long, shape_id string, shape_pt_lat string, shape_pt_lon string, shape_pt_sequence string")
    lengths = {(r.dataset_id, r.shape_id): r.length_km for r in shapes.shape_lengths(drawn).collect()}
    assert lengths == {("a", "s"): pytest.approx(2 * DEGREE), ("a", "equator"): pytest.approx(DEGREE), ("b", "s"): 0.0}

    trips = spark.createDataFrame([("a", "r", "t1", "s"), ("a", "r", "t1", "s"), ("a", "r", "t2", "equator"), ("a", "r", "t3", "s"),
                                   ("a", "r2", "t4", "s"), ("a", "r3", "t5", "dot"), ("a", "r4", None, "s"), ("b", "r", "t1", "s")],
                                  "dataset_id string, route_id string, trip_id string, shape_id string")
    times = spark.createDataFrame([("a", "t1", "23:30:00"), ("a", "t1", " 25:30:00"), ("a", "t1", "9h00"), ("a", "t1", None),
                                   ("a", "t2", "8:00:00"), ("a", "t2", "9:00:00"), ("a", "t3", "08:00:00"), ("a", "t4", "07:00:00"),
                                   ("b", "t1", "07:00:00"), ("b", "t1", "07:10:00")],
                                  "dataset_id string, trip_id string, arrival_time string")
    got = {(r.dataset_id, r.route_id): tuple(r)[2:] for r in shapes.route_length_speed(drawn, trips, times).collect()}
    # Trips t1 and t2 cover three degrees in three hours; t3 and t4 take no time.
    assert got == {("a", "r"): (3, pytest.approx(2 * DEGREE), pytest.approx(DEGREE)),
                   ("a", "r2"): (1, pytest.approx(2 * DEGREE), None), ("b", "r"): (1, 0.0, 0.0)}
