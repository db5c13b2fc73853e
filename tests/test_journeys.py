"""Earliest arrivals on small made-up timetables: by hand, and against a plain search."""

import random

from railyard.operators import journeys
from railyard.storage import bucketed

COLUMNS = ("dataset_id string, trip_id string, station_id string, stop_sequence string, arrival_time string, "
           "pickup_type string, drop_off_type string")


def arrivals(spark, rows, start=7 * 3600):
    calls = journeys.timed_calls(spark.createDataFrame(rows, COLUMNS))
    found = journeys.earliest_arrivals(calls, journeys.busiest_stations(calls), start).collect()
    assert len(found) == len({(r.dataset_id, r.station_id) for r in found})
    return {(r.dataset_id, r.station_id): (r.origin_station_id, r.travel_seconds) for r in found}


def test_changes_night_hours_and_closed_doors(spark):
    rows = [
        ("a", "1", "A", "1", "07:10:00", "0", "0"), ("a", "1", "B", "2", "07:20:00", "0", "0"),
        ("a", "1", "C", " 3 ", "8:00:00", "0", "1"),  # nobody may leave here
        ("a", "2", "B", "10", "07:20:00", "0", "0"), ("a", "2", "D", "20", "07:30:00", "0", "0"),  # boarded as one arrives
        ("a", "3", "B", "1", "07:19:00", "0", "0"), ("a", "3", "E", "2", "07:25:00", "0", "0"),  # just missed
        ("a", "4", "D", "1", "23:50:00", "0", "0"), ("a", "4", "E", "2", "25:10:00", "0", "0"),
        ("a", "5", "D", "1", "08:00:00", "1", "0"), ("a", "5", "F", "2", "08:10:00", "0", "0"),  # nobody may board at D
        ("a", "6", "D", "1", "8h00", "0", "0"), ("a", "6", "G", "2", "08:10:00", "0", "0"),  # unreadable time
        ("a", "7", "A", "1", "07:15:00", "0", "0"), ("a", "8", "A", "1", "06:59:00", "0", "0"),
        ("a", "9", "A", "1", "08:30:00", "0", "0"), ("a", "10", "A", "1", "08:59:00", "0", "0"),
        ("b", "1", "A", "1", "07:05:00", "0", "0"), ("b", "1", "Z", "2", "07:06:00", "0", "0"),  # another feed
        ("c", "1", "N", "1", "12:00:00", "0", "0")]  # no peak calls
    assert arrivals(spark, rows) == {("a", "A"): ("A", 0), ("a", "B"): ("A", 1200), ("a", "D"): ("A", 1800),
                                     ("a", "E"): ("A", 65400), ("b", "A"): ("A", 0), ("b", "Z"): ("A", 360)}


def plain_search(calls, origin, start):
    best, changed = {origin: start}, True
    while changed:
        changed = False
        for trip, station, place, time, boards, _ in calls:
            if boards != "1" and station in best and time >= best[station]:
                for trip2, to, place2, time2, _, leaves in calls:
                    if trip2 == trip and place2 > place and time2 >= time and leaves != "1" and time2 < best.get(to, 1 << 40):
                        best[to], changed = time2, True
    return best


def test_equals_a_plain_search(spark):
    rng = random.Random(4)
    rows, plain = [], []
    for trip in range(40):
        time = rng.randrange(6 * 60, 12 * 60)
        for place in range(rng.randint(2, 7)):
            time += rng.choice([0, 3, 8, 20, -2])  # some clocks run backwards, as in real files
            station, boards, leaves = f"S{rng.randrange(25)}", rng.choice("0001"), rng.choice("0021")
            sequence = place // rng.choice([1, 1, 2])
            rows.append(("f", f"t{trip}", station, str(sequence), f"{time // 60}:{time % 60:02}:00", boards, leaves))
            plain.append((trip, station, sequence, time * 60, boards, leaves))
    got = arrivals(spark, rows)
    origin = next(iter(got.values()))[0]
    want = plain_search(plain, origin, 7 * 3600)
    assert {station: seconds for (_, station), (_, seconds) in got.items()} == {s: t - 7 * 3600 for s, t in want.items()}
    assert len(want) > 10


def test_no_calls(spark):
    assert arrivals(spark, []) == {}


def test_calls_are_dealt_once_for_all_rounds(spark, capsys):
    calls = spark.range(100).selectExpr("id % 7 AS trip_id", "id AS place")
    with bucketed(calls, 4, "trip_id") as stored:
        joined = stored.join(stored.groupBy("trip_id").count().hint("merge"), "trip_id")
        joined.explain()
        assert "Exchange" not in capsys.readouterr().out
        assert joined.count() == 100
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("railyard_")]
