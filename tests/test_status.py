"""Each status is produced by one change to the first golden feed."""

import copy
import re

import pytest

from feedkit import build_feeds
from golden import FEED_1, FEED_2
from railyard.plans.day import ServiceDay


def status_of(spark, feed, listed=None, heads=None):
    feeds = build_feeds(spark, {"1": feed, "2": FEED_2}, heads=heads)
    lst = spark.createDataFrame([(x,) for x in listed], "dataset_id string") if listed else None
    rows = ServiceDay(feeds, "20260601", listed=lst, materialize=False).status.collect()
    return {r.dataset_id: r.result for r in rows}


def without(feed, *names):
    return {k: v for k, v in feed.items() if k not in names}


def drop_column(text, column):
    lines = text.strip("\n").split("\n")
    header = lines[0].split(",")
    i = header.index(column)
    return "\n".join(",".join(c for j, c in enumerate(line.split(",")) if j != i) for line in lines) + "\n"


def test_success(spark):
    assert status_of(spark, FEED_1) == {"1": "success", "2": "success"}


def test_not_found(spark):
    assert status_of(spark, FEED_1, listed=["1", "2", "77"])["77"] == "not found"


def test_failed_extract(spark):
    # Made up for the test: the first bytes of an HTML error page instead of a zip.
    assert status_of(spark, FEED_1, heads={"1": b"<!DO"})["1"] == "failed extract"


def test_missing_files(spark):
    assert status_of(spark, without(FEED_1, "routes.txt", "trips.txt"))["1"] == "missing routes,trips"


def test_invalid_schema(spark):
    feed = dict(FEED_1, **{"stops.txt": drop_column(FEED_1["stops.txt"], "stop_id")})
    assert status_of(spark, feed)["1"] == "invalid schema"


def test_no_stops(spark):
    feed = dict(FEED_1, **{"stops.txt": FEED_1["stops.txt"].split("\n")[0] + "\n"})
    assert status_of(spark, feed)["1"] == "no stops"


def test_no_services(spark):
    assert status_of(spark, without(FEED_1, "calendar.txt", "calendar_dates.txt"))["1"] == "no services"


def test_processing_error_without_service_id(spark):
    feed = dict(FEED_1, **{"trips.txt": drop_column(FEED_1["trips.txt"], "service_id")})
    assert status_of(spark, feed)["1"] == "processing error"


@pytest.mark.parametrize("change", ["subfolder", "bom", "calendars"])
def test_success_variants(spark, change):
    feed = copy.deepcopy(FEED_1)
    if change == "subfolder":
        feed = {f"export/{k}": v for k, v in feed.items()}
    elif change == "bom":
        feed["stops.txt"] = "\ufeff" + feed["stops.txt"]
    else:
        feed["calendars.txt"] = feed.pop("calendar.txt")
    assert status_of(spark, feed)["1"] == "success"


def test_processing_error_without_stop_sequence_when_peak_calls(spark):
    feed = dict(FEED_1, **{"stop_times.txt": drop_column(FEED_1["stop_times.txt"], "stop_sequence")})
    assert status_of(spark, feed)["1"] == "processing error"


def test_no_sequence_without_peak_calls_is_success(spark):
    # Every arrival moved out of the peak hours.
    text = re.sub(r",0?[78]:", ",10:", drop_column(FEED_1["stop_times.txt"], "stop_sequence"))
    feed = dict(FEED_1, **{"stop_times.txt": text})
    assert status_of(spark, feed)["1"] == "success"
