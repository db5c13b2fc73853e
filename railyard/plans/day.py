"""The network of one service day, built once and shared by every job that needs it.

Building the pieces as attributes of one object means the large joins and the
single aggregation of the calls appear once in a plan, so Spark reuses their
shuffles when several outputs are derived from them.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railyard import config
from railyard.functions.text import reduce_stop_name
from railyard.operators import cleaning, ingest, lines, network, service, status
from railyard.sources.tables import Feeds
from railyard.storage import checkpointed


@dataclass
class ServiceDay:
    """All feeds on one service date (``YYYYMMDD``)."""

    feeds: Feeds
    service_date: str = config.DEFAULT_SERVICE_DATE
    first_hour: int = config.PEAK_FIRST_HOUR
    last_hour: int = config.PEAK_LAST_HOUR
    # Catalogue resource ids as text (column dataset_id); listed feeds never landed are 'not found'.
    listed: DataFrame | None = None
    # Checkpoint the small shared tables (members, call groups, ledger) to cut plans short.
    materialize: bool = True
    # Call groups by service from ``service_groups``, when several dates are built from the same feeds.
    by_service: DataFrame | None = None

    def _keep(self, df: DataFrame, name: str) -> DataFrame:
        return checkpointed(df, name) if self.materialize else df

    # Ingest and validation -------------------------------------------------
    @cached_property
    def picked(self) -> DataFrame:
        return self._keep(ingest.archive_members(self.feeds.archives, self.feeds.members), "members")

    @cached_property
    def manifest(self) -> DataFrame:
        return self._keep(ingest.manifest(self.picked), "manifest")

    # Calendar --------------------------------------------------------------
    @cached_property
    def services(self) -> DataFrame:
        return service.active_services(self.feeds.calendar, self.feeds.calendar_dates, self.service_date)

    @cached_property
    def trips_active(self) -> DataFrame:
        return service.active_trips(self.feeds.trips, self.services)

    # Stops and routes ------------------------------------------------------
    @cached_property
    def stops_first(self) -> DataFrame:
        return network.first_stops(self.feeds.stops)

    @cached_property
    def stations(self) -> DataFrame:
        return network.parent_station(self.stops_first)

    @cached_property
    def station_names(self) -> DataFrame:
        """(dataset_id, station_id, station_name, station_lat, station_lon, stop_name_red).

        Names are reduced once per station, before any join with the calls.
        """
        return self._keep(self.stops_first.select(
            "dataset_id", F.col("stop_id").alias("station_id"),
            F.col("stop_name").alias("station_name"), F.col("stop_lat").alias("station_lat"),
            F.col("stop_lon").alias("station_lon"),
            reduce_stop_name(F.col("stop_name")).alias("stop_name_red")), "stations")

    @cached_property
    def routes_first(self) -> DataFrame:
        named = cleaning.route_name_fallback(self.feeds.routes, self.manifest)
        return self._keep(network.first_routes(named), "routes")

    @cached_property
    def agencies(self) -> DataFrame:
        return self._keep(cleaning.agency_defaults(self.feeds.agency, self.feeds.routes, self.manifest),
                          "agencies")

    @cached_property
    def route_agency(self) -> DataFrame:
        """Each route (first row per id) with its agency id, name and language."""
        routes = cleaning.routes_with_agency(self.routes_first, self.agencies, self.manifest)
        order = F.coalesce(F.col("row_no"), F.lit(2 ** 63 - 1))
        agencies = cleaning.first_per_key(
            self.agencies.where(F.col("agency_id").isNotNull()).withColumn("_o", order)
            .drop("row_no"), ["dataset_id", "agency_id"], order="_o")
        return routes.join(agencies.drop("_o"), ["dataset_id", "agency_id"], "left")

    # Calls and measures ----------------------------------------------------
    @cached_property
    def stop_times(self) -> DataFrame:
        return cleaning.stop_time_defaults(self.feeds.stop_times)

    @cached_property
    def calls(self) -> DataFrame:
        stop_times = cleaning.spread(self.feeds.stop_times, "dataset_id", "trip_id")
        return network.stop_calls(stop_times, self.trips_active, self.stations, self.routes_first)

    @cached_property
    def groups(self) -> DataFrame:
        if self.by_service is not None:
            return self._keep(network.groups_of_services(self.by_service, self.services), "call-groups")
        return self._keep(network.call_groups(self.calls, self.first_hour, self.last_hour), "call-groups")

    @cached_property
    def pairs(self) -> DataFrame:
        return network.station_route_pairs(self.groups, self.routes_first)

    @cached_property
    def peak_feeds(self) -> DataFrame:
        """Feeds with peak calls, as far as the ledger needs them.

        The ledger only asks this of feeds whose stop times declare no
        stop_sequence, so unless the call groups are already built, the calls
        are computed for those feeds alone (usually none), not for the network.
        """
        if "groups" in self.__dict__:
            return self.groups.where(F.col("n_peak") > 0).select("dataset_id").distinct()
        lacking = cleaning.per_feed(
            self.manifest.where((F.col("table_name") == "stop_times") & F.col("readable")
                                & ~F.array_contains("columns", "stop_sequence")).select("dataset_id").distinct())
        def only(df):
            return df.join(lacking, "dataset_id", "left_semi")

        trips = service.active_trips(only(self.feeds.trips), self.services)
        calls = network.stop_calls(only(self.feeds.stop_times), trips, self.stations, self.routes_first)
        return network.peak_calls(calls, self.first_hour, self.last_hour).select("dataset_id").distinct()

    @cached_property
    def modes(self) -> DataFrame:
        return lines.route_modes(self.pairs)

    @cached_property
    def lines(self) -> DataFrame:
        """Station × route pairs of principal lines, with name, label and priority."""
        named = (self.pairs
                 .join(self.routes_first.select("dataset_id", "route_id", "route_short_name"),
                       ["dataset_id", "route_id"])
                 .join(self.modes.select("dataset_id", "route_id", "label", "priority"),
                       ["dataset_id", "route_id"]))
        return lines.principal_line(named)

    @cached_property
    def picks(self) -> DataFrame:
        """Route variants merged: one row per feed, short name, reduced station name, station."""
        with_names = self.lines.join(
            self.station_names.select("dataset_id", "station_id", "stop_name_red"),
            ["dataset_id", "station_id"], "left")
        return self._keep(lines.station_line_pick(with_names), "line-picks")

    # Status ----------------------------------------------------------------
    @cached_property
    def status(self) -> DataFrame:
        """(dataset_id, result) for every landed or listed feed on the date."""
        return self._keep(status.feed_status(
            self.feeds.archives, self.picked, self.manifest, self.feeds.stops,
            self.feeds.calendar, self.feeds.calendar_dates, self.services, self.peak_feeds,
            listed=self.listed, service_date=self.service_date), "status")


def service_groups(feeds: Feeds, dates: list[str]) -> DataFrame:
    """Call groups by service of all services that run on any of ``dates``.

    Dates share most of their services, so the stop times are read and joined once instead of once for each date.
    """
    day = ServiceDay(feeds, dates[0])
    running = reduce(DataFrame.unionByName, [service.active_services(feeds.calendar, feeds.calendar_dates, d) for d in dates])
    trips = service.active_trips(feeds.trips, running.distinct())
    stop_times = cleaning.spread(feeds.stop_times, "dataset_id", "trip_id")
    calls = network.stop_calls(stop_times, trips, day.stations, day.routes_first, with_service=True)
    return checkpointed(network.call_groups(calls, day.first_hour, day.last_hour), "service-groups")
