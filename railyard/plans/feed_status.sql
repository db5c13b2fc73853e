-- Status ledger of 2026-06-01: one row per landed or listed feed (DuckDB).
-- Reference statement of what the feed status job returns, over the landed tables as views.
WITH
disc AS (
  SELECT regexp_extract(path, '([^/]*)/gtfs\.zip$', 1) AS dataset_id, path, head
  FROM feed_archives WHERE regexp_matches(path, '(^|/)gtfs\.zip$')),
readable_zip AS (SELECT * FROM disc WHERE head = '\x50\x4B\x03\x04'::BLOB),
entries AS (
  SELECT z.dataset_id, m.entry_no, m.entry_name, m.header_line, regexp_extract(m.entry_name, '[^/]*$', 0) AS file_name
  FROM feed_members m JOIN readable_zip z ON m.archive_path = z.path),
picked AS (
  SELECT dataset_id, file_name, min({'e': entry_no, 'n': entry_name, 'h': header_line}).n AS entry_name,
    min({'e': entry_no, 'n': entry_name, 'h': header_line}).e AS entry_no,
    min({'e': entry_no, 'n': entry_name, 'h': header_line}).h AS header_line
  FROM entries
  WHERE file_name IN ('stop_times.txt', 'stops.txt', 'routes.txt', 'trips.txt', 'agency.txt',
                      'calendar.txt', 'calendars.txt', 'calendar_dates.txt')
  GROUP BY dataset_id, file_name),
named_files AS (
  SELECT dataset_id, file_name,
    list_transform(string_split(replace(replace(header_line, chr(65279), ''), '"', ''), ','),
      lambda x: coalesce(nullif(trim(regexp_replace(lower(strip_accents(x)), '[^a-z0-9]+', '_', 'g'), '_'), ''),
                    'col')) AS names
  FROM picked),
manifest AS (
  SELECT dataset_id,
    CASE WHEN file_name = 'calendars.txt' THEN 'calendar' ELSE replace(file_name, '.txt', '') END AS table_name,
    names
  FROM named_files f
  WHERE len(list_distinct(names)) = len(names)
    AND NOT (file_name = 'calendars.txt' AND EXISTS (
      SELECT 1 FROM picked p WHERE p.dataset_id = f.dataset_id AND p.file_name = 'calendar.txt'))),
fl AS (
  SELECT dataset_id,
    list(table_name) AS tables, bool_or(table_name = 'stops') AS t_stops, bool_or(table_name = 'routes') AS t_routes,
    bool_or(table_name = 'trips') AS t_trips, bool_or(table_name = 'stop_times') AS t_stop_times,
    bool_or(table_name = 'stops' AND list_contains(names, 'stop_id')) AS stops_stop_id,
    bool_or(table_name = 'stops' AND list_contains(names, 'stop_name')) AS stops_stop_name,
    bool_or(table_name = 'stops' AND list_contains(names, 'stop_lat')) AS stops_stop_lat,
    bool_or(table_name = 'stops' AND list_contains(names, 'stop_lon')) AS stops_stop_lon,
    bool_or(table_name = 'routes' AND list_contains(names, 'route_id')) AS routes_route_id,
    bool_or(table_name = 'routes' AND list_contains(names, 'route_type')) AS routes_route_type,
    bool_or(table_name = 'routes' AND list_contains(names, 'route_short_name')) AS routes_short,
    bool_or(table_name = 'routes' AND list_contains(names, 'route_long_name')) AS routes_long,
    bool_or(table_name = 'routes' AND list_contains(names, 'agency_id')) AS routes_agency_id,
    bool_or(table_name = 'trips' AND list_contains(names, 'trip_id')) AS trips_trip_id,
    bool_or(table_name = 'trips' AND list_contains(names, 'route_id')) AS trips_route_id,
    bool_or(table_name = 'trips' AND list_contains(names, 'service_id')) AS trips_service_id,
    bool_or(table_name = 'stop_times' AND list_contains(names, 'trip_id')) AS st_trip_id,
    bool_or(table_name = 'stop_times' AND list_contains(names, 'stop_id')) AS st_stop_id,
    bool_or(table_name = 'stop_times' AND list_contains(names, 'stop_sequence')) AS st_stop_sequence,
    bool_or(table_name = 'calendar' AND list_contains(names, 'monday')) AS cal_monday,
    bool_or(table_name = 'calendar' AND list_contains(names, 'service_id')) AS cal_service_id,
    bool_or(table_name = 'calendar' AND list_contains(names, 'start_date')) AS cal_start,
    bool_or(table_name = 'calendar' AND list_contains(names, 'end_date')) AS cal_end,
    bool_or(table_name = 'calendar_dates' AND list_contains(names, 'date')) AS cd_date,
    bool_or(table_name = 'calendar_dates' AND list_contains(names, 'service_id')) AS cd_service_id,
    bool_or(table_name = 'calendar_dates' AND list_contains(names, 'exception_type')) AS cd_exception_type,
    bool_or(table_name = 'agency' AND list_contains(names, 'agency_id')) AS agency_agency_id
  FROM manifest GROUP BY dataset_id),
services AS (
  SELECT dataset_id, service_id FROM (
    SELECT dataset_id, service_id FROM feed_calendar
    WHERE start_date <= '20260601' AND '20260601' <= end_date AND monday = '1' AND service_id IS NOT NULL
    UNION
    SELECT dataset_id, service_id FROM feed_calendar_dates
    WHERE date = '20260601' AND exception_type = '1' AND service_id IS NOT NULL) s
  WHERE NOT EXISTS (SELECT 1 FROM feed_calendar_dates r WHERE r.dataset_id = s.dataset_id
                    AND r.service_id = s.service_id AND r.date = '20260601' AND r.exception_type = '2')),
trips_active AS (
  SELECT DISTINCT dataset_id, route_id, service_id, trip_id, trip_headsign, direction_id, shape_id
  FROM feed_trips t
  WHERE (trip_id IS NOT NULL OR route_id IS NOT NULL)
    AND EXISTS (SELECT 1 FROM services s WHERE s.dataset_id = t.dataset_id AND s.service_id = t.service_id)),
stops_first AS (
  SELECT DISTINCT ON (dataset_id, stop_id) * FROM feed_stops WHERE stop_id IS NOT NULL
  ORDER BY dataset_id, stop_id, row_no),
stations AS (
  SELECT dataset_id, stop_id,
    CASE WHEN parent_station IS NOT NULL AND parent_station <> '' THEN parent_station ELSE stop_id END AS station_id
  FROM stops_first),
routes_named AS (
  SELECT r.dataset_id, r.row_no, r.route_id, r.agency_id, r.route_type, fl.routes_agency_id,
    coalesce(nullif(CASE WHEN fl.routes_short THEN r.route_short_name ELSE r.route_long_name END, ''),
             CASE WHEN fl.routes_long THEN r.route_long_name ELSE r.route_short_name END) AS route_short_name,
    CASE WHEN fl.routes_long THEN r.route_long_name ELSE r.route_short_name END AS route_long_name
  FROM feed_routes r JOIN fl USING (dataset_id)
  WHERE (fl.routes_short OR fl.routes_long) AND r.route_id IS NOT NULL),
routes_first AS (
  SELECT DISTINCT ON (dataset_id, route_id) * FROM routes_named ORDER BY dataset_id, route_id, row_no),
st AS (
  SELECT dataset_id, trip_id, arrival_time, stop_id, stop_sequence,
    coalesce(pickup_type, '0') AS pickup_type, coalesce(drop_off_type, '0') AS drop_off_type
  FROM (SELECT DISTINCT dataset_id, trip_id, arrival_time, stop_id, stop_sequence, pickup_type, drop_off_type
        FROM feed_stop_times WHERE trip_id IS NOT NULL)),
calls AS (
  SELECT st.dataset_id, st.trip_id, st.stop_id, s.station_id, t.route_id, r.route_type, r.route_short_name,
    st.arrival_time, st.stop_sequence, st.pickup_type, st.drop_off_type,
    CASE WHEN regexp_full_match(trim(split_part(st.arrival_time, ':', 1)), '[0-9]+')
         THEN TRY_CAST(trim(split_part(st.arrival_time, ':', 1)) AS INTEGER) END AS hour
  FROM st
  JOIN trips_active t ON t.dataset_id = st.dataset_id AND t.trip_id = st.trip_id
  JOIN stations s ON s.dataset_id = st.dataset_id AND s.stop_id = st.stop_id
  JOIN routes_first r ON r.dataset_id = st.dataset_id AND r.route_id = t.route_id),
peak_counts AS (
  SELECT dataset_id, stop_id, station_id, route_id, route_type, stop_sequence, count(*) AS n
  FROM calls WHERE (pickup_type = '0' OR drop_off_type = '0') AND hour BETWEEN 7 AND 8
  GROUP BY ALL),
peak_frequency AS (
  SELECT dataset_id, station_id, route_id, max(n) AS freq FROM peak_counts GROUP BY ALL),
flags AS (
  SELECT dataset_id, route_id, bool_and(drop_off_type = '2') AS ligne_ad,
    bool_or(drop_off_type = '2') AND NOT bool_and(drop_off_type = '2') AS ligne_ad_partiel
  FROM calls GROUP BY ALL),
peak_feeds AS (SELECT DISTINCT dataset_id FROM peak_counts),
status AS (
  SELECT d.dataset_id,
    CASE
      WHEN z.dataset_id IS NULL OR NOT EXISTS (SELECT 1 FROM picked p WHERE p.dataset_id = d.dataset_id)
        THEN 'failed extract'
      WHEN NOT (coalesce(fl.t_stops, false) AND coalesce(fl.t_routes, false) AND coalesce(fl.t_trips, false)
                AND coalesce(fl.t_stop_times, false))
        THEN 'missing ' || array_to_string(list_filter(['stops', 'routes', 'trips', 'stop_times'],
          lambda x: NOT list_contains(coalesce(fl.tables, []), x)), ',')
      WHEN NOT (fl.stops_stop_id AND fl.routes_route_id AND fl.trips_trip_id AND fl.trips_route_id
                AND fl.st_trip_id AND fl.st_stop_id) THEN 'invalid schema'
      WHEN NOT EXISTS (SELECT 1 FROM feed_stops s WHERE s.dataset_id = d.dataset_id AND s.stop_id IS NOT NULL)
        THEN 'no stops'
      WHEN (EXISTS (SELECT 1 FROM feed_calendar c WHERE c.dataset_id = d.dataset_id)
            AND coalesce(fl.cal_monday, false)
            AND NOT (coalesce(fl.cal_service_id, false) AND coalesce(fl.cal_start, false)
                     AND coalesce(fl.cal_end, false)))
        OR (EXISTS (SELECT 1 FROM feed_calendar_dates c WHERE c.dataset_id = d.dataset_id)
            AND (NOT coalesce(fl.cd_date, false)
                 OR (EXISTS (SELECT 1 FROM feed_calendar_dates c WHERE c.dataset_id = d.dataset_id
                             AND c.date = '20260601')
                     AND NOT (coalesce(fl.cd_service_id, false) AND coalesce(fl.cd_exception_type, false)))))
        THEN 'processing error'
      WHEN NOT EXISTS (SELECT 1 FROM services s WHERE s.dataset_id = d.dataset_id) THEN 'no services'
      WHEN NOT fl.trips_service_id OR NOT fl.routes_route_type OR NOT (fl.routes_short OR fl.routes_long)
        OR NOT fl.stops_stop_name OR NOT fl.stops_stop_lat OR NOT fl.stops_stop_lon
        OR (NOT fl.st_stop_sequence AND d.dataset_id IN (SELECT dataset_id FROM peak_feeds))
        THEN 'processing error'
      ELSE 'success' END AS result
  FROM (SELECT DISTINCT dataset_id FROM disc) d
  LEFT JOIN (SELECT DISTINCT dataset_id FROM readable_zip) z USING (dataset_id)
  LEFT JOIN fl USING (dataset_id)),
listed AS (
  SELECT DISTINCT CAST(r.id AS VARCHAR) AS dataset_id
  FROM (SELECT unnest(resources) AS r FROM catalog_datasets)
  WHERE (r.is_available IS NULL OR r.is_available) AND upper(trim(r.format)) = 'GTFS' AND r.id IS NOT NULL)
SELECT dataset_id, result FROM status
UNION ALL
SELECT dataset_id, 'not found' FROM listed WHERE dataset_id NOT IN (SELECT dataset_id FROM disc)
