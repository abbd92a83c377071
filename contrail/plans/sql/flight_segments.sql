SELECT flight_id, icao24, callsign, departure_ts, arrival_ts, avg_altitude, max_altitude, avg_speed, max_speed, origin_country, origin_lat, origin_lon, dest_lat, dest_lon, state_count, duration_min, flight_date, origin_airport, dest_airport, traveled_distance FROM (SELECT f.*,
  (SELECT icao FROM (SELECT a.icao, (12742.0 * asin(sqrt(least(1.0, pow(sin(radians(a.lat - f.origin_lat) / 2), 2) + cos(radians(f.origin_lat)) * cos(radians(a.lat)) * pow(sin(radians(a.lon - f.origin_lon) / 2), 2))))) AS km, a.ordinal FROM airports a) x
      WHERE km <= 50 ORDER BY km, ordinal LIMIT 1) AS origin_airport,
  (SELECT icao FROM (SELECT a.icao, (12742.0 * asin(sqrt(least(1.0, pow(sin(radians(a.lat - f.dest_lat) / 2), 2) + cos(radians(f.dest_lat)) * cos(radians(a.lat)) * pow(sin(radians(a.lon - f.dest_lon) / 2), 2))))) AS km, a.ordinal FROM airports a) x
      WHERE km <= 50 ORDER BY km, ordinal LIMIT 1) AS dest_airport,
  (12742.0 * asin(sqrt(least(1.0, pow(sin(radians(f.dest_lat - f.origin_lat) / 2), 2) + cos(radians(f.origin_lat)) * cos(radians(f.dest_lat)) * pow(sin(radians(f.dest_lon - f.origin_lon) / 2), 2))))) AS traveled_distance
FROM (SELECT icao24 || '_' || CAST(segment AS VARCHAR) AS flight_id, icao24,
  arg_min_null(callsign, api_timestamp) AS callsign,
  min(api_timestamp) AS departure_ts, max(api_timestamp) AS arrival_ts,
  avg(baro_altitude) AS avg_altitude, max(baro_altitude) AS max_altitude,
  avg(velocity) AS avg_speed, max(velocity) AS max_speed,
  arg_min_null(origin_country, api_timestamp) AS origin_country,
  arg_min_null(latitude, api_timestamp) AS origin_lat, arg_min_null(longitude, api_timestamp) AS origin_lon,
  arg_max_null(latitude, api_timestamp) AS dest_lat, arg_max_null(longitude, api_timestamp) AS dest_lon,
  count(*) AS state_count,
  (max(api_timestamp) - min(api_timestamp)) / 60.0 AS duration_min,
  (DATE '1970-01-01' + CAST(floor(min(api_timestamp) / 86400) AS INTEGER)) AS flight_date
FROM (SELECT *, icao24 || '_' || CAST(segment AS VARCHAR) AS flight_id FROM (
  SELECT *, sum(CAST(is_new_flight AS BIGINT)) OVER (PARTITION BY icao24 ORDER BY api_timestamp
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS segment
  FROM (
    SELECT *, (lag(api_timestamp) OVER w IS NULL)
              OR coalesce(lag(on_ground) OVER w AND NOT on_ground, false)
              OR coalesce(api_timestamp - lag(api_timestamp) OVER w > 600, false) AS is_new_flight
    FROM (SELECT * FROM (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY icao24, api_timestamp
    ORDER BY (latitude IS NULL OR isnan(latitude) OR longitude IS NULL OR isnan(longitude)),
             TRY_CAST(ingested_at AS TIMESTAMPTZ) DESC NULLS LAST, icao24 NULLS FIRST, callsign NULLS FIRST, origin_country NULLS FIRST, time_position NULLS FIRST, last_contact NULLS FIRST, longitude NULLS FIRST, latitude NULLS FIRST, baro_altitude NULLS FIRST, on_ground NULLS FIRST, velocity NULLS FIRST, true_track NULLS FIRST, vertical_rate NULLS FIRST, sensors NULLS FIRST, geo_altitude NULLS FIRST, squawk NULLS FIRST, spi NULLS FIRST, position_source NULLS FIRST, category NULLS FIRST, api_timestamp NULLS FIRST, ingested_at NULLS FIRST, ingest_date NULLS FIRST, ingest_hour NULLS FIRST) AS rn
  FROM live_states
) d WHERE rn = 1) c
WHERE icao24 IS NOT NULL AND latitude IS NOT NULL AND NOT isnan(latitude)
  AND longitude IS NOT NULL AND NOT isnan(longitude)) c
    WINDOW w AS (PARTITION BY icao24 ORDER BY api_timestamp)
  ) f
) s) s GROUP BY icao24, segment) f) f
