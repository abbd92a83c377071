WITH reports AS (
SELECT *, icao24 || '_' || CAST(segment AS VARCHAR) AS flight_id FROM (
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
) s
), cells AS (
  SELECT flight_id, api_timestamp, CAST(floor(latitude) AS BIGINT) || ',' || CAST(floor(longitude) AS BIGINT) AS cell
  FROM reports WHERE NOT on_ground
), entered AS (
  SELECT * FROM cells
  QUALIFY lag(cell) OVER (PARTITION BY flight_id ORDER BY api_timestamp) IS DISTINCT FROM cell
), paths AS (
  SELECT flight_id, list(cell ORDER BY api_timestamp) AS path FROM entered GROUP BY flight_id HAVING count(*) >= 3
), starts AS (
  SELECT flight_id, path, unnest(range(1, len(path) - 1)) AS first FROM paths
), series AS (
  SELECT flight_id, path, first, unnest(range(first + 2, len(path) + 1)) AS last FROM starts
), common AS (
  SELECT array_to_string(path[first:last], ' ') AS corridor, last - first + 1 AS num_cells, count(DISTINCT flight_id) AS num_flights
  FROM series GROUP BY ALL
  HAVING 100 * count(DISTINCT flight_id) >= (SELECT count(*) FROM paths)
)
SELECT corridor, num_cells, num_flights FROM common c
WHERE NOT EXISTS (
  SELECT 1 FROM common l WHERE l.num_cells > c.num_cells AND contains(' ' || l.corridor || ' ', ' ' || c.corridor || ' ')
)
