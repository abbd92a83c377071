SELECT icao24, callsign, latitude, longitude, baro_altitude, api_timestamp, 'SIGNAL_GAP' AS anomaly_type, 'MEDIUM' AS anomaly_severity,
  'Signal gap detected — ' || CAST(gap AS VARCHAR) || ' since last contact' AS detail
FROM (
  SELECT *, api_timestamp - lag(api_timestamp) OVER (PARTITION BY icao24 ORDER BY api_timestamp NULLS FIRST, TRY_CAST(ingested_at AS TIMESTAMPTZ) NULLS FIRST, icao24 NULLS FIRST, callsign NULLS FIRST, origin_country NULLS FIRST, time_position NULLS FIRST, last_contact NULLS FIRST, longitude NULLS FIRST, latitude NULLS FIRST, baro_altitude NULLS FIRST, on_ground NULLS FIRST, velocity NULLS FIRST, true_track NULLS FIRST, vertical_rate NULLS FIRST, sensors NULLS FIRST, geo_altitude NULLS FIRST, squawk NULLS FIRST, spi NULLS FIRST, position_source NULLS FIRST, category NULLS FIRST, ingest_date NULLS FIRST, ingest_hour NULLS FIRST) AS gap
  FROM live_states
) t
WHERE gap > 300 AND gap < 3600 AND on_ground = false
