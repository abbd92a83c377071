SELECT icao24, callsign, latitude, longitude, baro_altitude, api_timestamp, 'RAPID_ALTITUDE_DROP' AS anomaly_type, 'HIGH' AS anomaly_severity,
  'Rapid altitude drop detected — from ' || CAST(prev_alt AS VARCHAR) || 'm to ' || CAST(baro_altitude AS VARCHAR) || 'm' AS detail
FROM (
  SELECT *, lag(baro_altitude) OVER (PARTITION BY icao24 ORDER BY api_timestamp NULLS FIRST, TRY_CAST(ingested_at AS TIMESTAMPTZ) NULLS FIRST, icao24 NULLS FIRST, callsign NULLS FIRST, origin_country NULLS FIRST, time_position NULLS FIRST, last_contact NULLS FIRST, longitude NULLS FIRST, latitude NULLS FIRST, baro_altitude NULLS FIRST, on_ground NULLS FIRST, velocity NULLS FIRST, true_track NULLS FIRST, vertical_rate NULLS FIRST, sensors NULLS FIRST, geo_altitude NULLS FIRST, squawk NULLS FIRST, spi NULLS FIRST, position_source NULLS FIRST, category NULLS FIRST, ingest_date NULLS FIRST, ingest_hour NULLS FIRST) AS prev_alt
  FROM live_states WHERE baro_altitude IS NOT NULL AND NOT isnan(baro_altitude)
) t
WHERE baro_altitude - prev_alt < -500 AND on_ground = false AND baro_altitude > 1000
