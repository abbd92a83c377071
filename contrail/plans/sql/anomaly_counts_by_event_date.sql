SELECT *, bool_or(coalesce(anomaly_severity = 'CRITICAL', false)) OVER (PARTITION BY event_date) AS high_alert_day
FROM (
  SELECT (DATE '1970-01-01' + CAST(floor(api_timestamp / 86400) AS INTEGER)) AS event_date, anomaly_type, anomaly_severity, count(*) AS occurrence_count
  FROM (SELECT * FROM ((SELECT icao24, callsign, latitude, longitude, baro_altitude, api_timestamp, 'EMERGENCY_SQUAWK' AS anomaly_type, 'CRITICAL' AS anomaly_severity,
  'Squawk ' || squawk || ' detected — ' || CASE squawk WHEN '7500' THEN 'Hijack in progress'
    WHEN '7600' THEN 'Radio communication failure' ELSE 'General emergency declared' END AS detail
FROM live_states WHERE squawk IN ('7500', '7600', '7700'))
UNION ALL
(SELECT icao24, callsign, latitude, longitude, baro_altitude, api_timestamp, 'RAPID_ALTITUDE_DROP' AS anomaly_type, 'HIGH' AS anomaly_severity,
  'Rapid altitude drop detected — from ' || CAST(prev_alt AS VARCHAR) || 'm to ' || CAST(baro_altitude AS VARCHAR) || 'm' AS detail
FROM (
  SELECT *, lag(baro_altitude) OVER (PARTITION BY icao24 ORDER BY api_timestamp NULLS FIRST, TRY_CAST(ingested_at AS TIMESTAMPTZ) NULLS FIRST, icao24 NULLS FIRST, callsign NULLS FIRST, origin_country NULLS FIRST, time_position NULLS FIRST, last_contact NULLS FIRST, longitude NULLS FIRST, latitude NULLS FIRST, baro_altitude NULLS FIRST, on_ground NULLS FIRST, velocity NULLS FIRST, true_track NULLS FIRST, vertical_rate NULLS FIRST, sensors NULLS FIRST, geo_altitude NULLS FIRST, squawk NULLS FIRST, spi NULLS FIRST, position_source NULLS FIRST, category NULLS FIRST, ingest_date NULLS FIRST, ingest_hour NULLS FIRST) AS prev_alt
  FROM live_states WHERE baro_altitude IS NOT NULL AND NOT isnan(baro_altitude)
) t
WHERE baro_altitude - prev_alt < -500 AND on_ground = false AND baro_altitude > 1000)
UNION ALL
(SELECT icao24, callsign, latitude, longitude, baro_altitude, api_timestamp, 'EXTREME_VERTICAL_RATE' AS anomaly_type,
  CASE WHEN abs(vertical_rate) > 40 THEN 'CRITICAL' ELSE 'HIGH' END AS anomaly_severity,
  'Extreme vertical rate detected — ' || CAST(abs(vertical_rate) AS VARCHAR) || 'm/s' AS detail
FROM live_states
WHERE on_ground = false AND vertical_rate IS NOT NULL AND NOT isnan(vertical_rate) AND abs(vertical_rate) > 25)
UNION ALL
(SELECT icao24, callsign, latitude, longitude, baro_altitude, api_timestamp, 'UNUSUAL_SPEED' AS anomaly_type, 'MEDIUM' AS anomaly_severity,
  CASE WHEN velocity > 350
    THEN 'Unusual speed detected — velocity ' || CAST(velocity AS VARCHAR) || ' m/s exceeds maximum threshold'
    ELSE 'Unusual speed detected — velocity ' || CAST(velocity AS VARCHAR) || ' m/s too low at '
         || CAST(baro_altitude AS VARCHAR) || 'm altitude' END AS detail
FROM live_states
WHERE on_ground = false AND velocity IS NOT NULL AND NOT isnan(velocity)
  AND baro_altitude IS NOT NULL AND NOT isnan(baro_altitude)
  AND (velocity > 350 OR (baro_altitude > 6000 AND velocity < 50)))
UNION ALL
(SELECT icao24, callsign, latitude, longitude, baro_altitude, api_timestamp, 'SIGNAL_GAP' AS anomaly_type, 'MEDIUM' AS anomaly_severity,
  'Signal gap detected — ' || CAST(gap AS VARCHAR) || ' since last contact' AS detail
FROM (
  SELECT *, api_timestamp - lag(api_timestamp) OVER (PARTITION BY icao24 ORDER BY api_timestamp NULLS FIRST, TRY_CAST(ingested_at AS TIMESTAMPTZ) NULLS FIRST, icao24 NULLS FIRST, callsign NULLS FIRST, origin_country NULLS FIRST, time_position NULLS FIRST, last_contact NULLS FIRST, longitude NULLS FIRST, latitude NULLS FIRST, baro_altitude NULLS FIRST, on_ground NULLS FIRST, velocity NULLS FIRST, true_track NULLS FIRST, vertical_rate NULLS FIRST, sensors NULLS FIRST, geo_altitude NULLS FIRST, squawk NULLS FIRST, spi NULLS FIRST, position_source NULLS FIRST, category NULLS FIRST, ingest_date NULLS FIRST, ingest_hour NULLS FIRST) AS gap
  FROM live_states
) t
WHERE gap > 300 AND gap < 3600 AND on_ground = false)) r) a GROUP BY 1, 2, 3
) c
