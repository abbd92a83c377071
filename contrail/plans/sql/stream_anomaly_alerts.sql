(SELECT icao24, callsign, latitude, longitude, baro_altitude, api_timestamp, 'EMERGENCY_SQUAWK' AS anomaly_type, 'CRITICAL' AS anomaly_severity,
  'Squawk ' || squawk || ' detected — ' || CASE squawk WHEN '7500' THEN 'Hijack in progress'
    WHEN '7600' THEN 'Radio communication failure' ELSE 'General emergency declared' END AS detail
FROM live_states WHERE squawk IN ('7500', '7600', '7700'))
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
