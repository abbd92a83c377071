SELECT icao24, callsign, latitude, longitude, baro_altitude, api_timestamp, 'EXTREME_VERTICAL_RATE' AS anomaly_type,
  CASE WHEN abs(vertical_rate) > 40 THEN 'CRITICAL' ELSE 'HIGH' END AS anomaly_severity,
  'Extreme vertical rate detected — ' || CAST(abs(vertical_rate) AS VARCHAR) || 'm/s' AS detail
FROM live_states
WHERE on_ground = false AND vertical_rate IS NOT NULL AND NOT isnan(vertical_rate) AND abs(vertical_rate) > 25
