SELECT icao24, callsign, latitude, longitude, baro_altitude, api_timestamp, 'UNUSUAL_SPEED' AS anomaly_type, 'MEDIUM' AS anomaly_severity,
  CASE WHEN velocity > 350
    THEN 'Unusual speed detected — velocity ' || CAST(velocity AS VARCHAR) || ' m/s exceeds maximum threshold'
    ELSE 'Unusual speed detected — velocity ' || CAST(velocity AS VARCHAR) || ' m/s too low at '
         || CAST(baro_altitude AS VARCHAR) || 'm altitude' END AS detail
FROM live_states
WHERE on_ground = false AND velocity IS NOT NULL AND NOT isnan(velocity)
  AND baro_altitude IS NOT NULL AND NOT isnan(baro_altitude)
  AND (velocity > 350 OR (baro_altitude > 6000 AND velocity < 50))
