SELECT icao24, callsign, latitude, longitude, baro_altitude, api_timestamp, 'EMERGENCY_SQUAWK' AS anomaly_type, 'CRITICAL' AS anomaly_severity,
  'Squawk ' || squawk || ' detected — ' || CASE squawk WHEN '7500' THEN 'Hijack in progress'
    WHEN '7600' THEN 'Radio communication failure' ELSE 'General emergency declared' END AS detail
FROM live_states WHERE squawk IN ('7500', '7600', '7700')
