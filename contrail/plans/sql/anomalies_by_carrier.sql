SELECT detection_date, substr(callsign, 1, 3) AS carrier_code, anomaly_type, anomaly_severity,
  count(*) AS occurrence_count, count(DISTINCT icao24) AS aircraft_count
FROM anomaly_log WHERE callsign IS NOT NULL GROUP BY 1, 2, 3, 4
