SELECT flight_id, anomaly_type, anomaly_severity, count(*) AS occurrence_count,
  min(api_timestamp) AS first_ts, max(api_timestamp) AS last_ts
FROM (SELECT a.*, f.flight_id, f.origin_airport, f.dest_airport
FROM anomaly_log a JOIN flight_log f
  ON a.icao24 = f.icao24 AND f.departure_ts <= a.api_timestamp AND a.api_timestamp <= f.arrival_ts) m GROUP BY 1, 2, 3
