SELECT m.origin_airport, m.dest_airport, m.anomaly_type, m.occurrence_count, m.flights_affected,
  r.route_flights, m.occurrence_count / r.route_flights AS anomalies_per_flight
FROM (
  SELECT origin_airport, dest_airport, anomaly_type, count(*) AS occurrence_count, count(DISTINCT flight_id) AS flights_affected
  FROM (SELECT a.*, f.flight_id, f.origin_airport, f.dest_airport
FROM anomaly_log a JOIN flight_log f
  ON a.icao24 = f.icao24 AND f.departure_ts <= a.api_timestamp AND a.api_timestamp <= f.arrival_ts) x WHERE origin_airport IS NOT NULL AND dest_airport IS NOT NULL GROUP BY 1, 2, 3
) m JOIN (
  SELECT origin_airport, dest_airport, count(*) AS route_flights FROM flight_log
  WHERE origin_airport IS NOT NULL AND dest_airport IS NOT NULL GROUP BY 1, 2
) r USING (origin_airport, dest_airport)
