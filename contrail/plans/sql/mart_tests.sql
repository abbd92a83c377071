WITH am AS (SELECT *,
  avg(total_movements) OVER (PARTITION BY airport_icao ORDER BY flight_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS rolling_avg,
  total_movements - lag(total_movements) OVER (PARTITION BY airport_icao ORDER BY flight_date) AS day_over_day_change
FROM (SELECT flight_date, airport_icao,
  count(*) FILTER (WHERE role = 'O') AS num_departures,
  count(*) FILTER (WHERE role = 'D') AS num_arrivals,
  count(*) AS total_movements,
  avg(duration_min) AS avg_duration, avg(traveled_distance) AS avg_distance,
  avg(avg_altitude) AS avg_cruise_altitude, avg(avg_speed) AS avg_cruise_speed,
  CASE WHEN count(*) FILTER (WHERE role = 'D') > 0 THEN count(DISTINCT icao24) FILTER (WHERE role = 'D') END AS arriving_aircraft,
  CASE WHEN count(*) FILTER (WHERE role = 'O') > 0 THEN count(DISTINCT icao24) FILTER (WHERE role = 'O') END AS departing_aircraft,
  count(DISTINCT icao24) AS unique_aircraft
FROM (
  SELECT (DATE '1970-01-01' + CAST(floor(departure_ts / 86400) AS INTEGER)) AS flight_date, 'O' AS role, origin_airport AS airport_icao, icao24, duration_min, traveled_distance, avg_altitude, avg_speed FROM (SELECT * FROM flight_log) f1
  UNION ALL
  SELECT (DATE '1970-01-01' + CAST(floor(departure_ts / 86400) AS INTEGER)), 'D', dest_airport, icao24, duration_min, traveled_distance, avg_altitude, avg_speed FROM (SELECT * FROM flight_log) f2
) r WHERE airport_icao IS NOT NULL
GROUP BY flight_date, airport_icao) s),
sm AS (SELECT *, bool_or(coalesce(anomaly_severity = 'CRITICAL', false)) OVER (PARTITION BY detection_date) AS high_alert_day
FROM (
  SELECT detection_date AS detection_date, anomaly_type, anomaly_severity, count(*) AS occurrence_count
  FROM (SELECT * FROM anomaly_log) a GROUP BY 1, 2, 3
) c),
t AS (
  SELECT 1 AS k, 'not_null_flight_date' AS test_name, 'fct_airport_daily' AS model, (SELECT count(*) FROM am WHERE flight_date IS NULL) AS failures
  UNION ALL SELECT 2, 'not_null_airport_icao', 'fct_airport_daily', (SELECT count(*) FROM am WHERE airport_icao IS NULL)
  UNION ALL SELECT 3, 'unique_airport_icao_flight_date', 'fct_airport_daily',
    (SELECT count(*) FROM (SELECT airport_icao, flight_date FROM am GROUP BY 1, 2 HAVING count(*) > 1) d)
  UNION ALL SELECT 4, 'not_null_detection_date', 'fct_anomaly_summary', (SELECT count(*) FROM sm WHERE detection_date IS NULL)
  UNION ALL SELECT 5, 'not_null_anomaly_type', 'fct_anomaly_summary', (SELECT count(*) FROM sm WHERE anomaly_type IS NULL)
  UNION ALL SELECT 6, 'accepted_values_anomaly_severity', 'fct_anomaly_summary',
    (SELECT count(*) FROM sm WHERE anomaly_severity IS NOT NULL AND anomaly_severity NOT IN ('CRITICAL', 'HIGH', 'MEDIUM'))
)
SELECT test_name, model, failures, failures = 0 AS passed FROM t ORDER BY k
