SELECT flight_date, airport_icao,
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
GROUP BY flight_date, airport_icao
