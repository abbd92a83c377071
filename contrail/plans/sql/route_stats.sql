SELECT origin_airport, dest_airport, count(*) AS num_flights, count(DISTINCT icao24) AS unique_aircraft,
  avg(duration_min) AS avg_duration_min, avg(traveled_distance) AS avg_distance_km,
  min(flight_date) AS first_date, max(flight_date) AS last_date
FROM flight_log WHERE origin_airport IS NOT NULL AND dest_airport IS NOT NULL GROUP BY 1, 2
