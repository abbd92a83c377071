SELECT flight_date, icao24, count(*) AS num_flights, sum(duration_min) AS flight_minutes,
  sum(traveled_distance) AS distance_km, min(departure_ts) AS first_departure_ts, max(arrival_ts) AS last_arrival_ts
FROM flight_log GROUP BY 1, 2
