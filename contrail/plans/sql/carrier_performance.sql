SELECT *, CASE WHEN avg_duration * avg_altitude = 0 THEN NULL
    ELSE (avg_speed * avg_distance) / (avg_duration * avg_altitude) END AS efficiency_score
FROM (
  SELECT (DATE '1970-01-01' + CAST(floor(departure_ts / 86400) AS INTEGER)) AS flight_date, substr(callsign, 1, 3) AS carrier_code, origin_country,
    count(*) AS num_flights, avg(duration_min) AS avg_duration, avg(traveled_distance) AS avg_distance,
    avg(avg_altitude) AS avg_altitude, avg(avg_speed) AS avg_speed
  FROM (SELECT * FROM flight_log) f WHERE callsign IS NOT NULL
  GROUP BY 1, 2, 3
) c WHERE num_flights >= 3
