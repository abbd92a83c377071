WITH RECURSIVE flights AS (
  SELECT DISTINCT CAST(to_timestamp(sched_departure_ts) AS DATE) AS flight_date, origin_airport, dest_airport,
         sched_departure_ts AS departure_ts, sched_arrival_ts AS arrival_ts
  FROM timetable
  WHERE origin_airport IS NOT NULL AND dest_airport IS NOT NULL AND sched_arrival_ts > sched_departure_ts
), trips AS (
  SELECT *, CAST(1 AS BIGINT) AS num_flights FROM flights
  UNION
  SELECT t.flight_date, t.origin_airport, f.dest_airport, t.departure_ts, f.arrival_ts, t.num_flights + 1
  FROM trips t JOIN flights f
    ON f.flight_date = t.flight_date AND f.origin_airport = t.dest_airport AND f.departure_ts >= t.arrival_ts + 1800
), connections AS (
  SELECT flight_date, origin_airport, dest_airport, departure_ts, arrival_ts, min(num_flights) AS num_flights
  FROM trips WHERE origin_airport <> dest_airport GROUP BY ALL
)
SELECT * FROM connections c
WHERE NOT EXISTS (
  SELECT 1 FROM connections b
  WHERE b.flight_date = c.flight_date AND b.origin_airport = c.origin_airport AND b.dest_airport = c.dest_airport
    AND b.departure_ts >= c.departure_ts AND b.arrival_ts <= c.arrival_ts
    AND (b.departure_ts > c.departure_ts OR b.arrival_ts < c.arrival_ts)
)
