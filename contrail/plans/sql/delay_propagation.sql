-- Walks along each aircraft's flights, one after the other.
WITH RECURSIVE pairs AS (
    SELECT flight_id, schedule_id, abs(departure_ts - sched_departure_ts) AS apart
    FROM flight_log JOIN timetable USING (callsign)
    WHERE callsign <> '' AND abs(departure_ts - sched_departure_ts) <= 6 * 3600
), matched AS (
    SELECT flight_id, schedule_id FROM pairs QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY apart, schedule_id) = 1
    INTERSECT
    SELECT flight_id, schedule_id FROM pairs QUALIFY row_number() OVER (PARTITION BY schedule_id ORDER BY apart, flight_id) = 1
), flown AS (
    SELECT flight_id, icao24, schedule_id, sched_departure_ts, arrival_ts,
           (departure_ts - sched_departure_ts) / 60.0::DOUBLE AS departure_delay, (arrival_ts - sched_arrival_ts) / 60.0::DOUBLE AS arrival_delay,
           row_number() OVER (PARTITION BY icao24 ORDER BY departure_ts, flight_id) AS n
    FROM flight_log LEFT JOIN matched USING (flight_id) LEFT JOIN timetable USING (schedule_id)
), chain AS (
    SELECT *, 0.0::DOUBLE AS inherited, flight_id AS source FROM flown WHERE n = 1
    UNION ALL
    SELECT flight_id, icao24, schedule_id, sched_departure_ts, arrival_ts, departure_delay, arrival_delay, n,
           CASE WHEN handed > 0 THEN handed ELSE 0 END, CASE WHEN handed > 0 THEN source ELSE flight_id END
    FROM (
        SELECT f.*, c.source,
               CASE WHEN c.arrival_delay IS NOT NULL AND f.departure_delay IS NOT NULL
                    THEN least(f.departure_delay, c.arrival_delay, (c.arrival_ts + 1800 - f.sched_departure_ts) / 60.0::DOUBLE) END AS handed
        FROM flown f JOIN chain c ON f.icao24 = c.icao24 AND f.n = c.n + 1
    ) next_flights
)
SELECT flight_id, schedule_id, departure_delay AS departure_delay_min, arrival_delay AS arrival_delay_min,
       inherited AS inherited_min, source AS source_flight_id
FROM chain WHERE schedule_id IS NOT NULL
