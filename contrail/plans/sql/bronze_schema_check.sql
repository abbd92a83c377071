WITH e(position, expected_name, expected_type) AS (VALUES (1, 'icao24', 'string'), (2, 'callsign', 'string'), (3, 'origin_country', 'string'), (4, 'time_position', 'bigint'), (5, 'last_contact', 'bigint'), (6, 'longitude', 'double'), (7, 'latitude', 'double'), (8, 'baro_altitude', 'double'), (9, 'on_ground', 'boolean'), (10, 'velocity', 'double'), (11, 'true_track', 'double'), (12, 'vertical_rate', 'double'), (13, 'sensors', 'array<int>'), (14, 'geo_altitude', 'double'), (15, 'squawk', 'string'), (16, 'spi', 'boolean'), (17, 'position_source', 'int'), (18, 'category', 'int'), (19, 'api_timestamp', 'bigint'), (20, 'ingested_at', 'string'), (21, 'ingest_date', 'date'), (22, 'ingest_hour', 'int')),
a AS (
  SELECT CAST(row_number() OVER (ORDER BY ordinal_position) AS INTEGER) AS position, column_name AS actual_name,
    CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'bigint' WHEN 'DOUBLE' THEN 'double'
    WHEN 'BOOLEAN' THEN 'boolean' WHEN 'INTEGER' THEN 'int' WHEN 'INTEGER[]' THEN 'array<int>' WHEN 'DATE' THEN 'date'
    ELSE lower(data_type) END AS actual_type
  FROM information_schema.columns WHERE table_name = 'live_states'
),
j AS (
  SELECT CAST(coalesce(e.position, a.position) AS INTEGER) AS position, e.expected_name, e.expected_type, a.actual_name, a.actual_type,
    coalesce(e.expected_name = a.actual_name AND e.expected_type = a.actual_type, false) AS matches
  FROM e FULL JOIN a ON e.position = a.position
)
SELECT *, bool_and(matches) OVER () AS passed FROM j
