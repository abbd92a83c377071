WITH b AS (
  SELECT snapshot_id, fetched_at, CAST(payload AS JSON) AS j FROM snapshots WHERE json_valid(payload)
), ok AS (
  SELECT * FROM b WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.time') IN ('UBIGINT', 'BIGINT')
    AND json_type(j, '$.states') = 'ARRAY'
), s AS (
  SELECT snapshot_id, fetched_at, CAST(json_extract(j, '$.time') AS BIGINT) AS api_timestamp,
         json_extract(j, '$.states[' || CAST(i AS VARCHAR) || ']') AS st, CAST(i AS INTEGER) AS state_index
  FROM ok, range(CAST(json_array_length(j, '$.states') AS BIGINT)) r(i)
), v AS (
  SELECT * FROM s WHERE json_type(st) = 'ARRAY' AND json_array_length(st) >= 18
), x AS (
  SELECT *, list_transform(range(18), lambda k: CASE WHEN json_type(st, '$[' || CAST(k AS VARCHAR) || ']') = 'NULL' THEN NULL
                                  ELSE json_extract_string(st, '$[' || CAST(k AS VARCHAR) || ']') END) AS t
  FROM v
)
SELECT snapshot_id, state_index,
  t[1] AS icao24,
  CASE WHEN t[2] IS NULL OR t[2] = '' THEN NULL ELSE regexp_replace(t[2], '^\s+|\s+$', '', 'g') END AS callsign,
  t[3] AS origin_country,
  TRY_CAST(t[4] AS BIGINT) AS time_position, TRY_CAST(t[5] AS BIGINT) AS last_contact,
  TRY_CAST(t[6] AS DOUBLE) AS longitude, TRY_CAST(t[7] AS DOUBLE) AS latitude, TRY_CAST(t[8] AS DOUBLE) AS baro_altitude,
  TRY_CAST(t[9] AS BOOLEAN) AS on_ground, TRY_CAST(t[10] AS DOUBLE) AS velocity, TRY_CAST(t[11] AS DOUBLE) AS true_track,
  TRY_CAST(t[12] AS DOUBLE) AS vertical_rate,
  CASE WHEN t[13] IS NULL THEN NULL WHEN starts_with(trim(t[13]), '[') THEN TRY_CAST(t[13] AS INTEGER[])
       ELSE [TRY_CAST(t[13] AS INTEGER)] END AS sensors,
  TRY_CAST(t[14] AS DOUBLE) AS geo_altitude, t[15] AS squawk, TRY_CAST(t[16] AS BOOLEAN) AS spi,
  TRY_CAST(t[17] AS INTEGER) AS position_source, TRY_CAST(t[18] AS INTEGER) AS category,
  api_timestamp,
  strftime(fetched_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S')
    || CASE WHEN epoch_us(fetched_at) % 1000000 <> 0 THEN '.' || lpad(CAST(epoch_us(fetched_at) % 1000000 AS VARCHAR), 6, '0') ELSE '' END
    || 'Z' AS ingested_at,
  CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS ingest_date,
  CAST(hour(fetched_at AT TIME ZONE 'UTC') AS INTEGER) AS ingest_hour
FROM x
