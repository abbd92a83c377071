SELECT newest AS newest_ingested_at,
  coalesce(CAST(trunc((epoch_us(now_ts) - epoch_us(newest)) / 1000000.0) AS BIGINT), -1) AS age_seconds,
  coalesce(trunc((epoch_us(now_ts) - epoch_us(newest)) / 1000000.0) < 300, false) AS healthy
FROM (
  SELECT CAST(max(TRY_CAST(ingested_at AS TIMESTAMPTZ)) AT TIME ZONE 'UTC' AS TIMESTAMP) AS newest,
         (SELECT CAST(max(ingest_date) + 1 AS TIMESTAMP) + INTERVAL 2 HOUR FROM live_states) AS now_ts
  FROM live_states
) t
