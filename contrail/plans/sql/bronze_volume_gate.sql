SELECT CAST(max_date AS DATE) AS check_date, (SELECT count(*) FROM live_states WHERE ingest_date = max_date) AS row_count,
  CAST(10000 AS BIGINT) AS min_rows, (SELECT count(*) FROM live_states WHERE ingest_date = max_date) >= 10000 AS passed
FROM (SELECT max(ingest_date) AS max_date FROM live_states) m
