SELECT *, bool_or(coalesce(anomaly_severity = 'CRITICAL', false)) OVER (PARTITION BY detection_date) AS high_alert_day
FROM (
  SELECT detection_date AS detection_date, anomaly_type, anomaly_severity, count(*) AS occurrence_count
  FROM (SELECT * FROM anomaly_log) a GROUP BY 1, 2, 3
) c
