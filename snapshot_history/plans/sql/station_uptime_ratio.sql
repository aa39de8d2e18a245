-- Share of days each station reported between its first and last report.
SELECT UNQ_ID_SRC_STM, min(FCT_DT) AS first_seen, max(FCT_DT) AS last_seen,
       CAST(count(DISTINCT FCT_DT) AS BIGINT) AS days_reported,
       CAST(date_diff('day', min(FCT_DT), max(FCT_DT)) + 1 AS INTEGER) AS span_days,
       count(DISTINCT FCT_DT) / (date_diff('day', min(FCT_DT), max(FCT_DT)) + 1) AS ratio
FROM station_tracking_fact
WHERE UNQ_ID_SRC_STM IS NOT NULL
GROUP BY UNQ_ID_SRC_STM
