-- Every stretch of missed days strictly between two reports of a station.
WITH days AS (
    SELECT DISTINCT UNQ_ID_SRC_STM, FCT_DT FROM station_tracking_fact WHERE UNQ_ID_SRC_STM IS NOT NULL
), linked AS (
    SELECT *, lag(FCT_DT) OVER (PARTITION BY UNQ_ID_SRC_STM ORDER BY FCT_DT) AS prev FROM days
)
SELECT UNQ_ID_SRC_STM, CAST(prev + 1 AS DATE) AS gap_start, CAST(FCT_DT - 1 AS DATE) AS gap_end,
       CAST(date_diff('day', prev, FCT_DT) - 1 AS INTEGER) AS gap_days
FROM linked
WHERE date_diff('day', prev, FCT_DT) > 1
