-- Stations whose last report is before 2024-02-02, with the days since.
SELECT UNQ_ID_SRC_STM, min(CNTRY_CD) AS CNTRY_CD, max(FCT_DT) AS last_seen,
       CAST(date_diff('day', max(FCT_DT), DATE '2024-02-02') AS INTEGER) AS days_silent
FROM station_tracking_fact
WHERE UNQ_ID_SRC_STM IS NOT NULL
GROUP BY UNQ_ID_SRC_STM
HAVING max(FCT_DT) < DATE '2024-02-02'
