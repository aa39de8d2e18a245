-- Stations seen for the first time, per day and country.
WITH firsts AS (
    SELECT UNQ_ID_SRC_STM, min(CNTRY_CD) AS CNTRY_CD, min(FCT_DT) AS first_seen
    FROM station_tracking_fact WHERE UNQ_ID_SRC_STM IS NOT NULL
    GROUP BY UNQ_ID_SRC_STM
)
SELECT first_seen, CNTRY_CD, CAST(count(*) AS BIGINT) AS n_new
FROM firsts GROUP BY first_seen, CNTRY_CD
