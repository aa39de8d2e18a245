-- Days each station spent in each functional status (NULL is its own status).
SELECT UNQ_ID_SRC_STM, FUNC_ST_NM, CAST(count(DISTINCT FCT_DT) AS BIGINT) AS n_days
FROM station_tracking_fact
WHERE UNQ_ID_SRC_STM IS NOT NULL
GROUP BY UNQ_ID_SRC_STM, FUNC_ST_NM
