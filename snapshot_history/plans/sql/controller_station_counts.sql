-- Stations per controller and day, with the change against the controller's previous day with stations.
WITH per_day AS (
    SELECT CNTRY_CD, CNTLR_KEY, FCT_DT, count(DISTINCT UNQ_ID_SRC_STM) AS n_stations
    FROM station_tracking_fact
    WHERE UNQ_ID_SRC_STM IS NOT NULL AND CNTLR_KEY IS NOT NULL
    GROUP BY ALL
)
SELECT CNTRY_CD, CNTLR_KEY, FCT_DT, CAST(n_stations AS BIGINT) AS n_stations,
       CAST(n_stations - lag(n_stations) OVER (PARTITION BY CNTRY_CD, CNTLR_KEY ORDER BY FCT_DT) AS BIGINT) AS change
FROM per_day
