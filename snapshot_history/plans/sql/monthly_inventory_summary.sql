-- Reporting stations and station-days per month, country and vendor.
SELECT strftime(FCT_DT, '%Y-%m') AS month, CNTRY_CD, VNDR_NM,
       CAST(count(DISTINCT UNQ_ID_SRC_STM) AS BIGINT) AS n_stations,
       CAST(count(DISTINCT (UNQ_ID_SRC_STM, FCT_DT)) AS BIGINT) AS station_days
FROM station_tracking_fact
WHERE UNQ_ID_SRC_STM IS NOT NULL
GROUP BY ALL
