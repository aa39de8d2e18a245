-- Sites used by two or more distinct stations of the same country.
SELECT CNTRY_CD, SITE_ID, CAST(count(DISTINCT UNQ_ID_SRC_STM) AS BIGINT) AS n_stations
FROM station_tracking_fact
WHERE UNQ_ID_SRC_STM IS NOT NULL AND SITE_ID IS NOT NULL
GROUP BY CNTRY_CD, SITE_ID
HAVING count(DISTINCT UNQ_ID_SRC_STM) >= 2
