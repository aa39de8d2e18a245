-- Reporting stations and distinct rows per day, country and technology.
WITH rows AS (SELECT DISTINCT * FROM station_tracking_fact WHERE UNQ_ID_SRC_STM IS NOT NULL)
SELECT FCT_DT, CNTRY_CD, TCHNLGY_CD,
       CAST(count(DISTINCT UNQ_ID_SRC_STM) AS BIGINT) AS n_stations, CAST(count(*) AS BIGINT) AS n_rows
FROM rows
GROUP BY FCT_DT, CNTRY_CD, TCHNLGY_CD
