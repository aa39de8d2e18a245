-- Stations per vendor and technology on 2024-01-31.
SELECT VNDR_NM,
       CAST(count(DISTINCT UNQ_ID_SRC_STM) FILTER (WHERE TCHNLGY_CD = '2G') AS BIGINT) AS n_2g,
       CAST(count(DISTINCT UNQ_ID_SRC_STM) FILTER (WHERE TCHNLGY_CD = '3G') AS BIGINT) AS n_3g,
       CAST(count(DISTINCT UNQ_ID_SRC_STM) FILTER (WHERE TCHNLGY_CD = '4G') AS BIGINT) AS n_4g,
       CAST(count(DISTINCT UNQ_ID_SRC_STM) FILTER (WHERE TCHNLGY_CD = '5G') AS BIGINT) AS n_5g,
       CAST(count(DISTINCT UNQ_ID_SRC_STM) FILTER (
           WHERE TCHNLGY_CD IS NULL OR TCHNLGY_CD NOT IN ('2G', '3G', '4G', '5G')) AS BIGINT) AS n_other
FROM station_tracking_fact
WHERE UNQ_ID_SRC_STM IS NOT NULL AND FCT_DT = DATE '2024-01-31'
GROUP BY VNDR_NM
