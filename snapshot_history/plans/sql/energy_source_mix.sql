-- Stations by energy source (trimmed, upper-cased) per country on the fact's latest day.
SELECT CNTRY_CD, upper(trim(ELC_ENG_SRC_NM)) AS energy_source,
       CAST(count(DISTINCT UNQ_ID_SRC_STM) AS BIGINT) AS n_stations
FROM station_tracking_fact
WHERE UNQ_ID_SRC_STM IS NOT NULL AND FCT_DT = (SELECT max(FCT_DT) FROM station_tracking_fact)
GROUP BY ALL
