-- Each published version expanded to one row per day from EFF_DT to its last day seen.
SELECT RBS_KEY, UNQ_ID_SRC_STM, CAST(day AS DATE) AS day
FROM station_dimension_prev,
     unnest(generate_series(EFF_DT, CAST(strptime(CAST(LAST_FCT_DT_KEY AS VARCHAR), '%Y%m%d') AS DATE),
                            INTERVAL 1 DAY)) AS t(day)
WHERE CAST(strptime(CAST(LAST_FCT_DT_KEY AS VARCHAR), '%Y%m%d') AS DATE) >= EFF_DT
