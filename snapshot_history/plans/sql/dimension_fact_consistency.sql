-- Station-days claimed by the published dimension but absent from the fact, and the reverse.
WITH claimed AS (
    SELECT DISTINCT UNQ_ID_SRC_STM, CAST(day AS DATE) AS day
    FROM station_dimension_prev,
         unnest(generate_series(EFF_DT, CAST(strptime(CAST(LAST_FCT_DT_KEY AS VARCHAR), '%Y%m%d') AS DATE),
                                INTERVAL 1 DAY)) AS t(day)
    WHERE UNQ_ID_SRC_STM IS NOT NULL
      AND CAST(strptime(CAST(LAST_FCT_DT_KEY AS VARCHAR), '%Y%m%d') AS DATE) >= EFF_DT
), seen AS (
    SELECT DISTINCT UNQ_ID_SRC_STM, FCT_DT AS day
    FROM station_tracking_fact
    WHERE UNQ_ID_SRC_STM IS NOT NULL AND FCT_DT <= (SELECT max(PPN_DT) FROM station_dimension_prev)
)
SELECT coalesce(c.UNQ_ID_SRC_STM, s.UNQ_ID_SRC_STM) AS UNQ_ID_SRC_STM, coalesce(c.day, s.day) AS day,
       CASE WHEN c.day IS NULL THEN 'missing_in_dimension' ELSE 'extra_in_dimension' END AS issue
FROM claimed c FULL JOIN seen s ON c.UNQ_ID_SRC_STM = s.UNQ_ID_SRC_STM AND c.day = s.day
WHERE c.day IS NULL OR s.day IS NULL
