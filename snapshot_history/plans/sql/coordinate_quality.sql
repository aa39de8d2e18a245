-- Stations with missing, zero, impossible or moving coordinates, counting distinct rows.
WITH rows AS (
    SELECT DISTINCT * FROM station_tracking_fact WHERE UNQ_ID_SRC_STM IS NOT NULL
), per AS (
    SELECT UNQ_ID_SRC_STM,
           count(*) FILTER (WHERE LTT IS NULL OR LGT IS NULL) AS missing,
           count(*) FILTER (WHERE LTT = 0 AND LGT = 0) AS zero,
           count(*) FILTER (WHERE abs(LTT) > 90 OR abs(LGT) > 180) AS out_of_range,
           count(*) AS all_rows,
           count(DISTINCT (LTT, LGT)) FILTER (WHERE LTT IS NOT NULL AND LGT IS NOT NULL) AS n_pairs
    FROM rows
    GROUP BY UNQ_ID_SRC_STM
)
SELECT UNQ_ID_SRC_STM, 'missing' AS issue, CAST(missing AS BIGINT) AS n_rows FROM per WHERE missing > 0
UNION ALL
SELECT UNQ_ID_SRC_STM, 'zero', CAST(zero AS BIGINT) FROM per WHERE zero > 0
UNION ALL
SELECT UNQ_ID_SRC_STM, 'out_of_range', CAST(out_of_range AS BIGINT) FROM per WHERE out_of_range > 0
UNION ALL
SELECT UNQ_ID_SRC_STM, 'moved', CAST(all_rows AS BIGINT) FROM per WHERE n_pairs >= 2
