-- The 20 stations with the most runs (versions) in the fact.
WITH items AS (
    SELECT DISTINCT UNQ_ID_SRC_STM, FCT_DT, CNTRL_HASH
    FROM station_tracking_fact WHERE UNQ_ID_SRC_STM IS NOT NULL
), linked AS (
    SELECT *, lag(CNTRL_HASH) OVER w AS prev_hash, lag(FCT_DT) OVER w AS prev_fct_dt
    FROM items
    WINDOW w AS (PARTITION BY UNQ_ID_SRC_STM ORDER BY FCT_DT, CNTRL_HASH)
), counts AS (
    SELECT UNQ_ID_SRC_STM,
           1 + sum(CASE WHEN prev_fct_dt IS NOT NULL
                         AND (CNTRL_HASH <> prev_hash OR date_diff('day', prev_fct_dt, FCT_DT) > 1)
                        THEN 1 ELSE 0 END) AS n_versions
    FROM linked GROUP BY UNQ_ID_SRC_STM
)
SELECT CAST(row_number() OVER (ORDER BY n_versions DESC, UNQ_ID_SRC_STM) AS INTEGER) AS rank,
       UNQ_ID_SRC_STM, CAST(n_versions AS BIGINT) AS n_versions
FROM counts
ORDER BY n_versions DESC, UNQ_ID_SRC_STM
LIMIT 20
