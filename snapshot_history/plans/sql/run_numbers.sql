-- Running count of run starts per station over its distinct observations.
WITH items AS (
    SELECT DISTINCT UNQ_ID_SRC_STM, FCT_DT, CNTRL_HASH
    FROM station_tracking_fact
    WHERE UNQ_ID_SRC_STM IS NOT NULL
), linked AS (
    SELECT *,
           lag(CNTRL_HASH) OVER w AS prev_hash,
           lag(FCT_DT) OVER w AS prev_fct_dt
    FROM items
    WINDOW w AS (PARTITION BY UNQ_ID_SRC_STM ORDER BY FCT_DT, CNTRL_HASH)
), flagged AS (
    SELECT *,
           CASE WHEN prev_fct_dt IS NULL THEN 0
                WHEN CNTRL_HASH <> prev_hash OR date_diff('day', prev_fct_dt, FCT_DT) > 1 THEN 1
                ELSE 0 END AS starts_run
    FROM linked
)
SELECT UNQ_ID_SRC_STM, FCT_DT, CNTRL_HASH,
       CAST(sum(starts_run) OVER (PARTITION BY UNQ_ID_SRC_STM ORDER BY FCT_DT, CNTRL_HASH
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS run
FROM flagged
