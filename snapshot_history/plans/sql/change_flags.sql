-- Each distinct station observation with the previous observation's fingerprint and day,
-- and 1 where it starts a new run (fingerprint change, or the same one after a missed day).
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
)
SELECT UNQ_ID_SRC_STM, FCT_DT, CNTRL_HASH, prev_hash, prev_fct_dt,
       CAST(CASE WHEN prev_fct_dt IS NULL THEN 0
                 WHEN CNTRL_HASH <> prev_hash OR date_diff('day', prev_fct_dt, FCT_DT) > 1 THEN 1
                 ELSE 0 END AS INTEGER) AS starts_run
FROM linked
