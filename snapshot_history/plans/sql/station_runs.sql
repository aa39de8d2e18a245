-- Each station's runs collapsed to first and last day seen.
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
), numbered AS (
    SELECT *,
           sum(starts_run) OVER (PARTITION BY UNQ_ID_SRC_STM ORDER BY FCT_DT, CNTRL_HASH
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
    FROM flagged
)
SELECT UNQ_ID_SRC_STM, CAST(run AS BIGINT) AS run, min(CNTRL_HASH) AS CNTRL_HASH,
       min(FCT_DT) AS first_dt, max(FCT_DT) AS last_dt,
       CAST(strftime(max(FCT_DT), '%Y%m%d') AS INTEGER) AS last_fct_dt_key,
       CAST(count(DISTINCT FCT_DT) AS BIGINT) AS n_days
FROM numbered
GROUP BY UNQ_ID_SRC_STM, run
