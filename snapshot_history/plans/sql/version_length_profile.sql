-- Run lengths in days per country and by what ended the run: a fingerprint change the next day,
-- missed days before the next run, or none (the station's latest run).
WITH items AS (
    SELECT UNQ_ID_SRC_STM, FCT_DT, CNTRL_HASH, CNTRY_CD
    FROM station_tracking_fact
    WHERE UNQ_ID_SRC_STM IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY UNQ_ID_SRC_STM, FCT_DT, CNTRL_HASH ORDER BY CNTRY_CD NULLS FIRST) = 1
), linked AS (
    SELECT *, lag(CNTRL_HASH) OVER w AS prev_hash, lag(FCT_DT) OVER w AS prev_fct_dt
    FROM items
    WINDOW w AS (PARTITION BY UNQ_ID_SRC_STM ORDER BY FCT_DT, CNTRL_HASH)
), numbered AS (
    SELECT *,
           sum(CASE WHEN prev_fct_dt IS NOT NULL
                     AND (CNTRL_HASH <> prev_hash OR date_diff('day', prev_fct_dt, FCT_DT) > 1)
                    THEN 1 ELSE 0 END)
               OVER (PARTITION BY UNQ_ID_SRC_STM ORDER BY FCT_DT, CNTRL_HASH
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
    FROM linked
), runs AS (
    SELECT UNQ_ID_SRC_STM, run, arg_min(CNTRY_CD, FCT_DT) AS CNTRY_CD,
           min(FCT_DT) AS first_dt, max(FCT_DT) AS last_dt
    FROM numbered GROUP BY UNQ_ID_SRC_STM, run
), ended AS (
    SELECT r.CNTRY_CD,
           CASE WHEN n.first_dt IS NULL THEN 'last'
                WHEN date_diff('day', r.last_dt, n.first_dt) > 1 THEN 'gap'
                ELSE 'change' END AS ended_by,
           date_diff('day', r.first_dt, r.last_dt) + 1 AS days
    FROM runs r
    LEFT JOIN runs n ON n.UNQ_ID_SRC_STM = r.UNQ_ID_SRC_STM AND n.run = r.run + 1
)
SELECT CNTRY_CD, ended_by, CAST(count(*) AS BIGINT) AS n_versions, CAST(min(days) AS BIGINT) AS min_days,
       CAST(max(days) AS BIGINT) AS max_days, CAST(avg(days) AS DOUBLE) AS avg_days
FROM ended
GROUP BY CNTRY_CD, ended_by
