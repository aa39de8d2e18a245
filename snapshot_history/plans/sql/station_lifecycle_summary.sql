-- One row per station: first and last report, days reported, versions (runs) and latest state.
WITH rows AS (
    SELECT DISTINCT UNQ_ID_SRC_STM, CNTRY_CD, FCT_DT, CNTRL_HASH, TCHNLGY_CD, FUNC_ST_NM
    FROM station_tracking_fact
    WHERE UNQ_ID_SRC_STM IS NOT NULL
), items AS (
    SELECT DISTINCT UNQ_ID_SRC_STM, FCT_DT, CNTRL_HASH FROM rows
), linked AS (
    SELECT *, lag(CNTRL_HASH) OVER w AS prev_hash, lag(FCT_DT) OVER w AS prev_fct_dt
    FROM items
    WINDOW w AS (PARTITION BY UNQ_ID_SRC_STM ORDER BY FCT_DT, CNTRL_HASH)
), versions AS (
    SELECT UNQ_ID_SRC_STM,
           1 + sum(CASE WHEN prev_fct_dt IS NOT NULL
                         AND (CNTRL_HASH <> prev_hash OR date_diff('day', prev_fct_dt, FCT_DT) > 1)
                        THEN 1 ELSE 0 END) AS n_versions
    FROM linked
    GROUP BY UNQ_ID_SRC_STM
), latest AS (
    SELECT UNQ_ID_SRC_STM, TCHNLGY_CD AS latest_tech, FUNC_ST_NM AS latest_status
    FROM rows
    QUALIFY row_number() OVER (
        PARTITION BY UNQ_ID_SRC_STM
        ORDER BY FCT_DT DESC, CNTRL_HASH DESC, TCHNLGY_CD DESC NULLS LAST, FUNC_ST_NM DESC NULLS LAST) = 1
)
SELECT r.UNQ_ID_SRC_STM, min(r.CNTRY_CD) AS CNTRY_CD, min(r.FCT_DT) AS first_seen, max(r.FCT_DT) AS last_seen,
       CAST(count(DISTINCT r.FCT_DT) AS BIGINT) AS days_reported, CAST(any_value(v.n_versions) AS BIGINT) AS n_versions,
       any_value(l.latest_tech) AS latest_tech, any_value(l.latest_status) AS latest_status
FROM rows r
JOIN versions v USING (UNQ_ID_SRC_STM)
JOIN latest l USING (UNQ_ID_SRC_STM)
GROUP BY r.UNQ_ID_SRC_STM
