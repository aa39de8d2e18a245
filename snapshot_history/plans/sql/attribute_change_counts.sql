-- Run-to-run attribute changes counted per country, month and attribute.
WITH items AS (
    SELECT UNQ_ID_SRC_STM, FCT_DT, CNTRL_HASH, CNTRY_CD,
           [RBS_CD, RBS_ANL_CD, RBS_NM, CAST(RBS_CNSTR_DT AS VARCHAR), CAST(RBS_EFF_DT AS VARCHAR),
            CAST(RBS_END_DT AS VARCHAR), CAST(RBS_RETM_DT AS VARCHAR), FUNC_ST_NM, VNDR_NM, TCHNLGY_CD, SITE_ID,
            SITE_NM, CNTLR_KEY, CNTLR_NM, CNTLR_ANL_CD, CVE_CD, CVE_NM, CGY_NM, STC_TP_NM, ROLE_NM, TERR_NM,
            DEPT_NM, MNCP_NM, CAST(LTT AS VARCHAR), CAST(LGT AS VARCHAR), CAST(MAMSL AS VARCHAR), ELC_AC_CD,
            ELC_VNDR_NM, ELC_ENG_SRC_NM, OWN_NM, SHR_F, OWN_ST_NM, OPR_NM, SYMB_PWR_SVG_F] AS vals
    FROM station_tracking_fact
    WHERE UNQ_ID_SRC_STM IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY UNQ_ID_SRC_STM, FCT_DT, CNTRL_HASH
        ORDER BY CNTRY_KEY NULLS FIRST, BTCH_KEY NULLS FIRST, SRC_STM_KEY NULLS FIRST, RBS_CD NULLS FIRST,
                 RBS_ANL_CD NULLS FIRST, RBS_NM NULLS FIRST, RBS_CNSTR_DT NULLS FIRST, RBS_EFF_DT NULLS FIRST,
                 RBS_END_DT NULLS FIRST, RBS_RETM_DT NULLS FIRST, FUNC_ST_NM NULLS FIRST, VNDR_NM NULLS FIRST,
                 TCHNLGY_CD NULLS FIRST, SITE_ID NULLS FIRST, SITE_NM NULLS FIRST, CNTLR_KEY NULLS FIRST,
                 CNTLR_NM NULLS FIRST, CNTLR_ANL_CD NULLS FIRST, CVE_CD NULLS FIRST, CVE_NM NULLS FIRST,
                 CGY_NM NULLS FIRST, STC_TP_NM NULLS FIRST, ROLE_NM NULLS FIRST, TERR_NM NULLS FIRST,
                 DEPT_NM NULLS FIRST, MNCP_NM NULLS FIRST, LTT NULLS FIRST, LGT NULLS FIRST,
                 MAMSL NULLS FIRST, ELC_AC_CD NULLS FIRST, ELC_VNDR_NM NULLS FIRST, ELC_ENG_SRC_NM NULLS FIRST,
                 OWN_NM NULLS FIRST, SHR_F NULLS FIRST, OWN_ST_NM NULLS FIRST, OPR_NM NULLS FIRST,
                 SYMB_PWR_SVG_F NULLS FIRST) = 1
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
    SELECT UNQ_ID_SRC_STM, run, FCT_DT AS change_dt, CNTRY_CD, vals
    FROM numbered
    QUALIFY row_number() OVER (PARTITION BY UNQ_ID_SRC_STM, run ORDER BY FCT_DT) = 1
), pairs AS (
    SELECT n.UNQ_ID_SRC_STM, n.run, n.change_dt, n.CNTRY_CD, p.vals AS old_vals, n.vals AS new_vals
    FROM runs n JOIN runs p ON p.UNQ_ID_SRC_STM = n.UNQ_ID_SRC_STM AND p.run = n.run - 1
), names AS (
    SELECT ['RBS_CD', 'RBS_ANL_CD', 'RBS_NM', 'RBS_CNSTR_DT', 'RBS_EFF_DT', 'RBS_END_DT', 'RBS_RETM_DT',
            'FUNC_ST_NM', 'VNDR_NM', 'TCHNLGY_CD', 'SITE_ID', 'SITE_NM', 'CNTLR_KEY', 'CNTLR_NM',
            'CNTLR_ANL_CD', 'CVE_CD', 'CVE_NM', 'CGY_NM', 'STC_TP_NM', 'ROLE_NM', 'TERR_NM', 'DEPT_NM',
            'MNCP_NM', 'LTT', 'LGT', 'MAMSL', 'ELC_AC_CD', 'ELC_VNDR_NM', 'ELC_ENG_SRC_NM', 'OWN_NM',
            'SHR_F', 'OWN_ST_NM', 'OPR_NM', 'SYMB_PWR_SVG_F'] AS cols
)
, changes AS (
    SELECT UNQ_ID_SRC_STM, CNTRY_CD, change_dt, cols[i] AS column_name
    FROM pairs, names, range(1, 35) t(i)
    WHERE old_vals[i] IS DISTINCT FROM new_vals[i]
)
SELECT CNTRY_CD, strftime(change_dt, '%Y-%m') AS month, column_name,
       CAST(count(*) AS BIGINT) AS n_changes, CAST(count(DISTINCT UNQ_ID_SRC_STM) AS BIGINT) AS n_stations
FROM changes
GROUP BY ALL
