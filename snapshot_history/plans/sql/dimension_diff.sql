-- Version keys a rebuild (as_of 2024-02-02) adds, drops or changes against the published dimension.
WITH rebuilt_dim AS (
WITH items AS (
    SELECT UNQ_ID_SRC_STM, FCT_DT, CNTRL_HASH,
           {'CNTRY_KEY': CNTRY_KEY, 'BTCH_KEY': BTCH_KEY, 'SRC_STM_KEY': SRC_STM_KEY, 'RBS_CD': RBS_CD,
                'RBS_ANL_CD': RBS_ANL_CD, 'RBS_NM': RBS_NM, 'RBS_CNSTR_DT': RBS_CNSTR_DT, 'RBS_EFF_DT': RBS_EFF_DT,
                'RBS_END_DT': RBS_END_DT, 'RBS_RETM_DT': RBS_RETM_DT, 'FUNC_ST_NM': FUNC_ST_NM, 'VNDR_NM': VNDR_NM,
                'TCHNLGY_CD': TCHNLGY_CD, 'SITE_ID': SITE_ID, 'SITE_NM': SITE_NM, 'CNTLR_KEY': CNTLR_KEY,
                'CNTLR_NM': CNTLR_NM, 'CNTLR_ANL_CD': CNTLR_ANL_CD, 'CVE_CD': CVE_CD, 'CVE_NM': CVE_NM,
                'CGY_NM': CGY_NM, 'STC_TP_NM': STC_TP_NM, 'ROLE_NM': ROLE_NM, 'TERR_NM': TERR_NM,
                'DEPT_NM': DEPT_NM, 'MNCP_NM': MNCP_NM, 'LTT': LTT, 'LGT': LGT,
                'MAMSL': MAMSL, 'ELC_AC_CD': ELC_AC_CD, 'ELC_VNDR_NM': ELC_VNDR_NM, 'ELC_ENG_SRC_NM': ELC_ENG_SRC_NM,
                'OWN_NM': OWN_NM, 'SHR_F': SHR_F, 'OWN_ST_NM': OWN_ST_NM, 'OPR_NM': OPR_NM,
                'SYMB_PWR_SVG_F': SYMB_PWR_SVG_F} AS a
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
    SELECT *,
           lag(CNTRL_HASH) OVER w AS prev_hash,
           lag(FCT_DT) OVER w AS prev_fct_dt
    FROM items
    WINDOW w AS (PARTITION BY UNQ_ID_SRC_STM ORDER BY FCT_DT, CNTRL_HASH)
), numbered AS (
    SELECT *,
           sum(CASE WHEN prev_fct_dt IS NULL THEN 0
                    WHEN CNTRL_HASH <> prev_hash OR date_diff('day', prev_fct_dt, FCT_DT) > 1 THEN 1
                    ELSE 0 END)
               OVER (PARTITION BY UNQ_ID_SRC_STM ORDER BY FCT_DT, CNTRL_HASH
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
    FROM linked
), runs AS (
    SELECT UNQ_ID_SRC_STM, run, min(CNTRL_HASH) AS CNTRL_HASH, min(FCT_DT) AS EFF_DT,
           max(FCT_DT) AS last_seen, arg_min(a, FCT_DT) AS a
    FROM numbered
    GROUP BY UNQ_ID_SRC_STM, run
), valid AS (
    SELECT *,
           last_seen = max(last_seen) OVER (PARTITION BY UNQ_ID_SRC_STM)
               AND last_seen >= DATE '2024-02-02' AS active
    FROM runs
), rebuilt AS (
    SELECT UNQ_ID_SRC_STM || '-' || strftime(EFF_DT, '%Y%m%d') AS RBS_KEY,
           CAST(a.CNTRY_KEY AS BIGINT) AS CNTRY_KEY, a.BTCH_KEY AS BTCH_KEY,
           DATE '2024-02-02' AS PPN_DT, DATE '2024-02-02' AS LAST_UDT_DT,
           CAST(a.SRC_STM_KEY AS VARCHAR) AS SRC_STM_KEY, 'Empty' AS SRC_OBJ_KEY,
           UNQ_ID_SRC_STM, CNTRL_HASH, EFF_DT,
           CASE WHEN active THEN DATE '2040-12-31' ELSE last_seen END AS END_DT,
           CASE WHEN active THEN 'Y' ELSE 'N' END AS ACTV_F,
           CAST(strftime(last_seen, '%Y%m%d') AS INTEGER) AS LAST_FCT_DT_KEY,
           a.RBS_CD AS RBS_CD, a.RBS_ANL_CD AS RBS_ANL_CD, a.RBS_NM AS RBS_NM, a.RBS_CNSTR_DT AS RBS_CNSTR_DT,
           a.RBS_EFF_DT AS RBS_EFF_DT, a.RBS_END_DT AS RBS_END_DT, a.RBS_RETM_DT AS RBS_RETM_DT,
           a.FUNC_ST_NM AS FUNC_ST_NM, a.VNDR_NM AS VNDR_NM, a.TCHNLGY_CD AS TCHNLGY_CD, a.SITE_ID AS SITE_ID,
           a.SITE_NM AS SITE_NM, a.CNTLR_KEY AS CNTLR_KEY, a.CNTLR_NM AS CNTLR_CD, a.CNTLR_ANL_CD AS CNTLR_ANL_CD,
           a.CVE_CD AS CVE_CD, a.CVE_NM AS CVE_NM, a.CGY_NM AS CGY_NM, a.STC_TP_NM AS STC_TP_NM,
           a.ROLE_NM AS ROLE_NM, a.TERR_NM AS TERR_NM, a.DEPT_NM AS DEPT_NM, a.MNCP_NM AS MNCP_NM,
           a.LTT AS LTT, a.LGT AS LGT, a.MAMSL AS MAMSL, a.ELC_AC_CD AS ELC_AC_CD,
           a.ELC_ENG_SRC_NM AS ELC_ENG_SRC_NM, a.ELC_VNDR_NM AS ELC_VNDR_NM, a.OWN_NM AS OWN_NM,
           a.SHR_F AS SHR_F, a.OWN_ST_NM AS OWN_ST_NM, a.OPR_NM AS OPR_NM, a.SYMB_PWR_SVG_F AS SYMB_PWR_SVG_F
    FROM valid
), previous AS (
    SELECT *
    FROM station_dimension_prev
    QUALIFY row_number() OVER (
        PARTITION BY RBS_KEY
        ORDER BY CNTRY_KEY NULLS FIRST, BTCH_KEY NULLS FIRST, PPN_DT NULLS FIRST, LAST_UDT_DT NULLS FIRST,
             SRC_STM_KEY NULLS FIRST, SRC_OBJ_KEY NULLS FIRST, UNQ_ID_SRC_STM NULLS FIRST, CNTRL_HASH NULLS FIRST,
             EFF_DT NULLS FIRST, END_DT NULLS FIRST, ACTV_F NULLS FIRST, LAST_FCT_DT_KEY NULLS FIRST,
             RBS_CD NULLS FIRST, RBS_ANL_CD NULLS FIRST, RBS_NM NULLS FIRST, RBS_CNSTR_DT NULLS FIRST,
             RBS_EFF_DT NULLS FIRST, RBS_END_DT NULLS FIRST, RBS_RETM_DT NULLS FIRST, FUNC_ST_NM NULLS FIRST,
             VNDR_NM NULLS FIRST, TCHNLGY_CD NULLS FIRST, SITE_ID NULLS FIRST, SITE_NM NULLS FIRST,
             CNTLR_KEY NULLS FIRST, CNTLR_CD NULLS FIRST, CNTLR_ANL_CD NULLS FIRST, CVE_CD NULLS FIRST,
             CVE_NM NULLS FIRST, CGY_NM NULLS FIRST, STC_TP_NM NULLS FIRST, ROLE_NM NULLS FIRST,
             TERR_NM NULLS FIRST, DEPT_NM NULLS FIRST, MNCP_NM NULLS FIRST, LTT NULLS FIRST,
             LGT NULLS FIRST, MAMSL NULLS FIRST, ELC_AC_CD NULLS FIRST, ELC_ENG_SRC_NM NULLS FIRST,
             ELC_VNDR_NM NULLS FIRST, OWN_NM NULLS FIRST, SHR_F NULLS FIRST, OWN_ST_NM NULLS FIRST,
             OPR_NM NULLS FIRST, SYMB_PWR_SVG_F NULLS FIRST) = 1
)
SELECT n.RBS_KEY,
       coalesce(n.CNTRY_KEY, o.CNTRY_KEY) AS CNTRY_KEY, coalesce(n.BTCH_KEY, o.BTCH_KEY) AS BTCH_KEY,
       n.PPN_DT, n.LAST_UDT_DT,
       coalesce(n.SRC_STM_KEY, o.SRC_STM_KEY) AS SRC_STM_KEY, coalesce(n.SRC_OBJ_KEY, o.SRC_OBJ_KEY) AS SRC_OBJ_KEY,
       n.UNQ_ID_SRC_STM, n.CNTRL_HASH, n.EFF_DT, n.END_DT, n.ACTV_F, n.LAST_FCT_DT_KEY,
       coalesce(n.RBS_CD, o.RBS_CD) AS RBS_CD, coalesce(n.RBS_ANL_CD, o.RBS_ANL_CD) AS RBS_ANL_CD,
       coalesce(n.RBS_NM, o.RBS_NM) AS RBS_NM, coalesce(n.RBS_CNSTR_DT, o.RBS_CNSTR_DT) AS RBS_CNSTR_DT,
       coalesce(n.RBS_EFF_DT, o.RBS_EFF_DT) AS RBS_EFF_DT, coalesce(n.RBS_END_DT, o.RBS_END_DT) AS RBS_END_DT,
       coalesce(n.RBS_RETM_DT, o.RBS_RETM_DT) AS RBS_RETM_DT, coalesce(n.FUNC_ST_NM, o.FUNC_ST_NM) AS FUNC_ST_NM,
       coalesce(n.VNDR_NM, o.VNDR_NM) AS VNDR_NM, coalesce(n.TCHNLGY_CD, o.TCHNLGY_CD) AS TCHNLGY_CD,
       coalesce(n.SITE_ID, o.SITE_ID) AS SITE_ID, coalesce(n.SITE_NM, o.SITE_NM) AS SITE_NM,
       coalesce(n.CNTLR_KEY, o.CNTLR_KEY) AS CNTLR_KEY, coalesce(n.CNTLR_CD, o.CNTLR_CD) AS CNTLR_CD,
       coalesce(n.CNTLR_ANL_CD, o.CNTLR_ANL_CD) AS CNTLR_ANL_CD, coalesce(n.CVE_CD, o.CVE_CD) AS CVE_CD,
       coalesce(n.CVE_NM, o.CVE_NM) AS CVE_NM, coalesce(n.CGY_NM, o.CGY_NM) AS CGY_NM,
       coalesce(n.STC_TP_NM, o.STC_TP_NM) AS STC_TP_NM, coalesce(n.ROLE_NM, o.ROLE_NM) AS ROLE_NM,
       coalesce(n.TERR_NM, o.TERR_NM) AS TERR_NM, coalesce(n.DEPT_NM, o.DEPT_NM) AS DEPT_NM,
       coalesce(n.MNCP_NM, o.MNCP_NM) AS MNCP_NM, coalesce(n.LTT, o.LTT) AS LTT, coalesce(n.LGT, o.LGT) AS LGT,
       coalesce(n.MAMSL, o.MAMSL) AS MAMSL, coalesce(n.ELC_AC_CD, o.ELC_AC_CD) AS ELC_AC_CD,
       coalesce(n.ELC_ENG_SRC_NM, o.ELC_ENG_SRC_NM) AS ELC_ENG_SRC_NM,
       coalesce(n.ELC_VNDR_NM, o.ELC_VNDR_NM) AS ELC_VNDR_NM, coalesce(n.OWN_NM, o.OWN_NM) AS OWN_NM,
       coalesce(n.SHR_F, o.SHR_F) AS SHR_F, coalesce(n.OWN_ST_NM, o.OWN_ST_NM) AS OWN_ST_NM,
       coalesce(n.OPR_NM, o.OPR_NM) AS OPR_NM, coalesce(n.SYMB_PWR_SVG_F, o.SYMB_PWR_SVG_F) AS SYMB_PWR_SVG_F
FROM rebuilt n
LEFT JOIN previous o ON n.RBS_KEY = o.RBS_KEY

), old_side AS (
    SELECT RBS_KEY, count(*) AS n, list_sort(list({'CNTRY_KEY': CNTRY_KEY, 'BTCH_KEY': BTCH_KEY, 'SRC_STM_KEY': SRC_STM_KEY, 'SRC_OBJ_KEY': SRC_OBJ_KEY, 'UNQ_ID_SRC_STM': UNQ_ID_SRC_STM, 'CNTRL_HASH': CNTRL_HASH, 'EFF_DT': EFF_DT, 'END_DT': END_DT, 'ACTV_F': ACTV_F, 'LAST_FCT_DT_KEY': LAST_FCT_DT_KEY, 'RBS_CD': RBS_CD, 'RBS_ANL_CD': RBS_ANL_CD, 'RBS_NM': RBS_NM, 'RBS_CNSTR_DT': RBS_CNSTR_DT, 'RBS_EFF_DT': RBS_EFF_DT, 'RBS_END_DT': RBS_END_DT, 'RBS_RETM_DT': RBS_RETM_DT, 'FUNC_ST_NM': FUNC_ST_NM, 'VNDR_NM': VNDR_NM, 'TCHNLGY_CD': TCHNLGY_CD, 'SITE_ID': SITE_ID, 'SITE_NM': SITE_NM, 'CNTLR_KEY': CNTLR_KEY, 'CNTLR_CD': CNTLR_CD, 'CNTLR_ANL_CD': CNTLR_ANL_CD, 'CVE_CD': CVE_CD, 'CVE_NM': CVE_NM, 'CGY_NM': CGY_NM, 'STC_TP_NM': STC_TP_NM, 'ROLE_NM': ROLE_NM, 'TERR_NM': TERR_NM, 'DEPT_NM': DEPT_NM, 'MNCP_NM': MNCP_NM, 'LTT': LTT, 'LGT': LGT, 'MAMSL': MAMSL, 'ELC_AC_CD': ELC_AC_CD, 'ELC_ENG_SRC_NM': ELC_ENG_SRC_NM, 'ELC_VNDR_NM': ELC_VNDR_NM, 'OWN_NM': OWN_NM, 'SHR_F': SHR_F, 'OWN_ST_NM': OWN_ST_NM, 'OPR_NM': OPR_NM, 'SYMB_PWR_SVG_F': SYMB_PWR_SVG_F})) AS rows_
    FROM station_dimension_prev GROUP BY RBS_KEY
), new_side AS (
    SELECT RBS_KEY, count(*) AS n, list_sort(list({'CNTRY_KEY': CNTRY_KEY, 'BTCH_KEY': BTCH_KEY, 'SRC_STM_KEY': SRC_STM_KEY, 'SRC_OBJ_KEY': SRC_OBJ_KEY, 'UNQ_ID_SRC_STM': UNQ_ID_SRC_STM, 'CNTRL_HASH': CNTRL_HASH, 'EFF_DT': EFF_DT, 'END_DT': END_DT, 'ACTV_F': ACTV_F, 'LAST_FCT_DT_KEY': LAST_FCT_DT_KEY, 'RBS_CD': RBS_CD, 'RBS_ANL_CD': RBS_ANL_CD, 'RBS_NM': RBS_NM, 'RBS_CNSTR_DT': RBS_CNSTR_DT, 'RBS_EFF_DT': RBS_EFF_DT, 'RBS_END_DT': RBS_END_DT, 'RBS_RETM_DT': RBS_RETM_DT, 'FUNC_ST_NM': FUNC_ST_NM, 'VNDR_NM': VNDR_NM, 'TCHNLGY_CD': TCHNLGY_CD, 'SITE_ID': SITE_ID, 'SITE_NM': SITE_NM, 'CNTLR_KEY': CNTLR_KEY, 'CNTLR_CD': CNTLR_CD, 'CNTLR_ANL_CD': CNTLR_ANL_CD, 'CVE_CD': CVE_CD, 'CVE_NM': CVE_NM, 'CGY_NM': CGY_NM, 'STC_TP_NM': STC_TP_NM, 'ROLE_NM': ROLE_NM, 'TERR_NM': TERR_NM, 'DEPT_NM': DEPT_NM, 'MNCP_NM': MNCP_NM, 'LTT': LTT, 'LGT': LGT, 'MAMSL': MAMSL, 'ELC_AC_CD': ELC_AC_CD, 'ELC_ENG_SRC_NM': ELC_ENG_SRC_NM, 'ELC_VNDR_NM': ELC_VNDR_NM, 'OWN_NM': OWN_NM, 'SHR_F': SHR_F, 'OWN_ST_NM': OWN_ST_NM, 'OPR_NM': OPR_NM, 'SYMB_PWR_SVG_F': SYMB_PWR_SVG_F})) AS rows_
    FROM rebuilt_dim GROUP BY RBS_KEY
)
SELECT coalesce(o.RBS_KEY, n.RBS_KEY) AS RBS_KEY,
       CASE WHEN o.n IS NULL THEN 'new' WHEN n.n IS NULL THEN 'dropped' ELSE 'changed' END AS status,
       CAST(coalesce(o.n, 0) AS BIGINT) AS n_rows_old, CAST(coalesce(n.n, 0) AS BIGINT) AS n_rows_new
FROM old_side o FULL JOIN new_side n ON o.RBS_KEY = n.RBS_KEY
WHERE o.n IS NULL OR n.n IS NULL OR o.rows_ IS DISTINCT FROM n.rows_
