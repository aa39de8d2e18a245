-- Fingerprints shared by two or more distinct tuples of the 34 attributes.
WITH tuples AS (
    SELECT DISTINCT CNTRL_HASH, RBS_CD, RBS_ANL_CD, RBS_NM, RBS_CNSTR_DT, RBS_EFF_DT, RBS_END_DT, RBS_RETM_DT,
           FUNC_ST_NM, VNDR_NM, TCHNLGY_CD, SITE_ID, SITE_NM, CNTLR_KEY, CNTLR_NM, CNTLR_ANL_CD, CVE_CD, CVE_NM,
           CGY_NM, STC_TP_NM, ROLE_NM, TERR_NM, DEPT_NM, MNCP_NM, LTT, LGT, MAMSL, ELC_AC_CD, ELC_VNDR_NM,
           ELC_ENG_SRC_NM, OWN_NM, SHR_F, OWN_ST_NM, OPR_NM, SYMB_PWR_SVG_F
    FROM station_tracking_fact
), variants AS (
    SELECT CNTRL_HASH, count(*) AS n_variants FROM tuples GROUP BY CNTRL_HASH HAVING count(*) >= 2
)
SELECT v.CNTRL_HASH, CAST(v.n_variants AS BIGINT) AS n_variants,
       CAST((SELECT count(DISTINCT f.UNQ_ID_SRC_STM) FROM station_tracking_fact f
             WHERE f.CNTRL_HASH = v.CNTRL_HASH) AS BIGINT) AS n_stations
FROM variants v
