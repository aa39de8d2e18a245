-- Stored fact rows whose fingerprint differs from a recomputation over the 34 attributes.
WITH rows AS (
    SELECT DISTINCT FCT_DT, UNQ_ID_SRC_STM, CNTRL_HASH,
           sha256(concat_ws('', RBS_CD, RBS_ANL_CD, RBS_NM, CAST(RBS_CNSTR_DT AS VARCHAR),
                  CAST(RBS_EFF_DT AS VARCHAR), CAST(RBS_END_DT AS VARCHAR), CAST(RBS_RETM_DT AS VARCHAR),
                  FUNC_ST_NM, VNDR_NM, TCHNLGY_CD, SITE_ID, SITE_NM, CNTLR_KEY, CNTLR_NM, CNTLR_ANL_CD, CVE_CD,
                  CVE_NM, CGY_NM, STC_TP_NM, ROLE_NM, TERR_NM, DEPT_NM, MNCP_NM, CAST(LTT AS VARCHAR),
                  CAST(LGT AS VARCHAR), CAST(MAMSL AS VARCHAR), ELC_AC_CD, ELC_VNDR_NM, ELC_ENG_SRC_NM, OWN_NM,
                  SHR_F, OWN_ST_NM, OPR_NM, SYMB_PWR_SVG_F)) AS recomputed_hash
    FROM station_tracking_fact
)
SELECT * FROM rows WHERE CNTRL_HASH IS DISTINCT FROM recomputed_hash
