-- The country list with its declared columns and types.
SELECT CAST(CNTRY_KEY AS BIGINT) AS CNTRY_KEY, CAST(BTCH_KEY AS BIGINT) AS BTCH_KEY, CAST(PPN_DT AS DATE) AS PPN_DT,
       CAST(SRC_STM_KEY AS BIGINT) AS SRC_STM_KEY, CAST(SRC_OBJ_KEY AS BIGINT) AS SRC_OBJ_KEY,
       UNQ_ID_SRC_STM, CNTRL_MD5, CAST(EFF_DT AS DATE) AS EFF_DT, CAST(END_DT AS DATE) AS END_DT, CNTRY_CD,
       CNTRY_SHRT_NM, CNTRY_NM, MBL_CNTRY_CD, RGN_CD, RGN_NM
FROM country_reference
