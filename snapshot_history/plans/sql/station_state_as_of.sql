-- Each station's published version valid on 2024-01-15 (latest start, then greatest key).
SELECT UNQ_ID_SRC_STM, RBS_KEY, EFF_DT, END_DT, ACTV_F, TCHNLGY_CD, FUNC_ST_NM, CNTLR_KEY
FROM station_dimension_prev
WHERE UNQ_ID_SRC_STM IS NOT NULL AND EFF_DT <= DATE '2024-01-15' AND END_DT >= DATE '2024-01-15'
QUALIFY row_number() OVER (
    PARTITION BY UNQ_ID_SRC_STM
    ORDER BY EFF_DT DESC, RBS_KEY DESC, END_DT DESC, ACTV_F DESC NULLS LAST, TCHNLGY_CD DESC NULLS LAST,
             FUNC_ST_NM DESC NULLS LAST, CNTLR_KEY DESC NULLS LAST) = 1
