-- Each distinct fact row tagged with the published version covering its day, if any.
WITH rows AS (
    SELECT FCT_DT, UNQ_ID_SRC_STM, CNTRL_HASH, row_number() OVER () AS rid
    FROM (SELECT DISTINCT * FROM station_tracking_fact WHERE UNQ_ID_SRC_STM IS NOT NULL)
), matched AS (
    SELECT r.FCT_DT, r.UNQ_ID_SRC_STM, r.CNTRL_HASH, d.RBS_KEY AS version_key, d.CNTRL_HASH AS version_hash
    FROM rows r
    LEFT JOIN station_dimension_prev d
      ON d.UNQ_ID_SRC_STM = r.UNQ_ID_SRC_STM AND d.EFF_DT <= r.FCT_DT AND r.FCT_DT <= d.END_DT
    QUALIFY row_number() OVER (
        PARTITION BY r.rid
        ORDER BY d.EFF_DT DESC NULLS LAST, d.RBS_KEY DESC NULLS LAST, d.CNTRL_HASH DESC NULLS LAST) = 1
)
SELECT FCT_DT, UNQ_ID_SRC_STM, CNTRL_HASH, version_key, coalesce(version_hash = CNTRL_HASH, false) AS hash_matches
FROM matched
