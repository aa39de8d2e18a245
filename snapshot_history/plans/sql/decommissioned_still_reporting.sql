-- Stations on the fact's latest day that are marked decommissioned or are past retirement.
WITH last AS (SELECT max(FCT_DT) AS last_day FROM station_tracking_fact),
flagged AS (
    SELECT f.UNQ_ID_SRC_STM, 'decommissioned' AS reason, f.RBS_RETM_DT
    FROM station_tracking_fact f, last
    WHERE f.FCT_DT = last.last_day AND f.UNQ_ID_SRC_STM IS NOT NULL
      AND upper(trim(f.FUNC_ST_NM)) = 'DECOMMISSIONED'
    UNION ALL
    SELECT f.UNQ_ID_SRC_STM, 'retired' AS reason, f.RBS_RETM_DT
    FROM station_tracking_fact f, last
    WHERE f.FCT_DT = last.last_day AND f.UNQ_ID_SRC_STM IS NOT NULL
      AND f.RBS_RETM_DT <= last.last_day
)
SELECT UNQ_ID_SRC_STM, reason, min(RBS_RETM_DT) AS retirement_date
FROM flagged
GROUP BY UNQ_ID_SRC_STM, reason
