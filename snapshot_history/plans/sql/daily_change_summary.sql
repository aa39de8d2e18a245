-- Stations added, dropped and changed (a different set of fingerprints) against the previous day,
-- per day present in the fact (except the earliest) and country.
WITH items AS (
    SELECT DISTINCT UNQ_ID_SRC_STM, CNTRY_CD, FCT_DT, CNTRL_HASH
    FROM station_tracking_fact WHERE UNQ_ID_SRC_STM IS NOT NULL
), sets AS (
    SELECT UNQ_ID_SRC_STM, CNTRY_CD, FCT_DT, list_sort(list(CNTRL_HASH)) AS hs
    FROM items GROUP BY UNQ_ID_SRC_STM, CNTRY_CD, FCT_DT
), days AS (
    SELECT DISTINCT FCT_DT FROM items WHERE FCT_DT > (SELECT min(FCT_DT) FROM items)
), today AS (
    SELECT s.* FROM sets s JOIN days d USING (FCT_DT)
), before AS (
    SELECT s.UNQ_ID_SRC_STM, s.CNTRY_CD, d.FCT_DT, s.hs
    FROM sets s JOIN days d ON d.FCT_DT = CAST(s.FCT_DT + 1 AS DATE)
), pairs AS (
    SELECT coalesce(t.FCT_DT, b.FCT_DT) AS FCT_DT, coalesce(t.CNTRY_CD, b.CNTRY_CD) AS CNTRY_CD,
           t.hs AS th, b.hs AS bh
    FROM today t
    FULL JOIN before b
      ON t.UNQ_ID_SRC_STM = b.UNQ_ID_SRC_STM AND t.CNTRY_CD = b.CNTRY_CD AND t.FCT_DT = b.FCT_DT
)
SELECT FCT_DT, CNTRY_CD,
       CAST(count(*) FILTER (WHERE th IS NOT NULL AND bh IS NULL) AS BIGINT) AS n_added,
       CAST(count(*) FILTER (WHERE th IS NULL AND bh IS NOT NULL) AS BIGINT) AS n_removed,
       CAST(count(*) FILTER (WHERE th IS NOT NULL AND bh IS NOT NULL AND th <> bh) AS BIGINT) AS n_changed
FROM pairs
GROUP BY FCT_DT, CNTRY_CD
