-- Stations linked through a shared station code or numeric analytics key within a country,
-- grouped transitively; placeholder-named stations are left out.
WITH RECURSIVE named AS (
    SELECT DISTINCT UNQ_ID_SRC_STM, CNTRY_CD, RBS_CD, RBS_ANL_CD
    FROM station_tracking_fact
    WHERE UNQ_ID_SRC_STM IS NOT NULL AND upper(trim(RBS_NM)) <> 'TBD'
), tokens AS (
    SELECT UNQ_ID_SRC_STM AS s, 'code|' || CNTRY_CD || '|' || RBS_CD AS t FROM named WHERE RBS_CD IS NOT NULL
    UNION
    SELECT UNQ_ID_SRC_STM, 'analytics|' || CNTRY_CD || '|' || RBS_ANL_CD FROM named
    WHERE regexp_full_match(RBS_ANL_CD, '[0-9]+')
), links AS (
    SELECT DISTINCT a.s AS a, b.s AS b FROM tokens a JOIN tokens b ON a.t = b.t
), reach(s, r) AS (
    SELECT DISTINCT UNQ_ID_SRC_STM, UNQ_ID_SRC_STM FROM named
    UNION
    SELECT reach.s, links.b FROM reach JOIN links ON links.a = reach.r
), groups AS (
    SELECT s, min(r) AS group_key FROM reach GROUP BY s
)
SELECT s AS UNQ_ID_SRC_STM, group_key, CAST(count(*) OVER (PARTITION BY group_key) AS BIGINT) AS group_size
FROM groups
