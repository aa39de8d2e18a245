-- Violations of each warehouse rule, one subquery per rule.
WITH fact AS (
    SELECT * FROM station_tracking_fact
), distinct_fact AS (
    SELECT DISTINCT * FROM fact
), conflicts AS (
    SELECT UNQ_ID_SRC_STM, FCT_DT FROM distinct_fact
    WHERE UNQ_ID_SRC_STM IS NOT NULL GROUP BY ALL HAVING count(*) > 1
), dim AS (
    SELECT *, row_number() OVER () AS row_no FROM station_dimension_prev
)
SELECT 'fact_repeat' AS rule, (SELECT count(*) FROM fact) - (SELECT count(*) FROM distinct_fact) AS n_violations
UNION ALL
SELECT 'fact_conflict', count(*) FROM fact SEMI JOIN conflicts USING (UNQ_ID_SRC_STM, FCT_DT)
UNION ALL
SELECT 'fact_station_key', count(*) FROM fact WHERE RBS_KEY IS DISTINCT FROM UNQ_ID_SRC_STM
UNION ALL
SELECT 'fact_day_key', count(*) FROM fact
WHERE FCT_DT_KEY IS DISTINCT FROM strftime(FCT_DT, '%Y%m%d') OR DatePartKey IS DISTINCT FROM strftime(FCT_DT, '%Y%m%d')
UNION ALL
SELECT 'fact_country', count(*) FROM fact ANTI JOIN country_reference USING (CNTRY_KEY, CNTRY_CD)
UNION ALL
SELECT 'dim_country', count(*) FROM dim ANTI JOIN country_reference USING (CNTRY_KEY)
UNION ALL
SELECT 'dim_version_key', count(*) FROM dim
WHERE RBS_KEY IS DISTINCT FROM (UNQ_ID_SRC_STM || '-' || strftime(EFF_DT, '%Y%m%d'))
UNION ALL
SELECT 'dim_repeated_key', count(*) FROM dim
WHERE RBS_KEY IN (SELECT RBS_KEY FROM dim WHERE RBS_KEY IS NOT NULL GROUP BY RBS_KEY HAVING count(*) > 1)
UNION ALL
SELECT 'dim_dates', count(*) FROM dim WHERE END_DT < EFF_DT
UNION ALL
SELECT 'dim_overlap', count(*) FROM dim a
WHERE a.END_DT >= a.EFF_DT AND EXISTS (
    SELECT 1 FROM dim b
    WHERE b.UNQ_ID_SRC_STM = a.UNQ_ID_SRC_STM AND b.row_no <> a.row_no AND b.END_DT >= b.EFF_DT
      AND b.EFF_DT <= a.END_DT AND b.END_DT >= a.EFF_DT)
UNION ALL
SELECT 'dim_active', count(*) FROM dim
WHERE (ACTV_F IS NOT DISTINCT FROM 'Y') <> (END_DT IS NOT DISTINCT FROM DATE '2040-12-31')
UNION ALL
SELECT 'dim_no_fact', count(*) FROM dim a
WHERE NOT EXISTS (
    SELECT 1 FROM fact f WHERE f.UNQ_ID_SRC_STM IS NOT DISTINCT FROM a.UNQ_ID_SRC_STM AND f.FCT_DT = a.EFF_DT)
