-- Stations with more than one active version or with versions sharing a day.
WITH v AS (SELECT * FROM station_dimension_prev WHERE UNQ_ID_SRC_STM IS NOT NULL),
counts AS (
    SELECT UNQ_ID_SRC_STM, count(*) AS n_versions, count(*) FILTER (WHERE ACTV_F = 'Y') AS n_active
    FROM v GROUP BY UNQ_ID_SRC_STM
),
numbered AS (SELECT *, row_number() OVER () AS rid FROM v),
shared AS (
    SELECT a.UNQ_ID_SRC_STM, count(*) AS n_overlaps
    FROM numbered a JOIN numbered b
      ON a.UNQ_ID_SRC_STM = b.UNQ_ID_SRC_STM AND a.rid < b.rid
     AND greatest(a.EFF_DT, b.EFF_DT) <= least(a.END_DT, b.END_DT)
    GROUP BY a.UNQ_ID_SRC_STM
)
SELECT c.UNQ_ID_SRC_STM, CAST(n_versions AS BIGINT) AS n_versions, CAST(n_active AS BIGINT) AS n_active,
       CAST(coalesce(o.n_overlaps, 0) AS BIGINT) AS n_overlaps
FROM counts c LEFT JOIN shared o USING (UNQ_ID_SRC_STM)
WHERE n_active > 1 OR coalesce(o.n_overlaps, 0) > 0
