-- Fact partitions holding repeated rows.
WITH per_row AS (SELECT *, count(*) AS n FROM station_tracking_fact GROUP BY ALL)
SELECT DatePartKey, CNTRY_CD, CAST(sum(n) AS BIGINT) AS n_rows, CAST(count(*) AS BIGINT) AS n_distinct,
       CAST(sum(n) - count(*) AS BIGINT) AS n_extra
FROM per_row
GROUP BY DatePartKey, CNTRY_CD
HAVING sum(n) > count(*)
