-- Rows per day and country partition of the fact, repeats included.
SELECT DatePartKey, CNTRY_CD, CAST(count(*) AS BIGINT) AS row_count
FROM station_tracking_fact
GROUP BY DatePartKey, CNTRY_CD
