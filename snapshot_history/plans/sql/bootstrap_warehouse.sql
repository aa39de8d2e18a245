-- Tables a new warehouse is created with, and the rows written to each.
SELECT 'country_dimension' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM country_reference
UNION ALL SELECT 'source_system_dimension', CAST(6 AS BIGINT)
UNION ALL SELECT 'source_object_dimension', CAST(3 AS BIGINT)
UNION ALL SELECT 'station_dimension', CAST(0 AS BIGINT)
