-- The registry with one new member for table lte_cell_feed of hn_network_lake under the next key.
SELECT * FROM source_object_registry
UNION ALL
SELECT CAST(coalesce(max(SRC_OBJ_KEY), 0) + 1 AS BIGINT), DATE '2024-02-02', CAST(3 AS BIGINT), 'N/A', 'N/A',
       DATE '1990-01-01', DATE '2040-12-31', 'N/A', 'lte_cell_feed', 'hn_network_lake', 'Not Applicable',
       CAST(0.0 AS FLOAT), 'N/A', 'Catalog Table'
FROM source_object_registry
