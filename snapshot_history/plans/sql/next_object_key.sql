-- The next free source-object key.
SELECT CAST(coalesce(max(SRC_OBJ_KEY), 0) + 1 AS BIGINT) AS next_key FROM source_object_registry
