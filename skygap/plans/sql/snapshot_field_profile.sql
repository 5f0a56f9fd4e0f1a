-- The JSON kinds of each field of the raw records.
-- uses: file_entries
WITH named AS (
    SELECT file_id, entry, unnest(json_keys(entry)) AS field_name FROM file_entries
), kinds AS (
    SELECT file_id, field_name, json_type(entry, '$."' || field_name || '"') AS kind FROM named
)
SELECT field_name, count(*) AS records,
    count(*) FILTER (kind = 'NULL') AS null_values,
    count(*) FILTER (kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) AS numbers,
    count(*) FILTER (kind = 'VARCHAR') AS texts,
    count(*) FILTER (kind IN ('BOOLEAN', 'ARRAY', 'OBJECT')) AS other_values,
    (SELECT count(*) FROM good_files g WHERE g.records > 0) - count(DISTINCT file_id) AS files_without
FROM kinds
GROUP BY field_name
