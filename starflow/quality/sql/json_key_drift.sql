-- uses: raw_records, staging_columns
WITH members AS (
    SELECT source, file_path, member.key AS json_key, member.type FROM raw_records, json_each(doc) AS member
)
SELECT
    source,
    json_key,
    CASE
        WHEN type = 'VARCHAR' THEN 'string'
        WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(type)
    END AS json_type,
    count(*) AS records,
    count(DISTINCT file_path) AS files,
    min(file_path) AS first_file,
    bool_or(position IS NOT NULL) AS mapped
FROM members LEFT JOIN staging_columns USING (source, json_key)
GROUP BY source, json_key, json_type
