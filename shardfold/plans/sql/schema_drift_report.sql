SELECT 'adj_head' AS table_name, coalesce(l.column_name, a.column_name) AS column_name, l.t AS live_type, a.t AS archive_type,
       CASE WHEN l.t IS NULL THEN 'extra_in_archive' WHEN a.t IS NULL THEN 'missing_in_archive'
            WHEN l.t = a.t THEN 'same' ELSE 'type_differs' END AS status
FROM (SELECT column_name, CASE WHEN column_type = 'VARCHAR' THEN 'string' WHEN column_type = 'INTEGER' THEN 'int'
            WHEN column_type = 'BIGINT' THEN 'bigint' WHEN column_type = 'DOUBLE' THEN 'double'
            WHEN column_type = 'TIMESTAMP' THEN 'timestamp_ntz' WHEN column_type = 'DATE' THEN 'date'
            ELSE lower(column_type) END AS t FROM (DESCRIBE adj_head_live)) l
FULL OUTER JOIN (SELECT column_name, CASE WHEN column_type = 'VARCHAR' THEN 'string' WHEN column_type = 'INTEGER' THEN 'int'
            WHEN column_type = 'BIGINT' THEN 'bigint' WHEN column_type = 'DOUBLE' THEN 'double'
            WHEN column_type = 'TIMESTAMP' THEN 'timestamp_ntz' WHEN column_type = 'DATE' THEN 'date'
            ELSE lower(column_type) END AS t FROM (DESCRIBE adj_head_arch) WHERE lower(column_name) <> 'arch_schema') a
  ON lower(l.column_name) = lower(a.column_name)
UNION ALL
SELECT 'adj_dtl' AS table_name, coalesce(l.column_name, a.column_name) AS column_name, l.t AS live_type, a.t AS archive_type,
       CASE WHEN l.t IS NULL THEN 'extra_in_archive' WHEN a.t IS NULL THEN 'missing_in_archive'
            WHEN l.t = a.t THEN 'same' ELSE 'type_differs' END AS status
FROM (SELECT column_name, CASE WHEN column_type = 'VARCHAR' THEN 'string' WHEN column_type = 'INTEGER' THEN 'int'
            WHEN column_type = 'BIGINT' THEN 'bigint' WHEN column_type = 'DOUBLE' THEN 'double'
            WHEN column_type = 'TIMESTAMP' THEN 'timestamp_ntz' WHEN column_type = 'DATE' THEN 'date'
            ELSE lower(column_type) END AS t FROM (DESCRIBE adj_dtl_live)) l
FULL OUTER JOIN (SELECT column_name, CASE WHEN column_type = 'VARCHAR' THEN 'string' WHEN column_type = 'INTEGER' THEN 'int'
            WHEN column_type = 'BIGINT' THEN 'bigint' WHEN column_type = 'DOUBLE' THEN 'double'
            WHEN column_type = 'TIMESTAMP' THEN 'timestamp_ntz' WHEN column_type = 'DATE' THEN 'date'
            ELSE lower(column_type) END AS t FROM (DESCRIBE adj_dtl_arch) WHERE lower(column_name) <> 'arch_schema') a
  ON lower(l.column_name) = lower(a.column_name)
