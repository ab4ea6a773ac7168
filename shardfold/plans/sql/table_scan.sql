SELECT CAST(row_number() OVER () AS INTEGER) AS pos, column_name, CASE WHEN column_type = 'VARCHAR' THEN 'string' WHEN column_type = 'INTEGER' THEN 'int'
            WHEN column_type = 'BIGINT' THEN 'bigint' WHEN column_type = 'DOUBLE' THEN 'double'
            WHEN column_type = 'TIMESTAMP' THEN 'timestamp_ntz' WHEN column_type = 'DATE' THEN 'date'
            ELSE lower(column_type) END AS data_type
FROM (DESCRIBE adj_dtl_arch)
