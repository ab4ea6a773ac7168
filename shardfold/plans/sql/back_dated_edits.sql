SELECT 'adj_head_live' AS table_name, strftime(createtm, '%Y%m') AS create_month, count(*) AS rows,
       max(CAST(floor((epoch_us(createtm) - epoch_us(edittm)) / 86400000000.0) AS BIGINT)) AS max_gap_days
FROM adj_head_live WHERE edittm < createtm GROUP BY ALL
UNION ALL
SELECT 'adj_dtl_live' AS table_name, strftime(createtm, '%Y%m') AS create_month, count(*) AS rows,
       max(CAST(floor((epoch_us(createtm) - epoch_us(edittm)) / 86400000000.0) AS BIGINT)) AS max_gap_days
FROM adj_dtl_live WHERE edittm < createtm GROUP BY ALL
