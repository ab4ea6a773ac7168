SELECT CAST(edittm AS DATE) AS day, shard_no, count(*) AS rows FROM adj_dtl_live GROUP BY ALL
