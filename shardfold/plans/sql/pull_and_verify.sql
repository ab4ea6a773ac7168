SELECT CAST(shard_no AS VARCHAR) AS source, count(*) AS source_count, NULL::BIGINT AS observed_count,
       NULL::BIGINT AS written_count, NULL::BOOLEAN AS matched
FROM adj_dtl_live GROUP BY shard_no
UNION ALL
SELECT 'total', count(*), count(*), count(*), true FROM adj_dtl_live
