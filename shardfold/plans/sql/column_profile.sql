SELECT 'adj_head_live' AS table_name, CAST(NULL AS VARCHAR) AS arch_schema, 'locno' AS column_name, count(*) AS rows, count(*) - count("locno") AS nulls, count(DISTINCT "locno") AS distinct_values FROM adj_head_live
UNION ALL
SELECT 'adj_head_live' AS table_name, CAST(NULL AS VARCHAR) AS arch_schema, 'owner_no' AS column_name, count(*) AS rows, count(*) - count("owner_no") AS nulls, count(DISTINCT "owner_no") AS distinct_values FROM adj_head_live
UNION ALL
SELECT 'adj_head_live' AS table_name, CAST(NULL AS VARCHAR) AS arch_schema, 'adj_no' AS column_name, count(*) AS rows, count(*) - count("adj_no") AS nulls, count(DISTINCT "adj_no") AS distinct_values FROM adj_head_live
UNION ALL
SELECT 'adj_head_live' AS table_name, CAST(NULL AS VARCHAR) AS arch_schema, 'shard_no' AS column_name, count(*) AS rows, count(*) - count("shard_no") AS nulls, count(DISTINCT "shard_no") AS distinct_values FROM adj_head_live
UNION ALL
SELECT 'adj_head_live' AS table_name, CAST(NULL AS VARCHAR) AS arch_schema, 'adj_type' AS column_name, count(*) AS rows, count(*) - count("adj_type") AS nulls, count(DISTINCT "adj_type") AS distinct_values FROM adj_head_live
UNION ALL
SELECT 'adj_head_live' AS table_name, CAST(NULL AS VARCHAR) AS arch_schema, 'status' AS column_name, count(*) AS rows, count(*) - count("status") AS nulls, count(DISTINCT "status") AS distinct_values FROM adj_head_live
UNION ALL
SELECT 'adj_head_live' AS table_name, CAST(NULL AS VARCHAR) AS arch_schema, 'creator' AS column_name, count(*) AS rows, count(*) - count("creator") AS nulls, count(DISTINCT "creator") AS distinct_values FROM adj_head_live
UNION ALL
SELECT 'adj_head_live' AS table_name, CAST(NULL AS VARCHAR) AS arch_schema, 'createtm' AS column_name, count(*) AS rows, count(*) - count("createtm") AS nulls, count(DISTINCT "createtm") AS distinct_values FROM adj_head_live
UNION ALL
SELECT 'adj_head_live' AS table_name, CAST(NULL AS VARCHAR) AS arch_schema, 'edittm' AS column_name, count(*) AS rows, count(*) - count("edittm") AS nulls, count(DISTINCT "edittm") AS distinct_values FROM adj_head_live
UNION ALL
SELECT 'adj_head_live' AS table_name, CAST(NULL AS VARCHAR) AS arch_schema, 'total_qty' AS column_name, count(*) AS rows, count(*) - count("total_qty") AS nulls, count(DISTINCT "total_qty") AS distinct_values FROM adj_head_live
UNION ALL
SELECT 'adj_head_live' AS table_name, CAST(NULL AS VARCHAR) AS arch_schema, 'comment' AS column_name, count(*) AS rows, count(*) - count("comment") AS nulls, count(DISTINCT "comment") AS distinct_values FROM adj_head_live
UNION ALL
SELECT 'adj_dtl_live' AS table_name, CAST(NULL AS VARCHAR) AS arch_schema, 'locno' AS column_name, count(*) AS rows, count(*) - count("locno") AS nulls, count(DISTINCT "locno") AS distinct_values FROM adj_dtl_live
UNION ALL
SELECT 'adj_dtl_live' AS table_name, CAST(NULL AS VARCHAR) AS arch_schema, 'owner_no' AS column_name, count(*) AS rows, count(*) - count("owner_no") AS nulls, count(DISTINCT "owner_no") AS distinct_values FROM adj_dtl_live
UNION ALL
SELECT 'adj_dtl_live' AS table_name, CAST(NULL AS VARCHAR) AS arch_schema, 'stockadj_no' AS column_name, count(*) AS rows, count(*) - count("stockadj_no") AS nulls, count(DISTINCT "stockadj_no") AS distinct_values FROM adj_dtl_live
UNION ALL
SELECT 'adj_dtl_live' AS table_name, CAST(NULL AS VARCHAR) AS arch_schema, 'box_no' AS column_name, count(*) AS rows, count(*) - count("box_no") AS nulls, count(DISTINCT "box_no") AS distinct_values FROM adj_dtl_live
UNION ALL
SELECT 'adj_dtl_live' AS table_name, CAST(NULL AS VARCHAR) AS arch_schema, 'item_no' AS column_name, count(*) AS rows, count(*) - count("item_no") AS nulls, count(DISTINCT "item_no") AS distinct_values FROM adj_dtl_live
UNION ALL
SELECT 'adj_dtl_live' AS table_name, CAST(NULL AS VARCHAR) AS arch_schema, 'size_no' AS column_name, count(*) AS rows, count(*) - count("size_no") AS nulls, count(DISTINCT "size_no") AS distinct_values FROM adj_dtl_live
UNION ALL
SELECT 'adj_dtl_live' AS table_name, CAST(NULL AS VARCHAR) AS arch_schema, 'shard_no' AS column_name, count(*) AS rows, count(*) - count("shard_no") AS nulls, count(DISTINCT "shard_no") AS distinct_values FROM adj_dtl_live
UNION ALL
SELECT 'adj_dtl_live' AS table_name, CAST(NULL AS VARCHAR) AS arch_schema, 'adj_qty' AS column_name, count(*) AS rows, count(*) - count("adj_qty") AS nulls, count(DISTINCT "adj_qty") AS distinct_values FROM adj_dtl_live
UNION ALL
SELECT 'adj_dtl_live' AS table_name, CAST(NULL AS VARCHAR) AS arch_schema, 'edittm' AS column_name, count(*) AS rows, count(*) - count("edittm") AS nulls, count(DISTINCT "edittm") AS distinct_values FROM adj_dtl_live
UNION ALL
SELECT 'adj_dtl_live' AS table_name, CAST(NULL AS VARCHAR) AS arch_schema, 'createtm' AS column_name, count(*) AS rows, count(*) - count("createtm") AS nulls, count(DISTINCT "createtm") AS distinct_values FROM adj_dtl_live
UNION ALL
SELECT 'adj_dtl_live' AS table_name, CAST(NULL AS VARCHAR) AS arch_schema, 'remark' AS column_name, count(*) AS rows, count(*) - count("remark") AS nulls, count(DISTINCT "remark") AS distinct_values FROM adj_dtl_live
UNION ALL
SELECT 'cancel_log_live' AS table_name, CAST(NULL AS VARCHAR) AS arch_schema, 'locno' AS column_name, count(*) AS rows, count(*) - count("locno") AS nulls, count(DISTINCT "locno") AS distinct_values FROM cancel_log_live
UNION ALL
SELECT 'cancel_log_live' AS table_name, CAST(NULL AS VARCHAR) AS arch_schema, 'bill_no' AS column_name, count(*) AS rows, count(*) - count("bill_no") AS nulls, count(DISTINCT "bill_no") AS distinct_values FROM cancel_log_live
UNION ALL
SELECT 'cancel_log_live' AS table_name, CAST(NULL AS VARCHAR) AS arch_schema, 'bill_type' AS column_name, count(*) AS rows, count(*) - count("bill_type") AS nulls, count(DISTINCT "bill_type") AS distinct_values FROM cancel_log_live
UNION ALL
SELECT 'cancel_log_live' AS table_name, CAST(NULL AS VARCHAR) AS arch_schema, 'shard_no' AS column_name, count(*) AS rows, count(*) - count("shard_no") AS nulls, count(DISTINCT "shard_no") AS distinct_values FROM cancel_log_live
UNION ALL
SELECT 'cancel_log_live' AS table_name, CAST(NULL AS VARCHAR) AS arch_schema, 'cancel_reason' AS column_name, count(*) AS rows, count(*) - count("cancel_reason") AS nulls, count(DISTINCT "cancel_reason") AS distinct_values FROM cancel_log_live
UNION ALL
SELECT 'cancel_log_live' AS table_name, CAST(NULL AS VARCHAR) AS arch_schema, 'operator' AS column_name, count(*) AS rows, count(*) - count("operator") AS nulls, count(DISTINCT "operator") AS distinct_values FROM cancel_log_live
UNION ALL
SELECT 'cancel_log_live' AS table_name, CAST(NULL AS VARCHAR) AS arch_schema, 'edittm' AS column_name, count(*) AS rows, count(*) - count("edittm") AS nulls, count(DISTINCT "edittm") AS distinct_values FROM cancel_log_live
UNION ALL
SELECT 'work_team_live' AS table_name, CAST(NULL AS VARCHAR) AS arch_schema, 'team_no' AS column_name, count(*) AS rows, count(*) - count("team_no") AS nulls, count(DISTINCT "team_no") AS distinct_values FROM work_team_live
UNION ALL
SELECT 'work_team_live' AS table_name, CAST(NULL AS VARCHAR) AS arch_schema, 'locno' AS column_name, count(*) AS rows, count(*) - count("locno") AS nulls, count(DISTINCT "locno") AS distinct_values FROM work_team_live
UNION ALL
SELECT 'work_team_live' AS table_name, CAST(NULL AS VARCHAR) AS arch_schema, 'team_name' AS column_name, count(*) AS rows, count(*) - count("team_name") AS nulls, count(DISTINCT "team_name") AS distinct_values FROM work_team_live
UNION ALL
SELECT 'work_team_live' AS table_name, CAST(NULL AS VARCHAR) AS arch_schema, 'leader' AS column_name, count(*) AS rows, count(*) - count("leader") AS nulls, count(DISTINCT "leader") AS distinct_values FROM work_team_live
UNION ALL
SELECT 'work_team_live' AS table_name, CAST(NULL AS VARCHAR) AS arch_schema, 'shard_no' AS column_name, count(*) AS rows, count(*) - count("shard_no") AS nulls, count(DISTINCT "shard_no") AS distinct_values FROM work_team_live
UNION ALL
SELECT 'work_team_live' AS table_name, CAST(NULL AS VARCHAR) AS arch_schema, 'status' AS column_name, count(*) AS rows, count(*) - count("status") AS nulls, count(DISTINCT "status") AS distinct_values FROM work_team_live
UNION ALL
SELECT 'adj_head_arch' AS table_name, arch_schema, 'adj_no' AS column_name, count(*) AS rows, count(*) - count("adj_no") AS nulls, count(DISTINCT "adj_no") AS distinct_values FROM adj_head_arch GROUP BY arch_schema
UNION ALL
SELECT 'adj_head_arch' AS table_name, arch_schema, 'locno' AS column_name, count(*) AS rows, count(*) - count("locno") AS nulls, count(DISTINCT "locno") AS distinct_values FROM adj_head_arch GROUP BY arch_schema
UNION ALL
SELECT 'adj_head_arch' AS table_name, arch_schema, 'owner_no' AS column_name, count(*) AS rows, count(*) - count("owner_no") AS nulls, count(DISTINCT "owner_no") AS distinct_values FROM adj_head_arch GROUP BY arch_schema
UNION ALL
SELECT 'adj_head_arch' AS table_name, arch_schema, 'edittm' AS column_name, count(*) AS rows, count(*) - count("edittm") AS nulls, count(DISTINCT "edittm") AS distinct_values FROM adj_head_arch GROUP BY arch_schema
UNION ALL
SELECT 'adj_head_arch' AS table_name, arch_schema, 'status' AS column_name, count(*) AS rows, count(*) - count("status") AS nulls, count(DISTINCT "status") AS distinct_values FROM adj_head_arch GROUP BY arch_schema
UNION ALL
SELECT 'adj_head_arch' AS table_name, arch_schema, 'total_qty' AS column_name, count(*) AS rows, count(*) - count("total_qty") AS nulls, count(DISTINCT "total_qty") AS distinct_values FROM adj_head_arch GROUP BY arch_schema
UNION ALL
SELECT 'adj_head_arch' AS table_name, arch_schema, 'legacy_flag' AS column_name, count(*) AS rows, count(*) - count("legacy_flag") AS nulls, count(DISTINCT "legacy_flag") AS distinct_values FROM adj_head_arch GROUP BY arch_schema
UNION ALL
SELECT 'adj_dtl_arch' AS table_name, arch_schema, 'stockadj_no' AS column_name, count(*) AS rows, count(*) - count("stockadj_no") AS nulls, count(DISTINCT "stockadj_no") AS distinct_values FROM adj_dtl_arch GROUP BY arch_schema
UNION ALL
SELECT 'adj_dtl_arch' AS table_name, arch_schema, 'locno' AS column_name, count(*) AS rows, count(*) - count("locno") AS nulls, count(DISTINCT "locno") AS distinct_values FROM adj_dtl_arch GROUP BY arch_schema
UNION ALL
SELECT 'adj_dtl_arch' AS table_name, arch_schema, 'owner_no' AS column_name, count(*) AS rows, count(*) - count("owner_no") AS nulls, count(DISTINCT "owner_no") AS distinct_values FROM adj_dtl_arch GROUP BY arch_schema
UNION ALL
SELECT 'adj_dtl_arch' AS table_name, arch_schema, 'box_no' AS column_name, count(*) AS rows, count(*) - count("box_no") AS nulls, count(DISTINCT "box_no") AS distinct_values FROM adj_dtl_arch GROUP BY arch_schema
UNION ALL
SELECT 'adj_dtl_arch' AS table_name, arch_schema, 'item_no' AS column_name, count(*) AS rows, count(*) - count("item_no") AS nulls, count(DISTINCT "item_no") AS distinct_values FROM adj_dtl_arch GROUP BY arch_schema
UNION ALL
SELECT 'adj_dtl_arch' AS table_name, arch_schema, 'size_no' AS column_name, count(*) AS rows, count(*) - count("size_no") AS nulls, count(DISTINCT "size_no") AS distinct_values FROM adj_dtl_arch GROUP BY arch_schema
UNION ALL
SELECT 'adj_dtl_arch' AS table_name, arch_schema, 'adj_qty' AS column_name, count(*) AS rows, count(*) - count("adj_qty") AS nulls, count(DISTINCT "adj_qty") AS distinct_values FROM adj_dtl_arch GROUP BY arch_schema
UNION ALL
SELECT 'adj_dtl_arch' AS table_name, arch_schema, 'edittm' AS column_name, count(*) AS rows, count(*) - count("edittm") AS nulls, count(DISTINCT "edittm") AS distinct_values FROM adj_dtl_arch GROUP BY arch_schema
UNION ALL
SELECT 'adj_dtl_arch' AS table_name, arch_schema, 'old_item_code' AS column_name, count(*) AS rows, count(*) - count("old_item_code") AS nulls, count(DISTINCT "old_item_code") AS distinct_values FROM adj_dtl_arch GROUP BY arch_schema
