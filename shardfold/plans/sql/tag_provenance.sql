SELECT adj_no, '1' AS spark_isonline FROM adj_head_live
UNION ALL
SELECT adj_no, '0' FROM adj_head_arch
