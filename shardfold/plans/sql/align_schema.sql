SELECT locno, owner_no, adj_no, CAST(NULL AS INTEGER) AS shard_no, CAST(NULL AS VARCHAR) AS adj_type, status,
         CAST(NULL AS VARCHAR) AS creator, CAST(NULL AS TIMESTAMP) AS createtm, edittm,
         CAST(total_qty AS DECIMAL(14,2)) AS total_qty, CAST(NULL AS VARCHAR) AS comment
FROM adj_head_arch
