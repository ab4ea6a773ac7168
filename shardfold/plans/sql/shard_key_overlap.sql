SELECT locno, owner_no, adj_no, count(DISTINCT shard_no) AS shards, count(*) AS rows,
       count(DISTINCT edittm) + max(CASE WHEN edittm IS NULL THEN 1 ELSE 0 END) AS versions,
       count(DISTINCT (adj_type, status, creator, createtm, edittm, total_qty, comment)) > 1 AS disagree
FROM adj_head_live GROUP BY ALL HAVING count(DISTINCT shard_no) >= 2
