SELECT line, CAST(split_part(line, ' ', 1) AS INTEGER) AS first, CAST(split_part(line, ' ', 2) AS INTEGER) AS second
FROM sort_lines
