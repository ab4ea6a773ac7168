WITH k AS (
  SELECT line, CAST(split_part(line, ' ', 1) AS INTEGER) AS first, CAST(split_part(line, ' ', 2) AS INTEGER) AS second FROM sort_lines
)
SELECT line, first, second, row_number() OVER (ORDER BY first, second, line) AS pos FROM k
