WITH t AS (SELECT CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ' '), ' ') END AS toks FROM memo_lines)
SELECT count(*) AS lines, sum(len(toks)) AS tokens, sum(len(toks)) AS pairs,
       (SELECT count(DISTINCT w) FROM (SELECT unnest(toks) AS w FROM t)) AS distinct_words
FROM t
