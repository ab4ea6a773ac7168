WITH found AS (
  SELECT row_number() OVER () AS place, doc_id,
         regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                            '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+') AS terms
  FROM documents WHERE text IS NOT NULL),
docs AS (SELECT place, doc_id, terms, len(terms)::HUGEINT AS n FROM found WHERE len(terms) > 0),
totals AS (SELECT count(*) AS docs, sum(n) AS length FROM docs),
tf AS (SELECT place, term, count(*)::HUGEINT AS tf FROM (SELECT place, unnest(terms) AS term FROM docs) GROUP BY ALL),
weight AS (
  SELECT term, floor(1000 * ln((2 * (SELECT docs FROM totals) + 2)::DOUBLE / (2 * count(*) + 1)))::HUGEINT AS w
  FROM tf GROUP BY term),
item_terms AS (
  SELECT DISTINCT item_id, unnest(regexp_extract_all(
           translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
           '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
  FROM benchmark),
scored AS (
  SELECT item_id, place, doc_id,
         sum(w * ((1000000000 * tf) // (1000 * tf + 8 * (10 + (90 * n * totals.docs) // totals.length))))::BIGINT AS score
  FROM item_terms JOIN weight USING (term) JOIN tf USING (term) JOIN docs USING (place), totals
  GROUP BY item_id, place, doc_id)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id NULLS LAST))::INTEGER AS rank, doc_id, score
FROM scored WHERE score > 0
QUALIFY rank <= 10
