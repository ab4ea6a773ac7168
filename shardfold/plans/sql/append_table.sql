SELECT * FROM pull_ledger
UNION ALL
SELECT * FROM pull_ledger
