SELECT * FROM load_manifest WHERE name NOT IN (SELECT table_name FROM pull_ledger)
