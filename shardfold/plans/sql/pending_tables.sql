SELECT m.name AS table_name,
       m.name IN (SELECT table_name FROM pull_ledger) AS pulled,
       m.name IN (SELECT table_name FROM cleanse_ledger WHERE run_date = DATE '2019-07-02') AS cleansed_today,
       m.name NOT IN (SELECT table_name FROM pull_ledger) AS pull_pending,
       m.name NOT IN (SELECT table_name FROM cleanse_ledger WHERE run_date = DATE '2019-07-02') AS cleanse_pending
FROM load_manifest m
