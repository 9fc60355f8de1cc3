-- Fixes added per ISO week and branch, and how many are done.
SELECT CAST(date_trunc('week', created) AS DATE) AS week, branch, count(*) AS added,
       count(*) FILTER (WHERE done) AS done
FROM fix_ledger GROUP BY ALL
