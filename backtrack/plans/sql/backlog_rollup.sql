-- Open-fix counts per pair, per subsystem and overall.
SELECT 'pair' AS level, subsys, branch, count(*) AS todo FROM fix_ledger WHERE NOT done GROUP BY subsys, branch
UNION ALL
SELECT 'subsys', subsys, NULL, count(*) FROM fix_ledger WHERE NOT done GROUP BY subsys
UNION ALL
SELECT 'all', NULL, NULL, count(*) FROM fix_ledger WHERE NOT done
