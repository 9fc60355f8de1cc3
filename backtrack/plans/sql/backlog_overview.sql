-- Open fixes per subsystem and branch.
SELECT subsys, branch, count(*) AS todo
FROM fix_ledger WHERE NOT done
GROUP BY subsys, branch
ORDER BY subsys, branch
