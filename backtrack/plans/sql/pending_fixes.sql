-- Every open fix in id order.
SELECT id, subsys, branch, sha, via FROM fix_ledger WHERE NOT done ORDER BY id
