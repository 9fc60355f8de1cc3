-- Commits open on two or more branches.
SELECT sha, count(DISTINCT branch) AS branches, list_sort(list(DISTINCT branch)) AS branch_list, min(created) AS oldest
FROM fix_ledger WHERE NOT done GROUP BY sha HAVING count(DISTINCT branch) >= 2
