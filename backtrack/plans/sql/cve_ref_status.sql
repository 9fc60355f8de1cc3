-- Per advisory reference: rows, branches, open rows, open branches.
SELECT ref, count(*) AS fixes, count(DISTINCT branch) AS branches,
       count(*) FILTER (WHERE fixed_by IS NULL) AS open,
       count(DISTINCT branch) FILTER (WHERE fixed_by IS NULL) AS open_branches
FROM cve_ledger GROUP BY ref
