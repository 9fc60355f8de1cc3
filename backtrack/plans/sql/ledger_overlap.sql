SELECT f.id, f.branch, f.sha, f.done, list_sort(list(DISTINCT c.ref)) AS refs,
       coalesce(list_sort(list(DISTINCT c.fixed_by) FILTER (c.fixed_by IS NOT NULL)), []) AS fixed_by,
       count(*) FILTER (c.fixed_by IS NULL) AS cve_open,
       f.done = (count(*) FILTER (c.fixed_by IS NULL) > 0) AS mismatch
FROM fix_ledger f JOIN cve_ledger c ON c.branch = f.branch AND c.sha[:12] = f.sha[:12]
GROUP BY f.id, f.branch, f.sha, f.done
