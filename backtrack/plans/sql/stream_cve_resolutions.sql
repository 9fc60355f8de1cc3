-- fixed_by of every CVE fix after all resolutions, the highest seq winning.
WITH last AS (SELECT fix_id, arg_max(fixed_by, seq) AS fb FROM cve_resolutions GROUP BY fix_id)
SELECT c.id, CASE WHEN last.fix_id IS NULL THEN c.fixed_by ELSE last.fb END AS fixed_by
FROM cve_ledger c LEFT JOIN last ON last.fix_id = c.id
