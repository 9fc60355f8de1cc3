-- CVE ledger after recording the latest resolution per fix.
WITH r AS (SELECT DISTINCT * FROM cve_resolutions),
last AS (SELECT fix_id, arg_max(fixed_by, seq) AS fb FROM r GROUP BY fix_id)
SELECT c.id, c.sha, c.branch, c.kver, c.ref, c.potential,
       CASE WHEN last.fix_id IS NULL THEN c.fixed_by ELSE last.fb END AS fixed_by,
       c.created,
       CASE WHEN last.fix_id IS NULL THEN c.updated ELSE TIMESTAMP '2027-01-05 00:00:00' END AS updated
FROM cve_ledger c LEFT JOIN last ON last.fix_id = c.id
