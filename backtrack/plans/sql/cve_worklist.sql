-- Open CVE fixes after recording resolutions, with a reusable backport.
WITH r AS (SELECT DISTINCT * FROM cve_resolutions),
last AS (SELECT fix_id, arg_max(fixed_by, seq) AS fb FROM r GROUP BY fix_id),
c AS (
  SELECT c.id, c.sha, c.branch, c.kver, c.ref, c.potential,
         CASE WHEN last.fix_id IS NULL THEN c.fixed_by ELSE last.fb END AS fixed_by
  FROM cve_ledger c LEFT JOIN last ON last.fix_id = c.id
), cand AS (
  SELECT sha, arg_min(substr(fixed_by, 1, 12) || ' (' || branch || ')', (kver, branch, id)) AS cand_fix
  FROM c WHERE fixed_by IS NOT NULL GROUP BY sha
)
SELECT c.id, c.potential, c.branch, c.kver, (c.kver // 100) || '.' || (c.kver % 100) AS version, c.ref,
       substr(c.sha, 1, 12) AS sha, coalesce(cand.cand_fix, '-') AS cand_fix
FROM c LEFT JOIN cand USING (sha) WHERE c.fixed_by IS NULL ORDER BY c.kver, c.branch, c.id
