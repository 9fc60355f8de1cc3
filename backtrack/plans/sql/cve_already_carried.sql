-- Open CVE fixes whose commit the branch already carries as a patch.
WITH p AS (
  SELECT ref AS branch, regexp_extract(line, '^Git-commit:\s+([a-f0-9]{12})', 1) AS k12, path
  FROM tree_lines WHERE repo = 'source' AND starts_with(path, 'patches.') AND NOT contains(path, ':')
    AND regexp_matches(line, '^Git-commit:\s+[a-f0-9]{12}')
)
SELECT c.id, c.branch, c.sha, max(p.path) AS path
FROM cve_ledger c JOIN p ON p.branch = c.branch AND p.k12 = substr(c.sha, 1, 12)
WHERE c.fixed_by IS NULL GROUP BY c.id, c.branch, c.sha
