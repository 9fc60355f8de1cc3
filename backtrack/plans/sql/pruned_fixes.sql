-- Each pruned fix with the file that justified it.
WITH p AS (
  SELECT ref AS branch, regexp_extract(line, '^Git-commit:\s+([a-f0-9]{12})', 1) AS sha, path
  FROM tree_lines WHERE repo = 'source' AND starts_with(path, 'patches.') AND NOT contains(path, ':')
    AND regexp_matches(line, '^Git-commit:\s+[a-f0-9]{12}')
), b AS (
  SELECT DISTINCT ref AS branch, substr(line, 1, 12) AS sha FROM tree_lines
  WHERE repo = 'source' AND path = 'blacklist.conf' AND regexp_matches(line, '^[a-f0-9]{12}')
), r AS (
  SELECT branch, sha, 'blacklist.conf' AS reason FROM b
  UNION ALL
  SELECT branch, sha, max(path) FROM p WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.branch = p.branch AND b.sha = p.sha)
  GROUP BY branch, sha
)
SELECT f.id, f.branch, f.sha, r.reason FROM fix_ledger f JOIN r USING (branch, sha)
