-- Per branch, commits carried as a patch or blacklisted.
WITH p AS (
  SELECT ref AS branch, regexp_extract(line, '^Git-commit:\s+([a-f0-9]{12})', 1) AS sha, path
  FROM tree_lines WHERE repo = 'source' AND starts_with(path, 'patches.') AND NOT contains(path, ':')
    AND regexp_matches(line, '^Git-commit:\s+[a-f0-9]{12}')
), b AS (
  SELECT ref AS branch, substr(line, 1, 12) AS sha FROM tree_lines
  WHERE repo = 'source' AND path = 'blacklist.conf' AND regexp_matches(line, '^[a-f0-9]{12}')
), k AS (SELECT branch, sha FROM p UNION SELECT branch, sha FROM b)
SELECT k.branch, k.sha,
       (SELECT count(DISTINCT path) FROM p WHERE p.branch = k.branch AND p.sha = k.sha) AS patches,
       EXISTS (SELECT 1 FROM b WHERE b.branch = k.branch AND b.sha = k.sha) AS blacklisted
FROM k
