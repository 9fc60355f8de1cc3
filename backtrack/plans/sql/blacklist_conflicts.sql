-- Commits both carried as a patch and blacklisted on one branch.
WITH p AS (
  SELECT DISTINCT ref AS branch, regexp_extract(line, '^Git-commit:\s+([a-f0-9]{12})', 1) AS sha, path
  FROM tree_lines WHERE repo = 'source' AND starts_with(path, 'patches.') AND NOT contains(path, ':')
    AND regexp_matches(line, '^Git-commit:\s+[a-f0-9]{12}')
), b AS (
  SELECT DISTINCT ref AS branch, substr(line, 1, 12) AS sha FROM tree_lines
  WHERE repo = 'source' AND path = 'blacklist.conf' AND regexp_matches(line, '^[a-f0-9]{12}')
)
SELECT p.branch, p.sha, p.path FROM p JOIN b USING (branch, sha)
