-- Commits carried by two or more patch files of one branch.
WITH p AS (
  SELECT DISTINCT ref AS branch, regexp_extract(line, '^Git-commit:\s+([a-f0-9]{12})', 1) AS sha, path
  FROM tree_lines WHERE repo = 'source' AND starts_with(path, 'patches.') AND NOT contains(path, ':')
    AND regexp_matches(line, '^Git-commit:\s+[a-f0-9]{12}')
)
SELECT branch, sha, count(*) AS n_paths, list_sort(list(path)) AS paths FROM p GROUP BY branch, sha HAVING count(*) >= 2
