-- Per ordered branch pair, commits carried by the first and unknown to the second.
WITH br AS (SELECT DISTINCT ref AS branch FROM tree_lines WHERE repo = 'source'),
p AS (
  SELECT DISTINCT ref AS branch, regexp_extract(line, '^Git-commit:\s+([a-f0-9]{12})', 1) AS sha
  FROM tree_lines WHERE repo = 'source' AND starts_with(path, 'patches.') AND NOT contains(path, ':')
    AND regexp_matches(line, '^Git-commit:\s+[a-f0-9]{12}')
), b AS (
  SELECT DISTINCT ref AS branch, substr(line, 1, 12) AS sha FROM tree_lines
  WHERE repo = 'source' AND path = 'blacklist.conf' AND regexp_matches(line, '^[a-f0-9]{12}')
), k AS (SELECT * FROM p UNION SELECT * FROM b)
SELECT a.branch AS branch_a, c.branch AS branch_b,
       (SELECT count(*) FROM p WHERE p.branch = a.branch
          AND NOT EXISTS (SELECT 1 FROM k WHERE k.branch = c.branch AND k.sha = p.sha)) AS only_in_a
FROM br a, br c WHERE a.branch <> c.branch
