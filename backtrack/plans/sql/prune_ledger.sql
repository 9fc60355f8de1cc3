-- Fixes left after deleting those their branch carries or blacklists.
WITH e AS (
  SELECT ref AS branch, regexp_extract(line, '^Git-commit:\s+([a-f0-9]{12})', 1) AS sha
  FROM tree_lines WHERE repo = 'source' AND starts_with(path, 'patches.') AND NOT contains(path, ':')
    AND regexp_matches(line, '^Git-commit:\s+[a-f0-9]{12}')
  UNION
  SELECT ref, substr(line, 1, 12) FROM tree_lines
  WHERE repo = 'source' AND path = 'blacklist.conf' AND regexp_matches(line, '^[a-f0-9]{12}')
)
SELECT * FROM fix_ledger f WHERE NOT EXISTS (SELECT 1 FROM e WHERE e.branch = f.branch AND e.sha = f.sha)
