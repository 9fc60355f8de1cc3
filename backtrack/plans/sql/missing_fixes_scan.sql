-- Fixes of carried commits that the branch neither carries, blacklists nor tracks.
WITH c AS (SELECT DISTINCT ON (sha) sha, body FROM commit_log),
l AS (SELECT sha, unnest(string_split(body, chr(10))) AS line FROM c),
t AS (
  SELECT sha, regexp_extract(line, '(?:[Ff]ixes:|[Cc][Cc]:.*stable.*#)\s+([0-9a-fA-F]{6,})', 1) AS abbrev
  FROM l WHERE regexp_matches(line, '(?:[Ff]ixes:|[Cc][Cc]:.*stable.*#)\s+[0-9a-fA-F]{6,}')
),
edges AS (
  SELECT DISTINCT t.sha, min(c.sha) AS fixed_sha FROM t JOIN c ON starts_with(c.sha, lower(t.abbrev))
  GROUP BY t.sha, t.abbrev HAVING count(DISTINCT c.sha) = 1
),
p AS (
  SELECT DISTINCT ref AS branch, regexp_extract(line, '^Git-commit:\s+([a-f0-9]{12})', 1) AS k12
  FROM tree_lines WHERE repo = 'source' AND starts_with(path, 'patches.') AND NOT contains(path, ':')
    AND regexp_matches(line, '^Git-commit:\s+[a-f0-9]{12}')
),
b AS (
  SELECT DISTINCT ref AS branch, substr(line, 1, 12) AS k12 FROM tree_lines
  WHERE repo = 'source' AND path = 'blacklist.conf' AND regexp_matches(line, '^[a-f0-9]{12}')
)
SELECT DISTINCT p.branch, e.sha, e.fixed_sha AS fixes_sha
FROM edges e JOIN p ON p.k12 = substr(e.fixed_sha, 1, 12)
WHERE NOT EXISTS (SELECT 1 FROM p p2 WHERE p2.branch = p.branch AND p2.k12 = substr(e.sha, 1, 12))
  AND NOT EXISTS (SELECT 1 FROM b WHERE b.branch = p.branch AND b.k12 = substr(e.sha, 1, 12))
  AND NOT EXISTS (SELECT 1 FROM fix_ledger f WHERE f.branch = p.branch AND f.sha = substr(e.sha, 1, 12))
