-- Open fixes whose commit repairs a commit blacklisted on the fix's branch.
WITH c AS (SELECT DISTINCT ON (sha) sha, body FROM commit_log),
l AS (SELECT sha, unnest(string_split(body, chr(10))) AS line, generate_subscripts(string_split(body, chr(10)), 1) AS line_no FROM c),
t AS (
  SELECT sha, regexp_extract(line, '(?:[Ff]ixes:|[Cc][Cc]:.*stable.*#)\s+([0-9a-fA-F]{6,})', 1) AS abbrev
  FROM l WHERE regexp_matches(line, '(?:[Ff]ixes:|[Cc][Cc]:.*stable.*#)\s+[0-9a-fA-F]{6,}')
),
edges AS (
  SELECT DISTINCT t.sha, min(c.sha) AS fixed_sha FROM t JOIN c ON starts_with(c.sha, lower(t.abbrev))
  GROUP BY t.sha, t.abbrev HAVING count(DISTINCT c.sha) = 1
),
m AS (
  SELECT f.id, f.branch, f.sha, min(c.sha) AS full_sha
  FROM fix_ledger f JOIN c ON starts_with(c.sha, lower(f.sha))
  WHERE NOT f.done GROUP BY f.id, f.branch, f.sha HAVING count(*) = 1
),
bl AS (
  SELECT DISTINCT ref AS branch, substr(line, 1, 12) AS k12 FROM tree_lines
  WHERE repo = 'source' AND path = 'blacklist.conf' AND regexp_matches(line, '^[a-f0-9]{12}')
)
SELECT DISTINCT m.id, m.branch, m.sha, e.fixed_sha AS fixes_sha
FROM m JOIN edges e ON e.sha = m.full_sha
JOIN bl ON bl.branch = m.branch AND bl.k12 = substr(e.fixed_sha, 1, 12)
