-- Open fixes per branch by the release that first contained their commit.
WITH RECURSIVE c AS (SELECT DISTINCT sha, parents FROM commit_log),
edge AS (SELECT sha AS child, unnest(parents) AS parent FROM c),
reach(tag, tag_ts, sha) AS (
  SELECT t.tag, t.tag_ts, t.sha FROM release_tags t WHERE t.sha IN (SELECT sha FROM c)
  UNION
  SELECT r.tag, r.tag_ts, e.parent FROM reach r JOIN edge e ON e.child = r.sha WHERE e.parent IN (SELECT sha FROM c)
),
tags AS (
  SELECT c.sha, coalesce(min_by(reach.tag, (reach.tag_ts, reach.tag)), 'no tag yet') AS tag
  FROM c LEFT JOIN reach ON reach.sha = c.sha GROUP BY c.sha
),
m AS (
  SELECT f.id, f.branch, count(c.sha) AS n, min(c.sha) AS one
  FROM fix_ledger f LEFT JOIN c ON starts_with(c.sha, lower(f.sha))
  WHERE NOT f.done GROUP BY f.id, f.branch
)
SELECT m.branch, CASE WHEN m.n = 1 THEN tags.tag ELSE 'unresolved' END AS release, count(*) AS pending
FROM m LEFT JOIN tags ON tags.sha = m.one AND m.n = 1 GROUP BY ALL
