-- Earliest release tag whose commit reaches each commit through parents.
WITH RECURSIVE c AS (SELECT DISTINCT sha, parents FROM commit_log),
edge AS (SELECT sha AS child, unnest(parents) AS parent FROM c),
reach(tag, tag_ts, sha) AS (
  SELECT t.tag, t.tag_ts, t.sha FROM release_tags t WHERE t.sha IN (SELECT sha FROM c)
  UNION
  SELECT r.tag, r.tag_ts, e.parent FROM reach r JOIN edge e ON e.child = r.sha WHERE e.parent IN (SELECT sha FROM c)
)
SELECT c.sha, coalesce(min_by(reach.tag, (reach.tag_ts, reach.tag)), 'no tag yet') AS tag
FROM c LEFT JOIN reach ON reach.sha = c.sha GROUP BY c.sha
