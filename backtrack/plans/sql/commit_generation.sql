-- Longest parent path from a root of history to each commit.
WITH RECURSIVE c AS (SELECT DISTINCT sha, parents FROM commit_log),
edge AS (SELECT sha AS child, p AS parent FROM (SELECT sha, unnest(parents) AS p FROM c) WHERE p IN (SELECT sha FROM c)),
roots AS (SELECT sha FROM c WHERE sha NOT IN (SELECT child FROM edge)),
walk(sha, d) AS (
  SELECT sha, 0 FROM roots
  UNION
  SELECT e.child, w.d + 1 FROM walk w JOIN edge e ON e.parent = w.sha
)
SELECT sha, CAST(max(d) AS BIGINT) AS generation FROM walk GROUP BY sha
