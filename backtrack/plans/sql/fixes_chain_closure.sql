-- Each fixing commit tied to the roots its 'Fixes:' chains lead to, with the fewest edges.
WITH RECURSIVE c AS (SELECT DISTINCT ON (sha) sha, body FROM commit_log),
l AS (SELECT sha, unnest(string_split(body, chr(10))) AS line FROM c),
t AS (
  SELECT sha, regexp_extract(line, '(?:[Ff]ixes:|[Cc][Cc]:.*stable.*#)\s+([0-9a-fA-F]{6,})', 1) AS abbrev
  FROM l WHERE regexp_matches(line, '(?:[Ff]ixes:|[Cc][Cc]:.*stable.*#)\s+[0-9a-fA-F]{6,}')
),
edges AS (
  SELECT DISTINCT sha AS src, fixed_sha AS dst FROM (
    SELECT t.sha, min(c.sha) AS fixed_sha FROM t JOIN c ON starts_with(c.sha, lower(t.abbrev))
    GROUP BY t.sha, t.abbrev HAVING count(DISTINCT c.sha) = 1
  ) WHERE sha <> fixed_sha
),
bound AS (SELECT count(*) AS n FROM (SELECT src FROM edges UNION SELECT dst FROM edges)),
walk(src, dst, depth) AS (
  SELECT src, dst, 1 FROM edges
  UNION
  SELECT w.src, e.dst, w.depth + 1 FROM walk w JOIN edges e ON e.src = w.dst, bound WHERE w.depth < bound.n
)
SELECT src AS sha, dst AS root_sha, CAST(min(depth) AS INTEGER) AS depth FROM walk
WHERE dst NOT IN (SELECT src FROM edges) GROUP BY src, dst
