-- 'Fixes:' style trailers of every commit, resolved against the history.
WITH c AS (SELECT DISTINCT ON (sha) sha, body FROM commit_log),
l AS (SELECT sha, unnest(string_split(body, chr(10))) AS line, generate_subscripts(string_split(body, chr(10)), 1) AS line_no FROM c),
t AS (
  SELECT sha, CAST(line_no AS INTEGER) AS line_no,
         regexp_extract(line, '(?:[Ff]ixes:|[Cc][Cc]:.*stable.*#)\s+([0-9a-fA-F]{6,})', 1) AS abbrev
  FROM l WHERE regexp_matches(line, '(?:[Ff]ixes:|[Cc][Cc]:.*stable.*#)\s+[0-9a-fA-F]{6,}')
),
m AS (
  SELECT t.sha, t.line_no, t.abbrev, count(DISTINCT c.sha) AS n, min(c.sha) AS one
  FROM t LEFT JOIN c ON starts_with(c.sha, lower(t.abbrev)) GROUP BY ALL
)
SELECT sha, line_no, abbrev, CASE WHEN n = 1 THEN one END AS fixed_sha,
       CASE WHEN n = 1 THEN 'ok' WHEN n = 0 THEN 'unknown' ELSE 'ambiguous' END AS status
FROM m
