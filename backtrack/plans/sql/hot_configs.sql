-- Per branch, the ten build options touched by the most open fixes.
WITH c AS (SELECT DISTINCT ON (sha) sha, files FROM commit_log),
m AS (
  SELECT f.id, f.branch, count(c.sha) AS n, min(c.sha) AS one
  FROM fix_ledger f LEFT JOIN c ON starts_with(c.sha, lower(f.sha))
  WHERE NOT f.done GROUP BY f.id, f.branch
),
e AS (SELECT sha, unnest(files) AS entry FROM c),
cf AS (
  SELECT sha, CASE WHEN contains(entry, '/') THEN regexp_extract(entry, '^(.*)/[^/]*$', 1) ELSE '.' END AS dir,
         regexp_extract(entry, '([^/]*)$', 1) AS file FROM e
),
g AS (
  SELECT m.branch, k.config, count(DISTINCT m.id) AS fixes
  FROM m JOIN cf ON cf.sha = m.one AND m.n = 1
  JOIN config_files k ON k.branch = m.branch AND k.dir = cf.dir AND k.file = cf.file
  GROUP BY m.branch, k.config
)
SELECT branch, CAST(rank AS INTEGER) AS rank, config, fixes FROM (
  SELECT *, row_number() OVER (PARTITION BY branch ORDER BY fixes DESC, config) AS rank FROM g
) WHERE rank <= 10
