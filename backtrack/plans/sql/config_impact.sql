-- Build options covering the files of each open fix, with their values.
WITH c AS (SELECT DISTINCT ON (sha) sha, files FROM commit_log),
m AS (
  SELECT f.id, f.branch, count(c.sha) AS n, min(c.sha) AS one
  FROM fix_ledger f LEFT JOIN c ON starts_with(c.sha, lower(f.sha))
  WHERE NOT f.done GROUP BY f.id, f.branch
),
e AS (SELECT sha, unnest(files) AS entry, generate_subscripts(files, 1) AS file_no FROM c),
cf AS (
  SELECT sha, CAST(file_no AS INTEGER) AS file_no,
         CASE WHEN contains(entry, '/') THEN regexp_extract(entry, '^(.*)/[^/]*$', 1) ELSE '.' END AS dir,
         regexp_extract(entry, '([^/]*)$', 1) AS file
  FROM e
)
SELECT m.id, cf.file_no, k.config, v.arch, v.flavor, v.value,
       v.arch || '/' || v.flavor || ':' || k.config || '=' || v.value AS label
FROM m JOIN cf ON cf.sha = m.one AND m.n = 1
JOIN config_files k ON k.branch = m.branch AND k.dir = cf.dir AND k.file = cf.file
LEFT JOIN config_values v ON v.branch = m.branch AND v.config = k.config
