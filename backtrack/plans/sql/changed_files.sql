-- One row per changed file of each commit.
WITH c AS (SELECT DISTINCT ON (sha) sha, files FROM commit_log),
e AS (SELECT sha, unnest(files) AS entry, generate_subscripts(files, 1) AS file_no FROM c)
SELECT sha, CAST(file_no AS INTEGER) AS file_no,
       CASE WHEN contains(entry, '/') THEN regexp_extract(entry, '^(.*)/[^/]*$', 1) ELSE '.' END AS dir,
       regexp_extract(entry, '([^/]*)$', 1) AS file
FROM e
