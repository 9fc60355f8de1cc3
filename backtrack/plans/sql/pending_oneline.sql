-- Open fixes with their full hash and subject, or why the hash does not resolve.
WITH c AS (SELECT DISTINCT ON (sha) sha, subject FROM commit_log),
m AS (
  SELECT f.id, f.sha, count(c.sha) AS n, min(c.sha) AS one
  FROM fix_ledger f LEFT JOIN c ON starts_with(c.sha, lower(f.sha))
  WHERE NOT f.done GROUP BY f.id, f.sha
)
SELECT m.id, m.sha, CASE WHEN n = 1 THEN one END AS full_sha,
       CASE WHEN n = 1 THEN 'ok' WHEN n = 0 THEN 'unknown' ELSE 'ambiguous' END AS status,
       CASE WHEN n = 1 THEN c.subject END AS subject
FROM m LEFT JOIN c ON c.sha = m.one AND m.n = 1 ORDER BY m.id
