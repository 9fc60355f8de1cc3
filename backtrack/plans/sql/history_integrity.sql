-- Conflicting duplicate commits, missing parents and tags on unknown commits.
SELECT 'conflicting_duplicate' AS kind, sha, CAST(count(*) AS VARCHAR) AS detail
FROM (SELECT DISTINCT * FROM commit_log) GROUP BY sha HAVING count(*) > 1
UNION ALL
SELECT DISTINCT 'missing_parent', sha, p FROM (SELECT sha, unnest(parents) AS p FROM commit_log)
WHERE p NOT IN (SELECT sha FROM commit_log)
UNION ALL
SELECT 'tag_unknown_commit', sha, tag FROM release_tags WHERE sha NOT IN (SELECT sha FROM commit_log)
