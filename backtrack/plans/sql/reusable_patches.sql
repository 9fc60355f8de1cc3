WITH source AS (SELECT * FROM tree_lines WHERE repo = 'source'),
patches AS (
  SELECT ref AS branch, path, regexp_extract(line, '^Git-commit:\s+([a-f0-9]{12})', 1) AS sha FROM source
  WHERE path LIKE 'patches.%' AND NOT contains(path, ':') AND regexp_matches(line, '^Git-commit:\s+[a-f0-9]{12}')),
listed AS (SELECT ref AS branch, line[:12] AS sha FROM source WHERE path = 'blacklist.conf' AND regexp_matches(line, '^[a-f0-9]{12}')),
settings AS (
  SELECT ref AS branch, regexp_extract(arg_min(line, line_no), '^.*=([0-9]+)\.([0-9]+)', ['major', 'minor']) AS v FROM source
  WHERE path = 'rpm/config.sh' AND line LIKE 'SRCVERSION=%' GROUP BY ref),
carried AS (
  SELECT sha, p.branch, max(path) AS path, any_value(try_cast(v.major AS INT) * 100 + try_cast(v.minor AS INT)) AS kver
  FROM patches p LEFT JOIN settings s ON s.branch = p.branch GROUP BY sha, p.branch)
SELECT id, f.branch, f.sha, count(*) AS branches,
       first(c.branch ORDER BY c.kver NULLS LAST, c.branch) AS from_branch,
       first(c.kver ORDER BY c.kver NULLS LAST, c.branch) AS from_kver,
       first(c.path ORDER BY c.kver NULLS LAST, c.branch) AS path
FROM fix_ledger f JOIN carried c ON c.sha = f.sha AND c.branch <> f.branch
WHERE NOT done AND (f.branch, f.sha) NOT IN (SELECT branch, sha FROM patches UNION SELECT branch, sha FROM listed)
GROUP BY id, f.branch, f.sha
