WITH c AS (SELECT DISTINCT sha FROM commit_log),
m AS (
  SELECT f.id, f.branch, f.via, regexp_extract(f.via, 'Stable-([0-9.]+)$', 1) AS series, min(c.sha) AS full_sha
  FROM fix_ledger f JOIN c ON starts_with(c.sha, lower(f.sha))
  WHERE NOT f.done AND regexp_matches(f.via, 'Stable-([0-9.]+)$')
  GROUP BY f.id, f.branch, f.via HAVING count(*) = 1
),
carrying AS (
  SELECT DISTINCT m.id, m.series, l.ref, l.path
  FROM m JOIN tree_lines l ON l.repo = 'stable' AND contains(l.line, m.full_sha)
   AND (starts_with(l.path, 'queue-' || m.series || '/') OR starts_with(l.path, 'releases/' || m.series || '.'))
),
deps AS (
  SELECT k.id, k.series, list(l.line ORDER BY l.path, l.line_no) AS dep_lines
  FROM carrying k JOIN tree_lines l ON l.repo = 'stable' AND l.ref = k.ref AND l.path = k.path
   AND contains(l.line, 'Stable-dep-of')
  GROUP BY k.id, k.series
),
sd AS (
  SELECT id, series, dep_lines, nullif(regexp_extract(dep_lines[1], 'Stable-dep-of:\s*([a-f0-9]+)', 1), '') AS dep
  FROM deps
),
v AS (
  SELECT sd.id, m.branch, sd.dep,
         NOT (EXISTS (SELECT 1 FROM fix_ledger f WHERE f.branch = m.branch AND starts_with(f.sha, sd.dep))
              OR EXISTS (SELECT 1 FROM tree_lines t WHERE t.repo = 'source' AND t.ref = m.branch
                         AND (starts_with(t.path, 'patches.own/') OR t.path = 'blacklist.conf')
                         AND contains(t.line, sd.dep))) AS blacklist
  FROM sd JOIN m USING (id) WHERE sd.dep IS NOT NULL
)
-- Blacklist recommendation for open fixes whose stable dependency is missing.
SELECT id, dep, blacklist, CASE WHEN blacklist THEN 'Stable-dep-of: ' || dep || ' not included' END AS reason FROM v
