-- Every commit stable had to take before each commit, with the fewest steps.
WITH RECURSIVE c AS (SELECT DISTINCT sha FROM commit_log),
up AS (
  SELECT ref, path,
         arg_min(coalesce(nullif(regexp_extract(line, '^commit ([0-9a-f]{40}) upstream\.', 1), ''),
                          regexp_extract(line, '^\[ Upstream commit ([0-9a-f]{40}) \]', 1)), line_no) AS upstream
  FROM tree_lines
  WHERE repo = 'stable' AND regexp_matches(line, '^(commit [0-9a-f]{40} upstream\.|\[ Upstream commit [0-9a-f]{40} \])')
  GROUP BY ref, path
),
runs AS (
  SELECT ref, path, regexp_extract(line, 'Stable-dep-of:\s*([a-f0-9]+)', 1) AS run
  FROM tree_lines WHERE repo = 'stable' AND contains(line, 'Stable-dep-of:')
),
res AS (
  SELECT r.ref, r.path, r.run, min(c.sha) AS needing FROM runs r JOIN c ON starts_with(c.sha, r.run)
  WHERE r.run <> '' GROUP BY r.ref, r.path, r.run HAVING count(*) = 1
),
edges AS (SELECT DISTINCT res.needing AS src, up.upstream AS dst FROM res JOIN up USING (ref, path) WHERE res.needing <> up.upstream),
bound AS (SELECT count(*) AS n FROM (SELECT src FROM edges UNION SELECT dst FROM edges)),
walk(src, dst, depth) AS (
  SELECT src, dst, 1 FROM edges
  UNION
  SELECT w.src, e.dst, w.depth + 1 FROM walk w JOIN edges e ON e.src = w.dst, bound WHERE w.depth < bound.n
)
SELECT src AS sha, dst AS needs, CAST(min(depth) AS INTEGER) AS depth FROM walk WHERE src <> dst GROUP BY src, dst
