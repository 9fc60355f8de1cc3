-- Stable-queue lines naming a dependency, under the 6.1 queue and releases.
SELECT repo, ref, path, line_no, line FROM tree_lines
WHERE repo = 'stable' AND contains(line, 'Stable-dep-of')
  AND (starts_with(path, 'queue-6.1/') OR path = 'queue-6.1' OR regexp_matches(path, '^releases/6\.1\..*$'))
