-- Kernel version of each branch from the first SRCVERSION= line of rpm/config.sh.
WITH f AS (
  SELECT ref AS branch, arg_min(line, line_no) FILTER (WHERE starts_with(line, 'SRCVERSION=')) AS line
  FROM tree_lines WHERE repo = 'source' AND path = 'rpm/config.sh' GROUP BY ref
), v AS (
  SELECT branch,
         TRY_CAST(nullif(regexp_extract(line, '^.*=([0-9]+)\.([0-9]+)', 1), '') AS INTEGER) AS major,
         TRY_CAST(nullif(regexp_extract(line, '^.*=([0-9]+)\.([0-9]+)', 2), '') AS INTEGER) AS minor
  FROM f
)
SELECT branch, major, minor, major * 100 + minor AS kver FROM v
