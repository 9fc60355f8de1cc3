-- Branches whose stored CVE-ledger version differs from their build settings.
WITH f AS (
  SELECT ref AS branch, arg_min(line, line_no) FILTER (WHERE starts_with(line, 'SRCVERSION=')) AS line
  FROM tree_lines WHERE repo = 'source' AND path = 'rpm/config.sh' GROUP BY ref
), v AS (
  SELECT branch, TRY_CAST(nullif(regexp_extract(line, '^.*=([0-9]+)\.([0-9]+)', 1), '') AS INTEGER) * 100
       + TRY_CAST(nullif(regexp_extract(line, '^.*=([0-9]+)\.([0-9]+)', 2), '') AS INTEGER) AS tree_kver FROM f
), s AS (SELECT branch, min(kver) AS ledger_kver FROM cve_ledger GROUP BY branch)
SELECT s.branch, s.ledger_kver, v.tree_kver FROM s LEFT JOIN v USING (branch)
WHERE v.tree_kver IS NULL OR v.tree_kver <> s.ledger_kver
