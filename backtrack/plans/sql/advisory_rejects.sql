WITH l AS (SELECT DISTINCT ON (doc_id, line_no) * FROM advisory_lines),
h AS (
  SELECT *, CASE WHEN regexp_matches(line, '^Security fix for (.*) with CVSS')
                 THEN regexp_extract(line, '^Security fix for (.*) with CVSS', 1) END AS header
  FROM l
),
s AS (
  SELECT *, last_value(header IGNORE NULLS) OVER (ORDER BY doc_seq, doc_id, line_no
                                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ref
  FROM h
),
req AS (
  SELECT doc_id, doc_seq, line_no,
         regexp_extract(line, '^([^:]+): MANUAL: (might need )?backport(?: of)? ([a-f0-9]+) ', 1) AS branch,
         regexp_extract(line, '^([^:]+): MANUAL: (might need )?backport(?: of)? ([a-f0-9]+) ', 3) AS sha,
         regexp_extract(line, '^([^:]+): MANUAL: (might need )?backport(?: of)? ([a-f0-9]+) ', 2) <> '' AS potential,
         ref
  FROM s WHERE header IS NULL AND regexp_matches(line, '^([^:]+): MANUAL: (might need )?backport(?: of)? ([a-f0-9]+) ')
),
cfg AS (
  SELECT ref AS branch, arg_min(line, line_no) FILTER (WHERE starts_with(line, 'SRCVERSION=')) AS line
  FROM tree_lines WHERE repo = 'source' AND path = 'rpm/config.sh' GROUP BY ref
),
versions AS (
  SELECT branch, TRY_CAST(nullif(regexp_extract(line, '^.*=([0-9]+)\.([0-9]+)', 1), '') AS INTEGER) * 100
       + TRY_CAST(nullif(regexp_extract(line, '^.*=([0-9]+)\.([0-9]+)', 2), '') AS INTEGER) AS kver FROM cfg
),
firsts AS (
  SELECT sha, branch, arg_min(doc_id, (doc_seq, line_no)) AS doc_id, arg_min(line_no, (doc_seq, line_no)) AS line_no1,
         min((doc_seq, line_no)) AS pos, arg_min(ref, (doc_seq, line_no)) AS ref,
         arg_min(potential, (doc_seq, line_no)) AS potential
  FROM req WHERE ref IS NOT NULL GROUP BY sha, branch
),
accepted AS (
  SELECT f.*, (SELECT coalesce(max(id), 0) FROM cve_ledger) + row_number() OVER (ORDER BY f.pos) AS id
  FROM firsts f WHERE NOT EXISTS (SELECT 1 FROM cve_ledger x WHERE x.sha = f.sha AND x.branch = f.branch)
)
-- Backport request lines that add no fix, with the reason.
SELECT r.doc_id, r.line_no, r.branch, r.sha, r.potential, r.ref,
       CASE WHEN r.ref IS NULL THEN 'no_ref' ELSE 'duplicate' END AS reason
FROM req r LEFT JOIN accepted a ON a.sha = r.sha AND a.branch = r.branch
WHERE r.ref IS NULL
   OR EXISTS (SELECT 1 FROM cve_ledger x WHERE x.sha = r.sha AND x.branch = r.branch)
   OR (a.doc_id <> r.doc_id OR a.line_no1 <> r.line_no)
