WITH l AS (SELECT DISTINCT ON (doc_id, line_no) * FROM digest_lines),
h AS (
  SELECT *, min(CASE WHEN starts_with(line, '==========') THEN line_no END) OVER (PARTITION BY doc_id) AS sep_no FROM l
),
s AS (
  SELECT doc_id,
         arg_max(regexp_extract(line, '^Subject: .* Pending Fixes(?: Update)? \([^)]+\) for (.*)$', 1), line_no)
           FILTER (WHERE regexp_full_match(line, 'Subject: .* Pending Fixes(?: Update)? \([^)]+\) for .*')
                   AND (sep_no IS NULL OR line_no < sep_no)) AS subsys
  FROM h GROUP BY doc_id
),
b AS (
  SELECT *, sum(CASE WHEN line = '' THEN 1 ELSE 0 END) OVER (PARTITION BY doc_id ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS seg
  FROM h WHERE sep_no IS NOT NULL AND line_no > sep_no
),
o AS (
  SELECT doc_id, seg, arg_min(substr(line, 1, 12), line_no) FILTER (WHERE regexp_matches(line, '^[a-f0-9]{12}')) AS sha,
         min(line_no) FILTER (WHERE regexp_matches(line, '^[a-f0-9]{12}')) AS open_no
  FROM b GROUP BY doc_id, seg
),
cand AS (
  SELECT b.doc_id, b.doc_seq, b.line_no, s.subsys, o.sha,
         regexp_extract(b.line, '^\s+Considered for (\S+)(?: (?:via|as fix for) (.+))?$', 1) AS branch,
         nullif(regexp_extract(b.line, '^\s+Considered for (\S+)(?: (?:via|as fix for) (.+))?$', 2), '') AS via
  FROM b JOIN o USING (doc_id, seg) JOIN s USING (doc_id)
  WHERE o.open_no IS NOT NULL AND b.line_no > o.open_no AND b.line <> '' AND s.subsys IS NOT NULL
    AND regexp_full_match(b.line, '\s+Considered for (\S+)(?: (?:via|as fix for) (.+))?')
),
firsts AS (
  SELECT sha, branch, arg_min(doc_id, (doc_seq, line_no)) AS doc_id, min((doc_seq, line_no)) AS pos, arg_min(line_no, (doc_seq, line_no)) AS line_no1,
         arg_min(subsys, (doc_seq, line_no)) AS subsys, arg_min_null(via, (doc_seq, line_no)) AS via
  FROM cand GROUP BY sha, branch
),
accepted AS (
  SELECT f.*, (SELECT coalesce(max(id), 0) FROM fix_ledger) + row_number() OVER (ORDER BY f.pos) AS id
  FROM firsts f WHERE NOT EXISTS (SELECT 1 FROM fix_ledger x WHERE x.sha = f.sha AND x.branch = f.branch)
)
-- Fix ledger after importing every digest.
SELECT id, sha, branch, subsys, via, done, created, updated FROM fix_ledger
UNION ALL
SELECT id, sha, branch, subsys, via, false, TIMESTAMP '2027-01-05 00:00:00', TIMESTAMP '2027-01-05 00:00:00' FROM accepted
