-- Digest body lines that look like entries but are ignored by the parse.
WITH l AS (SELECT DISTINCT ON (doc_id, line_no) * FROM digest_lines),
h AS (
  SELECT *, min(CASE WHEN starts_with(line, '==========') THEN line_no END) OVER (PARTITION BY doc_id) AS sep_no FROM l
),
b AS (
  SELECT *, sum(CASE WHEN line = '' THEN 1 ELSE 0 END) OVER (PARTITION BY doc_id ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS seg
  FROM h WHERE sep_no IS NOT NULL AND line_no > sep_no
),
o AS (
  SELECT doc_id, seg, min(line_no) FILTER (WHERE regexp_matches(line, '^[a-f0-9]{12}')) AS open_no
  FROM b GROUP BY doc_id, seg
),
s AS (
  SELECT b.doc_id, b.line_no, b.line,
         (o.open_no IS NOT NULL AND b.line_no > o.open_no AND b.line <> '') AS inside,
         regexp_full_match(b.line, '\s+Considered for (\S+)(?: (?:via|as fix for) (.+))?') AS matches
  FROM b JOIN o USING (doc_id, seg)
)
SELECT doc_id, line_no,
       CASE WHEN contains(line, 'Considered for') AND NOT matches THEN 'considered_unmatched'
            WHEN matches AND NOT inside THEN 'considered_outside'
            WHEN inside AND regexp_full_match(line, '\s+') THEN 'blank_not_empty'
            WHEN inside AND regexp_matches(line, '^[a-f0-9]{12}') THEN 'extra_hash' END AS kind,
       line
FROM s WHERE kind IS NOT NULL
