-- Fix ledger after marking done every fix answered 'y'.
WITH y AS (
  SELECT DISTINCT fix_id FROM (SELECT DISTINCT * FROM review_decisions)
  WHERE upper(regexp_replace(answer, '^\s+|\s+$', '', 'g')) = 'Y'
)
SELECT f.id, f.sha, f.branch, f.subsys, f.via, f.done OR y.fix_id IS NOT NULL AS done, f.created,
       CASE WHEN y.fix_id IS NULL THEN f.updated ELSE TIMESTAMP '2027-01-05 00:00:00' END AS updated
FROM fix_ledger f LEFT JOIN y ON y.fix_id = f.id
