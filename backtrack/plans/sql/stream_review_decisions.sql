-- Done flags after every review answer has been applied.
WITH y AS (
  SELECT DISTINCT fix_id FROM review_decisions
  WHERE upper(regexp_replace(answer, '^\s+|\s+$', '', 'g')) = 'Y'
)
SELECT f.id, f.sha, f.branch, f.done OR y.fix_id IS NOT NULL AS done
FROM fix_ledger f LEFT JOIN y ON y.fix_id = f.id
