-- Fixes answered both yes and no.
WITH d AS (SELECT DISTINCT * FROM review_decisions),
a AS (SELECT fix_id, answered_at, upper(regexp_replace(answer, '^\s+|\s+$', '', 'g')) AS c FROM d)
SELECT fix_id, count(*) FILTER (WHERE c = 'Y') AS yes, count(*) FILTER (WHERE c = 'N') AS no,
       min(answered_at) FILTER (WHERE c = 'Y') AS first_yes, max(answered_at) FILTER (WHERE c = 'N') AS last_no,
       fix_id IN (SELECT id FROM fix_ledger) AS known
FROM a GROUP BY fix_id
HAVING count(*) FILTER (WHERE c = 'Y') > 0 AND count(*) FILTER (WHERE c = 'N') > 0
