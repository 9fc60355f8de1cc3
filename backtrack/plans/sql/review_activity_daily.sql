-- Answers, 'y' answers and distinct fixes per calendar day of answered_at.
WITH d AS (SELECT DISTINCT ON (seq) * FROM review_decisions)
SELECT CAST(answered_at AS DATE) AS day, count(*) AS answers,
       count(*) FILTER (WHERE upper(regexp_replace(answer, '^\s+|\s+$', '', 'g')) = 'Y') AS marked_done,
       count(DISTINCT fix_id) AS fixes
FROM d GROUP BY 1
