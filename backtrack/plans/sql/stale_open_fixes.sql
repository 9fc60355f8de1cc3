-- Open fixes older than 90 days with no review answer.
SELECT id, branch, subsys, sha,
       (epoch_us(TIMESTAMP '2027-01-05 00:00:00') - epoch_us(created)) / 86400e6 AS age_days
FROM fix_ledger
WHERE NOT done AND created <= TIMESTAMP '2027-01-05 00:00:00' - INTERVAL 90 DAY
  AND id NOT IN (SELECT fix_id FROM review_decisions WHERE fix_id IS NOT NULL)
