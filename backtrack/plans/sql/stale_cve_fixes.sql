-- Open CVE fixes created at least 90 days before the report time.
SELECT id, branch, kver, ref, substr(sha, 1, 12) AS sha, potential,
       (epoch_us(TIMESTAMP '2027-01-05 00:00:00') - epoch_us(created)) / 86400e6 AS age_days
FROM cve_ledger
WHERE fixed_by IS NULL AND created <= TIMESTAMP '2027-01-05 00:00:00' - INTERVAL 90 DAY
