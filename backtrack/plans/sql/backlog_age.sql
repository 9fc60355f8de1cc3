-- Per branch: open count, oldest open fix, median age in days.
SELECT branch, count(*) AS open, min(created) AS oldest,
       median(epoch_us(TIMESTAMP '2027-01-05 00:00:00') - epoch_us(created)) / 86400e6 AS median_age_days
FROM fix_ledger WHERE NOT done GROUP BY branch
