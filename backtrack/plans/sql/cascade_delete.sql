-- Fix ledger after deleting the branches core-11.4 and next.
SELECT * FROM fix_ledger WHERE branch NOT IN ('core-11.4', 'next')
