-- Ledger branches without an exported source tree.
SELECT branch, count(*) AS fixes, count(*) FILTER (WHERE NOT done) AS open
FROM fix_ledger
WHERE branch NOT IN (SELECT DISTINCT ref FROM tree_lines WHERE repo = 'source')
GROUP BY branch
