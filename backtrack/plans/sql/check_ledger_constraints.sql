-- Rows of both ledgers that break a key, uniqueness, not-null or version rule.
SELECT 'fix' AS ledger, 'duplicate_id' AS rule, id FROM fix_ledger WHERE id IN (SELECT id FROM fix_ledger GROUP BY id HAVING count(*) > 1)
UNION ALL
SELECT 'fix', 'duplicate_pair', id FROM fix_ledger f
WHERE id > (SELECT min(id) FROM fix_ledger g WHERE g.sha = f.sha AND g.branch = f.branch)
UNION ALL
SELECT 'fix', 'null', id FROM fix_ledger
WHERE id IS NULL OR sha IS NULL OR branch IS NULL OR subsys IS NULL OR done IS NULL OR created IS NULL OR updated IS NULL
UNION ALL
SELECT 'fix', 'bad_sha', id FROM fix_ledger WHERE NOT coalesce(regexp_full_match(sha, '[a-f0-9]{12}'), false)
UNION ALL
SELECT 'cve', 'duplicate_id', id FROM cve_ledger WHERE id IN (SELECT id FROM cve_ledger GROUP BY id HAVING count(*) > 1)
UNION ALL
SELECT 'cve', 'duplicate_pair', id FROM cve_ledger f
WHERE id > (SELECT min(id) FROM cve_ledger g WHERE g.sha = f.sha AND g.branch = f.branch)
UNION ALL
SELECT 'cve', 'null', id FROM cve_ledger
WHERE id IS NULL OR sha IS NULL OR branch IS NULL OR kver IS NULL OR ref IS NULL OR potential IS NULL
   OR created IS NULL OR updated IS NULL
UNION ALL
SELECT 'cve', 'kver_conflict', id FROM cve_ledger
WHERE branch IN (SELECT branch FROM cve_ledger GROUP BY branch HAVING count(DISTINCT kver) > 1)
