-- CVE ledger with hashes cut to 12 characters.
SELECT id, potential, branch, kver, substr(sha, 1, 12) AS sha, substr(fixed_by, 1, 12) AS fixed_by, ref, created, updated
FROM cve_ledger ORDER BY kver, branch, id
