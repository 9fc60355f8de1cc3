-- Fixes on one branch whose hashes are two spellings of one commit.
SELECT s.branch, s.id AS short_id, l.id AS long_id, s.sha AS short_sha, l.sha AS long_sha
FROM cve_ledger s JOIN cve_ledger l ON s.branch = l.branch
WHERE length(l.sha) > length(s.sha) AND starts_with(l.sha, s.sha)
