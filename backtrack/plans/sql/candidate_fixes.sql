-- Per upstream hash, the resolved fix on the lowest-version branch.
SELECT sha, arg_min(id, (kver, branch, id)) AS cand_id,
       arg_min(substr(fixed_by, 1, 12) || ' (' || branch || ')', (kver, branch, id)) AS cand_fix
FROM cve_ledger WHERE fixed_by IS NOT NULL GROUP BY sha
