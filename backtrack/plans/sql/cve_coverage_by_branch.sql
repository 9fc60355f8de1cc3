-- Per branch: tracked, resolved, open and open-potential CVE fixes.
SELECT branch, min(kver) AS kver, count(*) AS fixes, count(fixed_by) AS resolved,
       count(*) FILTER (WHERE fixed_by IS NULL) AS open,
       count(*) FILTER (WHERE fixed_by IS NULL AND potential) AS open_potential
FROM cve_ledger GROUP BY branch
