SELECT id, done, subsys, branch, sha, via, created, updated FROM fix_ledger
