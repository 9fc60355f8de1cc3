"""backtrack: Spark jobs that track upstream kernel fixes across many product branches.

The package parses "pending fixes" digests and security backport reports into ledgers,
reconciles the ledgers with exported source trees and upstream history, and reports what
is still open, what was applied or ruled out, and which existing backport can be reused.
Every job is a DataFrame plan over all branches and commits at once.
"""
