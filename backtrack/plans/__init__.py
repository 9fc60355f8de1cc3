"""Query-level jobs: each takes a session and the folder of exported tables and returns
the result as a DataFrame. Jobs that change a ledger write the new version first and
return it as read back from storage."""
