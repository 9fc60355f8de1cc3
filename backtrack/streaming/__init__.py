"""Structured Streaming versions of the ledger jobs.

Each job reads its input tables as file streams and keeps its progress in a streaming
checkpoint. All that has arrived is one micro-batch, so a report is never read in part. Imports
log every batch and build the ledger from the whole log in report order; jobs whose result
doesn't depend on the order add each batch to the newest ledger. Every batch's ledger is one new
version of a :class:`LedgerStore`, and a batch repeated after a crash changes nothing. Runs use
``availableNow`` triggers: they process what has arrived and stop, and the next run resumes
from the checkpoint.
"""
