"""Structured Streaming jobs over socket-line tables.

Every job runs ``foreachBatch`` and commits each micro-batch's output under
``<table>/epoch_id=<n>``, overwriting only that folder, so a micro-batch that
is run again after a failure replaces its own output instead of adding to it.
Replayed producer batches are skipped by an anti-join against the ledger of
batch keys committed by earlier epochs.
"""
