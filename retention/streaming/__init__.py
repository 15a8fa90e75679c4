"""Structured Streaming versions of the log and upload jobs.

Each stream reads its table as files arriving in insert order, processes
micro-batches with ``foreachBatch`` and writes keyed, idempotent results: a
replayed micro-batch overwrites exactly what it wrote before, so a restart from
the checkpoint neither loses nor repeats rows.
"""
