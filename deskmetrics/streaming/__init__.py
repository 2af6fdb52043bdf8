"""Structured Streaming versions of the cleaning job and its reports.

Export lines (or feed events) arrive as files in a landing folder. A
``foreachBatch`` function cleans and validates each micro-batch once, merges
it with the kept version of every ticket and derives changes (+1 for the new
kept row, -1 for the row it replaces). It writes the changes, small per-batch
aggregates and rejected rows under folders named by the batch id; a replayed batch keeps the
outputs it already completed and writes the rest to a new attempt folder,
so a restart from the checkpoint neither loses nor double-counts a line. Result tables are read by summing or taking the latest change.

No watermark is set: lines that arrive days late are still applied, and
kept versions stay for the life of the ticket.
"""
