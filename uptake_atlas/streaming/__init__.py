"""Streaming jobs that incrementally update tables from exports and API responses.

Each job takes ``(spark, data_dir, out_dir)``, processes the files that have arrived since its last
run with that ``out_dir``, stops, and returns the output table. Progress is checkpointed and writes
are idempotent per batch, so an interruption never loses or duplicates rows. Results do not depend
on batch boundaries or row order, so no watermark is used to drop late data.

A job's checkpoint and tables must stay in sync: to reprocess from scratch, use a new ``out_dir``.
"""
