"""Structured Streaming jobs over arriving readings.

Every job processes micro-batches with ``foreachBatch`` and writes each batch's effect under
its batch id, so a batch replayed after a failure overwrites its own earlier output instead
of adding to it: together with the query's checkpoint this gives exactly-once results.
"""
