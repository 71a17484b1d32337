"""Structured Streaming jobs built from the same operators as the batch queries.

Sinks write through ``foreachBatch`` into one ``batch_id=<n>`` folder per
micro-batch, once: a micro-batch replayed after a failure finds its folder
committed and writes nothing again, so restarting from the checkpoint neither
loses nor repeats rows.
"""
