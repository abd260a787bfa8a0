"""Streaming jobs that incrementally update a stored table from a file source.

Samples may arrive hours late and must still be included, so Spark cannot use a watermark to evict
state. The stored table serves as the state instead: each micro-batch is aggregated independently
and merged exactly once into only the partitions it affects.
"""
