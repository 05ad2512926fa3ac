"""Structured Streaming jobs that incrementally update mart tables.

State is stored in the mart rather than in Spark's state store. Arbitrarily late rows are accepted, so a watermark
could never evict that state, and the state store would route all rows of a hot key to one task. Instead, each
micro-batch runs as a regular batch plan that partially aggregates before the shuffle and reads only the affected days.
"""
