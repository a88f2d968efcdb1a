"""Structured Streaming jobs over arriving bulletins and outbreak reports.

Sources are folders that receive files over time (``readStream`` with a
declared schema).  Every job records its progress in a checkpoint folder,
so a stopped job restarts where it left off: file sinks are exactly-once,
and merges into stored tables are deterministic, so replaying a
micro-batch changes nothing.
"""
