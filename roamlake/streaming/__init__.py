"""Structured Streaming versions of the locating and zone jobs.

The stream source is the staged layer (``date=D/event_type=T``), which
daily staging fills in delivery order.  Every query keeps its progress in
a checkpoint folder, so a stopped query restarts where it left off without
losing or repeating rows.
"""
