"""Structured Streaming versions of the scheduler intake, the throttle and dispatch."""
