"""Streaming jobs that incrementally update persisted tables as source rows arrive.

Late data is always accepted, so there are no watermarks. Results do not depend on arrival order
or micro-batch boundaries.
"""
