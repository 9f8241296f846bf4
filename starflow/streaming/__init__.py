"""Incrementally update warehouse tables with Structured Streaming.

Late data is never dropped, and final results do not depend on arrival order or batch boundaries. A
query restarted from the same checkpoint neither loses nor duplicates input.
"""
