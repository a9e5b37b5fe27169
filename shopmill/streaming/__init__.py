"""Structured Streaming jobs that update a store's tables with exactly-once semantics.

``consumers`` accepts any streaming DataFrame with the required columns. ``jobs`` runs those
consumers on the shop's tables, and the ``sql`` folder defines each job's expected result.
"""
