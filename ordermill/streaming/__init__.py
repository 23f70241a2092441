"""Streaming jobs. Each takes streaming DataFrames from any source and keeps a stored result up to date.

A job's ``start`` processes the available data and stops, or keeps running if given a trigger ``interval``.
Its ``result`` can be read from any session.

Shop rows can arrive weeks late and must not be dropped, so no job uses a watermark. Checkpoints are
stored with the result, and replaying a batch after a restart is idempotent.
"""
