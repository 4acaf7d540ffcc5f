"""Streaming jobs that update tables incrementally as files arrive.

Late-arriving rows are never dropped, so results are independent of arrival order and batch boundaries.
All output is written under its batch ID, so replaying a batch after a restart is idempotent.
"""
