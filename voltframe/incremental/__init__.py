"""Tables that are updated incrementally by scheduled batch jobs or streaming queries.

All updates are idempotent, so an interrupted update can be recovered by rerunning it.
"""
