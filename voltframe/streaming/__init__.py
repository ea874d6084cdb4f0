"""Structured Streaming over file sources, in micro-batches of bounded size.

Spark's state store holds recent data, which a watermark on the fetch time evicts. Where a reading may be redelivered
years later, long-term state is kept in a persisted table from `voltframe.incremental`.
"""
