"""Structured Streaming jobs that incrementally update tables from out-of-order data.

Late data is never dropped, so the jobs have no watermarks and state never expires. Jobs that need
a key lookup for every row use Spark's disk-backed state store. Sessionization uses only its output
table as state. Each micro-batch writes only changed rows, as revisions that are merged on read
until the `compact` command compacts them.
"""
