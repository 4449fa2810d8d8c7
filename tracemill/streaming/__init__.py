"""Tables that Structured Streaming updates incrementally as log rows arrive.

Rows can arrive hours late and must not be dropped, so no job here sets a watermark. Each table's
final contents are independent of input order and micro-batch boundaries.
"""
