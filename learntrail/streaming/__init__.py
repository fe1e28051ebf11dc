"""Tables maintained incrementally with Structured Streaming.

These streams do not use watermarks. Rows can arrive arbitrarily late and must still be included, so results are
independent of batch size and arrival order.
"""
