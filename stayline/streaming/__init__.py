"""Tables maintained incrementally from live feeds with Structured Streaming.

Records can arrive days or months late and must not be dropped, so these streams use no watermarks.
All results are independent of batch boundaries, arrival order and restarts.
"""
