"""Structured Streaming jobs that update warehouse tables as sales arrive.

Point-of-sale data can arrive months late and must not be dropped, so the jobs set no watermark. All
micro-batch writes are idempotent, which gives exactly-once results when restarting from a checkpoint.
"""
