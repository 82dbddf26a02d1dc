"""Structured Streaming services.

Each service takes its input streams and a folder for its checkpoint and tables. When restarted on
the same folder, it resumes without data loss or duplicates. Results don't depend on micro-batch
boundaries or on how late a row arrives.

Tables that grow over time are partitioned by hour, so the cost per batch stays constant as history
accumulates. Some services accept a ``lateness`` threshold, such as "1 hour". When it is set, they
use Spark state with a watermark, which is cheaper but drops rows that arrive after the threshold.
Otherwise, every row is processed.
"""
