"""windowpane: windowed review statistics over a message bus, on Spark.

Messages are JSON review payloads (`url`, `review`) carried in an envelope of
bus metadata.  The library decodes and validates them, scores each review,
groups accepted reviews by tumbling publish-time window and URL, and appends
per-window statistics to a typed output table.  The same DataFrame transforms
run in batch (backfills, reports) and under Structured Streaming (watermarks,
checkpointed recovery, idempotent appends).

Subpackages:
  functions  - column expressions (UTF-8 decoding, JSON acceptance, scoring)
  operators  - DataFrame -> DataFrame steps (parse, score, stamp, window, aggregate)
  sources    - message logs, landing folders, publishing, output tables
  plans      - end-to-end batch jobs over a folder of tables
  streaming  - the same jobs as checkpointed streaming queries
"""

__version__ = "0.1.0"
