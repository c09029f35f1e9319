"""Structured Streaming jobs over sensor topics.

Every job reads the topic from its earliest offset, checkpoints its progress and state,
and writes through a sink that is exactly-once across retries and restarts:

* append-only outputs use the file sink, whose metadata log ignores files of batches
  that never committed;
* micro-batch writers (``foreachBatch``) write each batch into its own ``batch_id``
  folder and overwrite that folder, so a retried batch replaces its partial write;
* updated aggregates are kept as versions per batch and read back as the latest
  version of each key.
"""
