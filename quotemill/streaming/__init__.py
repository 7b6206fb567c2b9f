"""Structured Streaming jobs that read files from landing folders.

These jobs never drop late data, so they cannot bound their state with a watermark. Price state is therefore
stored in warehouse tables, where it can be pruned and uses no executor memory. Each micro-batch is
pre-aggregated before it is merged into those tables, and applying a batch is idempotent.
"""
