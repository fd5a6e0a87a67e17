"""Structured Streaming: rule runs per output folder, fan-out from one read, metered
micro-batches, windowed rates with a watermark, dump folders, and the query runner."""
