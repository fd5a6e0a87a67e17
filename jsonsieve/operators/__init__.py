"""DataFrame operators: filters, counts, audits, topic shape, commits, frames, dumps,
sketches and outputs. Each takes and returns DataFrames and runs on the executors."""
