"""Ready-made jobs over a folder of topic tables.

Every job takes ``(spark, tables_dir)``, where ``tables_dir`` holds
``state_changes.parquet``, ``topic_frames.parquet``, ``dump_lines.parquet``,
``filter_rules.parquet`` and ``committed_offsets.parquet``, and returns a
DataFrame. Jobs that write (rule runs, sinks, streams) put their outputs under
the session's shared folder (``spark.checkpoint.dir``), one new folder per run.
"""
