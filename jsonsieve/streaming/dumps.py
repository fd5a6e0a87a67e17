"""Dump files that arrive in a folder, replayed through rules as a stream.

The file source takes each new file once (it remembers what it took in the
checkpoint). Every micro-batch holds whole files, so each batch is numbered and
replayed like a batch of dump files (:mod:`jsonsieve.sources.files`), with no
task holding a whole file, and written to a folder of its own batch id. A batch
run again after a failure replaces what it had written.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from ..operators.dumps import LINE_COLUMNS, replay
from ..plans.rules import Rule
from ..sources.files import number_lines, raw_lines
from .service import checkpoint_of
from .runner import await_all


def replay_dump_folder(spark: SparkSession, folder: str, out: str,
                       rules_by_prefix: Mapping[str, Rule], named_folders: bool = True) -> DataFrame:
    """Replay the dump files in ``folder`` that were not replayed before into
    ``out`` (checkpoint kept in ``out/_checkpoint``), then return all of ``out``."""

    def replay_batch(batch: DataFrame, batch_id: int) -> None:
        kept = replay(number_lines(batch), rules_by_prefix)
        kept.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    q = (raw_lines(spark, folder, stream=True, named_folders=named_folders).writeStream
         .foreachBatch(replay_batch).option("checkpointLocation", checkpoint_of(out))
         .trigger(availableNow=True).start())
    await_all(spark, [q])
    return (spark.read.schema("file_name string, line_no bigint, line string, batch long")
            .parquet(out).select(*LINE_COLUMNS))
