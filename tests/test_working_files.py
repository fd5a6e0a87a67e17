"""Files that records pass through on their way are compressed tightly."""

import glob

import pyarrow.parquet as pq

from jsonsieve.sources.arrivals import Replay
from jsonsieve.sources.tables import read_records, read_table


def test_arrivals_and_feed_are_compressed_with_zstd(spark, sf001):
    arriving = Replay(read_records(spark, sf001), read_table(spark, sf001, "log_appends"))
    arriving.advance()
    folder = arriving.feed.removesuffix("/feed").removeprefix("file:")
    for part in ("arrivals", "feed"):
        files = glob.glob(f"{folder}/{part}/*.parquet")
        assert files and {pq.ParquetFile(f).metadata.row_group(0).column(0).compression for f in files
                          if pq.ParquetFile(f).metadata.num_row_groups} == {"ZSTD"}
