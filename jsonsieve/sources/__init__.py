"""Sources and sinks: topic tables, binary frames, dump lines, Kafka, file outputs."""

from .frames import decode_frames, with_text
from .tables import (COORDINATES, FRAME_SCHEMA, LINE_SCHEMA, RECORD_COLUMNS, RECORD_SCHEMA,
                     read_folder_stream, read_records, read_records_stream, read_table,
                     table_path)

__all__ = [
    "decode_frames", "with_text", "read_table", "read_records", "read_records_stream",
    "read_folder_stream", "table_path", "RECORD_COLUMNS", "COORDINATES", "RECORD_SCHEMA",
    "FRAME_SCHEMA", "LINE_SCHEMA",
]
