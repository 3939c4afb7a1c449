"""Read CSV records whose quoted fields contain line breaks.

Record boundaries depend on all preceding lines, so each file is streamed through its own task.
"""

import re
import sys
from collections import deque
from collections.abc import Iterable, Iterator
from itertools import chain, islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from rxreach.session import clone_session

# Pickle this module by value so the library does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Possessive quantifiers keep matching linear in time and avoid stack growth on long lines.
QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
FIELD_PATTERN = rf'(?:"{QUOTED_TEXT_PATTERN}"|(?!"))[^,]*+'
RECORD_PATTERN = rf"{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+"

# A quote that is still open after this many bytes is treated as unclosed.
MAX_RECORD_BYTES = 16 * 2**20

_RECORDS_PER_BATCH = 4096
_ONE_TASK_PER_FILE_CONF = {
    "spark.sql.files.maxPartitionBytes": "1t",
    "spark.sql.files.openCostInBytes": "1t",
}


def join_quoted_lines(lines: Iterable[bytes]) -> Iterator[bytes]:
    """Reassemble CSV records from LF-delimited lines, preserving line breaks inside quotes.

    A line with an unclosed quote is emitted as its own record, and parsing restarts at the next line.
    """
    is_complete = re.compile(RECORD_PATTERN.encode()).fullmatch
    pending_lines = deque()
    terminated_lines = (
        part for line in lines for part in (line + b"\n").splitlines(keepends=True)
    )

    def read_line() -> bytes | None:
        return (
            pending_lines.popleft() if pending_lines else next(terminated_lines, None)
        )

    while (line := read_line()) is not None:
        parts = [line]
        record_size = len(line)
        in_quotes = b'"' in line and not is_complete(line)
        while (
            in_quotes
            and record_size <= MAX_RECORD_BYTES
            and (line := read_line()) is not None
        ):
            parts.append(line)
            record_size = record_size + len(line)
            in_quotes = not is_complete(b'"' + line)
        if in_quotes:
            pending_lines.extendleft(reversed(parts[1:]))
            del parts[1:]
        yield b"".join(parts).rstrip(b"\r\n")


def _parse_file_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for first_batch in islice(batches, 1):
        records = join_quoted_lines(
            line
            for batch in chain([first_batch], batches)
            for line in batch["line"].to_pylist()
        )
        count, next_record = 0, next(records, None)
        while next_record is not None:
            chunk = [next_record, *islice(records, _RECORDS_PER_BATCH - 1)]
            count = count + len(chunk)
            next_record = next(records, None)
            counts = pa.array(
                [None] * (len(chunk) - 1) + [count if next_record is None else None],
                pa.int64(),
            )
            yield pa.record_batch(
                {
                    "_file": pa.repeat(first_batch["_file"][0], len(chunk)),
                    "record": chunk,
                    "count": counts,
                }
            )


def multiline_records(spark: SparkSession, path: str) -> DataFrame:
    """Read each file's records in order as ``_file, line_text``. The result is bound to a cloned session.

    ``_records`` holds the file's record count on its last record and is null elsewhere.
    """
    raw_df = clone_session(spark, _ONE_TASK_PER_FILE_CONF).read.text(
        path, recursiveFileLookup=True, lineSep="\n"
    )
    lines = raw_df.selectExpr("_metadata.file_path AS _file", "binary(value) AS line")
    records = lines.mapInArrow(
        _parse_file_records, "_file string, record binary, count long"
    )
    return records.selectExpr(
        "_file", "string(record) AS line_text", "count AS _records"
    )
