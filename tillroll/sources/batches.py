"""Return decoded rows to Spark in Arrow batches without buffering a whole partition in memory."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa

BATCH_BYTES = 16 << 20
_ROW_OVERHEAD = 256


def to_arrow_batches(
    rows: Iterable[dict], schema: pa.Schema, estimate_size: Callable[[dict], int]
) -> Iterator[pa.RecordBatch]:
    """Group rows into Arrow record batches of approximately ``BATCH_BYTES`` each."""
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += estimate_size(row) + _ROW_OVERHEAD
        if buffered_bytes >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)
