"""Helpers for processing Arrow batches with bounded memory."""

import ctypes
import sys
from collections.abc import Iterable, Iterator

import pyarrow as pa

# Intermediate arrays use tens of bytes per byte of text, so chunks must be much smaller than Spark's batches.
CHUNK_BYTES = 2 << 20

_RELEASE_THRESHOLD_BYTES = 1 << 20


def iter_chunks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield `batches` in chunks of at most `max_bytes`. An oversized row gets its own chunk."""
    bytes_since_release = 0
    for batch in batches:
        for chunk in _split_batch(batch, max_bytes):
            yield chunk
            bytes_since_release += chunk.nbytes
            if bytes_since_release >= _RELEASE_THRESHOLD_BYTES:
                _release_memory()
                bytes_since_release = 0
    _release_memory()


def _release_memory() -> None:
    """Return freed memory to the OS.

    Workers are reused across tasks, and both Arrow and malloc would otherwise retain their peak allocation.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def _split_batch(batch: pa.RecordBatch, max_bytes: int) -> Iterator[pa.RecordBatch]:
    if batch.num_rows > 1 and batch.nbytes > max_bytes:
        midpoint = batch.num_rows // 2
        yield from _split_batch(batch.slice(0, midpoint), max_bytes)
        yield from _split_batch(batch.slice(midpoint), max_bytes)
    elif batch.num_rows:
        yield batch
