"""Shuffle small records as compressed binary blocks.

A Spark row per record is too expensive for operators that emit a record for every word of a corpus.
Instead, records for the same bucket are packed into one binary block (the ``parcel`` column), and
Spark shuffles the blocks.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from clickflow.llm.arrays import mark_run_starts
from clickflow.llm.tasks import Batches, map_batches
from clickflow.session import get_shuffle_partitions

PACKED_RECORDS_SCHEMA = "bucket int, parcel binary"

Buckets = Iterable[tuple[int, np.ndarray]]

_BUFFER_BYTES = 16 << 20
_MAX_BUCKETS_PER_TASK = 64


@dataclass(frozen=True)
class Shuffle:
    """Partitions records of one ``dtype`` into ``buckets`` buckets.

    ``route`` takes a buffer of records, optionally pre-aggregates them, and returns the bucket ids
    and the records. To avoid tiny blocks, a buffer is split into at most ``fan_out`` of them. With
    more buckets than that, records go to a bucket near their destination and are rerouted there.

    A task's output depends on the order of its input. The input must be sorted so that a task
    retried after executor loss produces the same output.
    """

    dtype: np.dtype
    buckets: int
    route: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]
    fan_out: int = 1024

    @property
    def hops(self) -> int:
        return next(hops for hops in count(1) if self.fan_out**hops >= self.buckets)

    def send(self, chunks: Iterable[np.ndarray]) -> Batches:
        """Pack records into rows of ``PACKED_RECORDS_SCHEMA``. Runs inside a task."""
        return self._packed(chunks, self._strides()[0])

    def receive(
        self, blocks: DataFrame, func: Callable[[Buckets], Batches], schema: str
    ) -> DataFrame:
        """Shuffle the blocks and apply ``func`` to each task's buckets and their records."""
        for stride in self._strides()[1:]:
            blocks = self._shuffled(
                blocks, partial(self._relayed, stride=stride), PACKED_RECORDS_SCHEMA
            )
        return self._shuffled(blocks, func, schema)

    def _strides(self) -> list[int]:
        """Return the bucket group size for each hop, keeping fan-out about equal across hops."""
        hop_fan_out = math.ceil(self.buckets ** (1 / self.hops))
        return [hop_fan_out**hop for hop in reversed(range(self.hops))]

    def _shuffled(
        self, blocks: DataFrame, func: Callable[[Buckets], Batches], schema: str
    ) -> DataFrame:
        num_tasks = max(
            get_shuffle_partitions(blocks.sparkSession),
            self.buckets // _MAX_BUCKETS_PER_TASK,
        )
        partitioned = blocks.repartitionById(min(num_tasks, self.buckets), "bucket")
        sorted_blocks = partitioned.sortWithinPartitions("bucket", "parcel")
        return map_batches(
            sorted_blocks, lambda batches: func(self._unpacked(batches)), schema
        )

    def _relayed(self, buckets: Buckets, stride: int) -> Batches:
        for _, records in buckets:
            yield from self._packed([records], stride)

    def _packed(self, chunks: Iterable[np.ndarray], stride: int) -> Batches:
        compress = zstandard.ZstdCompressor(level=3).compress
        for buffer in _buffer_records(chunks):
            buckets, records = self.route(buffer)
            base_buckets = buckets - buckets % stride
            order = np.argsort(
                base_buckets.astype(np.min_scalar_type(self.buckets)), kind="stable"
            )
            run_starts = np.flatnonzero(mark_run_starts(base_buckets[order]))
            parts = map(records.take, np.split(order, run_starts[1:]))
            blocks = [compress(_serialize_records(part)) for part in parts]
            targets = [
                base + zlib.crc32(block) % min(stride, self.buckets - base)
                for base, block in zip(base_buckets[order[run_starts]].tolist(), blocks)
            ]
            yield pa.record_batch(
                {"bucket": pa.array(targets, pa.int32()), "parcel": blocks}
            )

    def _unpacked(self, batches: Batches) -> Buckets:
        decompress = zstandard.ZstdDecompressor().decompress
        rows = (row for batch in batches for row in zip(batch[0].to_pylist(), batch[1]))
        for bucket, group in groupby(rows, itemgetter(0)):
            parts = (
                _deserialize_records(decompress(block.as_buffer()), self.dtype)
                for _, block in group
            )
            yield bucket, np.concatenate(list(parts))


def _buffer_records(chunks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    pending, pending_bytes = [], 0
    for chunk in chunks:
        pending.append(chunk)
        pending_bytes += chunk.nbytes
        if pending_bytes >= _BUFFER_BYTES:
            buffer = np.concatenate(pending)
            pending = []
            pending_bytes = 0
            yield buffer
    if pending_bytes:
        yield np.concatenate(pending)


def _numeric_byte_width(dtype: np.dtype) -> int:
    """Return the total byte width of a record's numeric fields. Any text field must come last."""
    return sum(dtype[name].itemsize for name in dtype.names if not dtype[name].shape)


def _serialize_records(records: np.ndarray) -> bytes:
    """Serialize records, splitting numbers into byte planes so equal high bytes compress well."""
    matrix = records.view(np.uint8).reshape(len(records), -1)
    width = _numeric_byte_width(records.dtype)
    return matrix[:, :width].T.copy().tobytes() + matrix[:, width:].copy().tobytes()


def _deserialize_records(payload: bytes, dtype: np.dtype) -> np.ndarray:
    rows = len(payload) // dtype.itemsize
    width = _numeric_byte_width(dtype)
    numbers, text = np.split(np.frombuffer(payload, np.uint8), [rows * width])
    matrix = np.empty((rows, dtype.itemsize), np.uint8)
    matrix[:, :width], matrix[:, width:] = numbers.reshape(width, rows).T, text.reshape(
        rows, -1
    )
    return matrix.view(dtype).ravel()
