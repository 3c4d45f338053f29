"""Read and write a corpus as flat binary token files that a trainer can memory-map.

Documents are sorted by id and split into shards. Each shard consists of three little-endian files:

- ``<name>.tokens``: token ids, as uint16 if they all fit and uint32 otherwise;
- ``<name>.offsets``: uint64 offsets of each document's first token, plus the shard's end offset;
- ``<name>.doc_ids``: int64 document ids. Documents with a null id sort last.

The ``manifest`` Parquet table in the same folder has one row per shard: ``shard``, ``name``,
``dtype``, ``documents``, ``tokens``, and the prefix sums ``first_document`` and ``first_token``.
Each task attempt writes under a unique name, and the manifest lists only the attempts that Spark
committed, so executor loss and speculative execution cannot corrupt a shard.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterable
from itertools import chain, pairwise
from pathlib import Path
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, spark_partition_id, xxhash64

from clickflow.llm.arrays import slices
from clickflow.llm.prefix_sums import with_exclusive_prefix_sums
from clickflow.llm.stages import run_stage
from clickflow.llm.tasks import Batches, map_batches, sanitize_utf8
from clickflow.llm.texts import iter_chunks
from clickflow.llm.tokenizing import Encoder
from clickflow.session import get_shuffle_partitions
from clickflow.storage import Folder, scratch_scope

_SHARD_SCHEMA = "shard long, name string, dtype string, documents long, tokens long"
_TOKEN_BATCH_SIZE = 1 << 20


def write_token_files(
    docs: DataFrame,
    output: str,
    tokenizer_file: str,
    end_id: int,
    shards: int | None = None,
) -> None:
    """Tokenize each ``text`` in full, append ``end_id``, and write the tokens in ``doc_id`` order.

    ``output`` must be a folder with no existing manifest, on a file system that is shared by all
    executors and supported by Arrow. ``tokenizer_file`` is read only on the driver. ``shards``
    defaults to the number of shuffle partitions.

    All rows are written, including duplicates. Rows that share an id are ordered by text hash, and
    null ids sort last. Null text is treated as empty and produces only ``end_id``. Empty input
    produces an empty manifest. Other columns are ignored.
    """
    spark = docs.sparkSession
    folder = Folder(docs.sparkSession, output)
    if (folder / "manifest").exists():
        raise FileExistsError(f"{output} holds token files already")
    folder.make()
    uri = folder.uri()
    encoder = Encoder(Path(tokenizer_file).read_text(encoding="utf-8"))
    encoder_bc = spark.sparkContext.broadcast(encoder)
    dtype = (
        "<u2" if max(end_id, *encoder.tokenizer.get_vocab().values()) < 2**16 else "<u4"
    )

    def write_partition(batches: Batches) -> Batches:
        chunks = iter_chunks(batches)
        if first_chunk := next(chunks, None):
            shard = _write_shard(
                chain([first_chunk], chunks), uri, encoder_bc.value, end_id, dtype
            )
            yield pa.RecordBatch.from_pylist([shard])

    # Break ties by input partition id so that even identical rows are spread across shards.
    df = docs.select(col("doc_id").cast("long"), sanitize_utf8())
    df = df.withColumns({"tie": xxhash64("text"), "origin": spark_partition_id()})
    sort_keys = [asc_nulls_last("doc_id"), "tie", "origin"]
    partitioned_df = df.repartitionByRange(
        shards or get_shuffle_partitions(spark), *sort_keys
    )
    sorted_df = partitioned_df.sortWithinPartitions(*sort_keys).select("doc_id", "text")
    with scratch_scope():
        shards_df = run_stage(
            spark,
            "shards",
            lambda: map_batches(sorted_df, write_partition, _SHARD_SCHEMA),
        )
        prefix_sum_cols = {
            "first_document": col("documents"),
            "first_token": col("tokens"),
        }
        with_exclusive_prefix_sums(
            shards_df, ["shard"], **prefix_sum_cols
        ).write.parquet((folder / "manifest").path)


def read_token_files(
    spark: SparkSession, folder: str, with_ids: bool = True
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32`` and ``ids``.

    ``start`` is the document's global token offset. The checksum is computed over its token ids as
    little-endian uint32, regardless of the stored dtype.
    """
    uri = Folder(spark, folder).uri()

    def read_partition(batches: Batches) -> Batches:
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            for doc_batch in _read_shard(uri, shard):
                yield doc_batch if with_ids else doc_batch.drop_columns("ids")

    manifest_df = spark.read.parquet(f"{uri}/manifest")
    partitioned_df = manifest_df.repartitionById(
        get_shuffle_partitions(spark), col("shard").cast("int")
    )
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    return map_batches(
        partitioned_df,
        read_partition,
        f"{schema}, ids array<int>" if with_ids else schema,
    )


def _write_shard(
    chunks: Iterable[pa.RecordBatch],
    uri: str,
    encoder: Encoder,
    end_id: int,
    dtype: str,
) -> dict:
    shard_id = TaskContext.get().partitionId()
    name = f"shard-{shard_id:06d}-{uuid.uuid4().hex}"
    file_system, base_path = _resolve_path(uri, name)
    n_docs = n_tokens = 0
    with (
        file_system.open_output_stream(f"{base_path}.tokens") as token_file,
        file_system.open_output_stream(f"{base_path}.offsets") as offset_file,
        file_system.open_output_stream(f"{base_path}.doc_ids") as id_file,
    ):
        offset_file.write(np.zeros(1, "<u8"))
        for chunk in chunks:
            ids, counts = encoder.encode(chunk["text"])
            end_offsets = n_tokens + np.cumsum(counts + 1)
            token_file.write(np.insert(ids, np.cumsum(counts), end_id).astype(dtype))
            offset_file.write(end_offsets.astype("<u8"))
            id_file.write(chunk["doc_id"].drop_null().to_numpy().astype("<i8"))
            n_docs, n_tokens = n_docs + len(chunk), int(end_offsets[-1])
    return {
        "shard": shard_id,
        "name": name,
        "dtype": dtype,
        "documents": n_docs,
        "tokens": n_tokens,
    }


def _read_shard(uri: str, shard: dict) -> Batches:
    """Read a shard in batches, using memory mapping for local files and range reads otherwise."""
    file_system, base_path = _resolve_path(uri, shard["name"])
    is_local = isinstance(file_system, LocalFileSystem)
    open_file = pa.memory_map if is_local else file_system.open_input_file
    with (
        open_file(f"{base_path}.tokens") as token_file,
        open_file(f"{base_path}.offsets") as offset_file,
        open_file(f"{base_path}.doc_ids") as id_file,
    ):
        offsets = np.frombuffer(offset_file.read_buffer(), "<u8").astype(np.int64)
        non_null_ids = pa.array(np.frombuffer(id_file.read_buffer(), "<i8"))
        doc_ids = pa.concat_arrays(
            [non_null_ids, pa.nulls(shard["documents"] - len(non_null_ids), pa.int64())]
        )
        itemsize = np.dtype(shard["dtype"]).itemsize
        for row_slice in slices(np.diff(offsets), _TOKEN_BATCH_SIZE):
            bounds = (
                offsets[row_slice.start : row_slice.stop + 1] - offsets[row_slice.start]
            )
            raw_ids = np.frombuffer(
                token_file.read_buffer(itemsize * bounds[-1]), shard["dtype"]
            )
            ids = raw_ids.astype("<u4")
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[row_slice],
                    "start": shard["first_token"] + offsets[row_slice],
                    "n_tokens": np.diff(bounds),
                    "ids_crc32": [
                        zlib.crc32(ids[start:end]) for start, end in pairwise(bounds)
                    ],
                    "ids": pa.ListArray.from_arrays(bounds, ids.view("<i4")),
                }
            )


def _resolve_path(uri: str, name: str) -> tuple[FileSystem, str]:
    # Hadoop uses the s3a scheme for S3, while Arrow expects s3.
    return FileSystem.from_uri(
        quote(f"{uri}/{name}", safe="/:@").replace("s3a://", "s3://", 1)
    )
