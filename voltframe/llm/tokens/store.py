"""Write and read a corpus as a folder of token shards using Spark tasks.

`manifest.parquet` in the folder lists the shards in order as (shard, start, n_documents, n_tokens), where `start` is
the total token count of all preceding shards. The manifest is committed last and is the only source of truth for
readers. Each write attempt uses its own subfolder, so an interrupted write can be retried and its orphaned files are
never read.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltframe.files import HadoopFolder
from voltframe.llm.common.arrays import run_start_mask, iter_text_slices
from voltframe.llm.common.documents import document_key
from voltframe.llm.tokens.encoding import TextEncoder
from voltframe.llm.tokens.packing import required_bit_width
from voltframe.llm.tokens.shard import ShardReader, ShardWriter
from voltframe.task_files import create_whole, open_seekable, open_stream

MANIFEST_FILE = "manifest.parquet"

_TEXT_BYTES_PER_BATCH = 12 << 20
_TOKENS_PER_BATCH = 1 << 20


def write_token_shards(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    shard_tokens: int = 1 << 27,
    block_tokens: int = 1 << 15,
) -> DataFrame:
    """Tokenize each full text, append `end_id`, write the token ids as shards, and return the manifest.

    The folder must not already contain a manifest. Documents are sorted by ascending id with nulls last; duplicate ids
    are ordered deterministically by their text. A null or empty text is stored as just `end_id`. Token ids use the
    minimum bit width that fits the vocabulary and `end_id`. A task rolls over to a new shard once the current one
    reaches `shard_tokens`. The tokenizer file is read on the driver and broadcast, since its size is bounded by the
    vocabulary.
    """
    with open_stream(tokenizer_file) as stream:
        definition = stream.read().decode()
    width = required_bit_width(max(TextEncoder(definition).vocabulary_size, end_id + 1))
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )
    output_folder = HadoopFolder(docs.sparkSession, folder)
    if output_folder.exists(MANIFEST_FILE):
        raise FileExistsError(f"{folder} already holds a finished store")
    folder, attempt_dir = output_folder.uri(), output_folder.claim("shards")
    output_folder.make(attempt_dir)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Python workers reuse broadcast values across tasks, so storing the encoder there preserves its word cache.
        encoder = tokenizer_broadcast.value.setdefault(
            "encoder", TextEncoder(tokenizer_broadcast.value["definition"])
        )
        chunks = _encode_batches(
            batches, encoder, end_id, min(shard_tokens, _TEXT_BYTES_PER_BATCH)
        )
        for shard_index, first_chunk in enumerate(chunks):
            shard_path = f"{attempt_dir}/tokens-{TaskContext.get().partitionId():08}-{shard_index:06}.bin"
            with create_whole(f"{folder}/{shard_path}") as stream:
                writer = ShardWriter(stream, width, block_tokens)
                for chunk in chain([first_chunk], chunks):
                    writer.add(*chunk)
                    if writer.n_tokens >= shard_tokens:
                        break
                writer.finish()
            yield pa.record_batch(
                {
                    "shard": [shard_path],
                    "n_documents": [writer.n_documents],
                    "n_tokens": [writer.n_tokens],
                }
            )

    keyed_df = docs.select(document_key().alias("key"), "text")
    sorted_df = keyed_df.repartitionByRange("key").sortWithinPartitions("key")
    texts_df = sorted_df.select("key.doc_id", F.make_valid_utf8("text").alias("text"))
    shards_df = texts_df.mapInArrow(
        write_partition, "shard string, n_documents long, n_tokens long"
    )
    # An unpartitioned window is safe here because there is only one row per shard file.
    start_offset = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    manifest_df = shards_df.select(
        "shard", start_offset.alias("start"), "n_documents", "n_tokens"
    )
    manifest_df.write.parquet(f"{folder}/{attempt_dir}/{MANIFEST_FILE}")
    output_folder.move(f"{attempt_dir}/{MANIFEST_FILE}", MANIFEST_FILE)
    return docs.sparkSession.read.parquet(f"{folder}/{MANIFEST_FILE}")


def read_token_shards(
    spark: SparkSession, folder: str, with_ids: bool = True
) -> DataFrame:
    """Return (doc_id, start, n_tokens, ids_crc32, ids) for every stored document.

    `start` is the total token count of all preceding documents. `ids_crc32` is the CRC-32 of the document's token ids
    as little-endian 32-bit integers, so a store can be audited without returning the ids (`with_ids=False`).
    """
    folder = HadoopFolder(spark, folder).uri()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with open_seekable(f"{folder}/{entry['shard']}") as file:
                yield from _read_shard_documents(
                    ShardReader(file), entry["start"], with_ids
                )

    manifest_df = spark.read.parquet(f"{folder}/{MANIFEST_FILE}")
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + (
        ", ids array<long>" if with_ids else ""
    )
    return manifest_df.repartition(max(manifest_df.count(), 1)).mapInArrow(
        read_partition, schema
    )


def _encode_batches(
    batches: Iterator[pa.RecordBatch],
    encoder: TextEncoder,
    end_id: int,
    chunk_bytes: int,
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    for batch in batches:
        doc_ids = batch["doc_id"]
        for texts in iter_text_slices(batch["text"], chunk_bytes):
            token_ids, offsets = encoder.encode(texts)
            # Copy the ids, because a slice would keep the whole batch in memory until its shard is finished.
            chunk_doc_ids = pa.concat_arrays([doc_ids[: len(texts)]])
            yield chunk_doc_ids, np.diff(offsets) + 1, np.insert(
                token_ids, offsets[1:], end_id
            )
            doc_ids = doc_ids[len(texts) :]
            pa.default_memory_pool().release_unused()


def _read_shard_documents(
    shard: ShardReader, shard_start: int, with_ids: bool
) -> Iterator[pa.RecordBatch]:
    batch_starts = np.flatnonzero(
        run_start_mask(shard.token_offsets[:-1] // _TOKENS_PER_BATCH)
    )
    for batch_start, batch_end in pairwise([*batch_starts, len(shard.doc_ids)]):
        offsets = shard.token_offsets[batch_start : batch_end + 1]
        token_ids, relative_offsets = (
            shard.tokens(offsets[0], offsets[-1]).astype("<u4", copy=False),
            offsets - offsets[0],
        )
        columns = {
            "doc_id": shard.doc_ids[batch_start:batch_end],
            "start": shard_start + offsets[:-1],
            "n_tokens": np.diff(offsets),
            "ids_crc32": [
                zlib.crc32(token_ids[start:stop])
                for start, stop in pairwise(relative_offsets)
            ],
        }
        if with_ids:
            columns["ids"] = pa.ListArray.from_arrays(
                relative_offsets, token_ids.astype(np.int64)
            )
        yield pa.record_batch(columns)
