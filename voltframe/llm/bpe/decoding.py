"""Decode token IDs by joining them to a lookup table of token bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from voltframe.llm.bpe.ranks import Ranks, validate_ranks
from voltframe.llm.common.arrays import flatten_bytes
from voltframe.workspace import materialize

_REPLACEMENT_BYTES = "\N{REPLACEMENT CHARACTER}".encode()
# Per-row overhead far exceeds the cost of a join lookup, so IDs are exploded in chunks of this size.
_IDS_PER_CHUNK = 12


def build_token_table(spark: SparkSession, ranks: Ranks) -> DataFrame:
    """Return an (id, bytes) row for each token in the vocabulary, which is limited to MAX_TOKENS entries."""
    validate_ranks(ranks)
    return spark.createDataFrame(
        pa.table({"id": pa.array(ranks.values(), pa.int32()), "bytes": list(ranks)})
    )


def decode_ids(encoded: DataFrame, ranks: Ranks) -> DataFrame:
    """Replace the `ids` column with its `decoded` bytes. Other columns are kept, except an existing `decoded` column.

    The result is binary because an ID sequence may end mid-character; use `make_valid_utf8` to convert it to text. Null
    and empty arrays decode to empty bytes, and null or unknown IDs decode to U+FFFD.

    The token table is broadcast, which avoids a shuffle and keeps each row's tokens contiguous and in order.
    """
    rows = encoded.select(
        F.struct(F.expr("* EXCEPT (ids)")).alias("row"),
        F.coalesce("ids", F.array()).alias("ids"),
    )
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("ids"), F.lit(1)), F.lit(_IDS_PER_CHUNK)
    )
    chunks = F.posexplode(
        F.transform(starts, lambda start: F.slice("ids", start, _IDS_PER_CHUNK))
    ).alias("position", "run")
    joined, byte_cols = rows.select("row", chunks), []
    tokens = materialize(build_token_table(encoded.sparkSession, ranks), "tokens")
    for i in range(_IDS_PER_CHUNK):
        lookup = F.broadcast(tokens.toDF(f"id{i}", f"bytes{i}"))
        joined = joined.join(lookup, F.get("run", i) == F.col(f"id{i}"), "left")
        byte_cols.append(
            F.when(
                F.size("run") > i, F.coalesce(f"bytes{i}", F.lit(_REPLACEMENT_BYTES))
            ).otherwise(F.lit(b""))
        )
    decoded_chunks = joined.select(
        F.when(F.col("position") == 0, F.col("row")).alias("row"),
        F.concat(*byte_cols).alias("bytes"),
    )
    decoded = decoded_chunks.mapInArrow(
        _concatenate_chunks,
        StructType([decoded_chunks.schema["row"]]).add("decoded", "binary"),
    )
    passthrough_cols = (
        name for name in rows.schema["row"].dataType.names if name.lower() != "decoded"
    )
    return decoded.select(
        *(F.col("row")[name].alias(name) for name in passthrough_cols), "decoded"
    )


def _concatenate_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate each row's decoded chunks, which may span batches. A non-null `row` marks a row's first chunk."""
    pending_row, pending_parts = None, []
    for batch in batches:
        data, offsets = flatten_bytes(batch["bytes"])
        row_starts = np.flatnonzero(batch["row"].is_valid())
        continuation, *row_bytes = (
            part.tobytes() for part in np.split(data, offsets[row_starts])
        )
        pending_parts.append(continuation)
        if row_bytes:
            rows = batch["row"].take(row_starts)
            if pending_row is None:
                yield _make_decoded_batch(rows[:-1], row_bytes[:-1])
            else:
                yield _make_decoded_batch(
                    pa.concat_arrays([pending_row, rows[:-1]]),
                    [b"".join(pending_parts), *row_bytes[:-1]],
                )
            pending_row = rows[-1:]
            pending_parts = row_bytes[-1:]
    if pending_row is not None:
        yield _make_decoded_batch(pending_row, [b"".join(pending_parts)])


def _make_decoded_batch(rows: pa.Array, contents: list[bytes]) -> pa.RecordBatch:
    return pa.record_batch({"row": rows, "decoded": pa.array(contents, pa.binary())})
