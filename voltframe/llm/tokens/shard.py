"""Token shard file format. All numbers are little-endian.

    magic              8 bytes
    blocks             `block_tokens` bit-packed token ids each; the last block may be shorter
    block offsets      int64, the file offset of each block, plus the end offset of the last block
    block checksums    uint32, the CRC-32 of each block's bytes
    token offsets      int64, the starting token offset of each document, plus the total token count
    document ids       int64, 0 for a null id
    null flags         one byte per document, 1 for a null id
    trailer            bits per token id, tokens per block, number of blocks, number of documents, magic

The index follows the data, so a shard is written in a single pass. Any token range can be read with one seek.
"""

from __future__ import annotations

import struct
import zlib
from typing import BinaryIO

import numpy as np
import pyarrow as pa

from voltframe.llm.common.arrays import sizes_to_offsets
from voltframe.llm.tokens.packing import pack, unpack

MAGIC = b"VFTOKEN1"
_TRAILER_FORMAT = "<IIQQ8s"
_TRAILER_BYTES = struct.calcsize(_TRAILER_FORMAT)


class ShardWriter:
    """Appends documents to a stream, buffering at most one block of token ids between calls."""

    def __init__(self, stream: BinaryIO, width: int, block_tokens: int) -> None:
        self.n_documents = self.n_tokens = 0
        self._stream = stream
        self._width = width
        self._block_tokens = block_tokens
        self._pending = np.empty(0, np.uint32)
        self._block_offsets = [len(MAGIC)]
        self._checksums = []
        self._doc_ids, self._lengths = [], []
        stream.write(MAGIC)

    def add(
        self, doc_ids: pa.Array, lengths: np.ndarray, token_ids: np.ndarray
    ) -> None:
        """Append documents, given their token counts and flattened token ids."""
        self._doc_ids.append(doc_ids)
        self._lengths.append(lengths)
        self.n_documents += len(doc_ids)
        self.n_tokens += len(token_ids)
        self._pending = np.concatenate([self._pending, token_ids])
        while len(self._pending) >= self._block_tokens:
            self._write_block()

    def finish(self) -> None:
        """Flush the last block, then write the index and trailer."""
        if len(self._pending):
            self._write_block()
        doc_ids = pa.concat_arrays(self._doc_ids)
        index = (
            np.array(self._block_offsets, "<i8"),
            np.array(self._checksums, "<u4"),
            sizes_to_offsets(np.concatenate(self._lengths)).astype("<i8"),
            doc_ids.fill_null(0).to_numpy().astype("<i8"),
            doc_ids.is_null().to_numpy(zero_copy_only=False),
        )
        for section in index:
            self._stream.write(section.tobytes())
        trailer_fields = (
            self._width,
            self._block_tokens,
            len(self._checksums),
            len(doc_ids),
        )
        self._stream.write(struct.pack(_TRAILER_FORMAT, *trailer_fields, MAGIC))

    def _write_block(self) -> None:
        packed = pack(self._pending[: self._block_tokens], self._width)
        self._pending = self._pending[self._block_tokens :]
        self._stream.write(packed)
        self._block_offsets.append(self._block_offsets[-1] + len(packed))
        self._checksums.append(zlib.crc32(packed))


class ShardReader:
    """Random-access shard reader for any seekable binary file. Needs no Spark, so it can be used in a training loop."""

    def __init__(self, file: BinaryIO) -> None:
        self._file = file
        trailer_offset = file.seek(0, 2) - _TRAILER_BYTES
        file.seek(max(trailer_offset, 0))
        trailer = file.read(_TRAILER_BYTES)
        if trailer_offset < 0 or not trailer.endswith(MAGIC):
            raise ValueError("not a complete token shard")
        self.width, self._block_tokens, n_blocks, n_documents, _ = struct.unpack(
            _TRAILER_FORMAT, trailer
        )
        layout = [
            ("<i8", n_blocks + 1),
            ("<u4", n_blocks),
            ("<i8", n_documents + 1),
            ("<i8", n_documents),
            ("?", n_documents),
        ]
        section_sizes = [np.dtype(dtype).itemsize * count for dtype, count in layout]
        file.seek(trailer_offset - sum(section_sizes))
        index = [
            np.frombuffer(file.read(size), dtype)
            for (dtype, _), size in zip(layout, section_sizes)
        ]
        self._block_offsets, self._checksums, self.token_offsets, doc_ids, null_mask = (
            index
        )
        self.doc_ids = pa.array(doc_ids, mask=null_mask)

    def document(self, doc_index: int) -> np.ndarray:
        """Return the token ids of the document at the given zero-based index in the shard."""
        return self.tokens(
            self.token_offsets[doc_index], self.token_offsets[doc_index + 1]
        )

    def tokens(self, start: int, end: int) -> np.ndarray:
        """Return the token ids in [start, end). Only the blocks covering the range are read and checksum-verified."""
        total_tokens = int(self.token_offsets[-1])
        block_tokens = self._block_tokens
        if not 0 <= start <= end <= total_tokens:
            raise IndexError(
                f"ids {start} to {end} are not within the shard's {total_tokens}"
            )
        first_block = start // block_tokens
        self._file.seek(int(self._block_offsets[first_block]))
        chunks = [np.empty(0, np.uint32)]
        for block in range(first_block, (end + block_tokens - 1) // block_tokens):
            packed = self._file.read(
                int(self._block_offsets[block + 1] - self._block_offsets[block])
            )
            if zlib.crc32(packed) != self._checksums[block]:
                raise ValueError(f"block {block} of a token shard is damaged")
            chunks.append(
                unpack(
                    packed,
                    self.width,
                    min(block_tokens, total_tokens - block * block_tokens),
                )
            )
        return np.concatenate(chunks)[
            start - first_block * block_tokens : end - first_block * block_tokens
        ]
