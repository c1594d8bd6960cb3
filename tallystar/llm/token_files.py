"""Read and write a tokenized corpus as random-access binary files.

A folder contains one ``.pfor`` file per range of document ids, and a Parquet ``manifest`` that
lists them in order. Each file contains, all little-endian: the :mod:`tallystar.llm.pfor` blocks;
the byte offset of each block, plus the end offset of the last; the id and token count of each
document; and a trailer with the block and document counts.
"""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, pairwise
from pathlib import Path
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallystar.filesystem import StoragePath
from tallystar.llm.arrays import RaggedArray, find_run_starts
from tallystar.llm.batches import BatchColumns, map_batches, slice_text_batches
from tallystar.llm.files import (
    create_part_file,
    open_file,
    read_manifest,
    write_manifest,
)
from tallystar.llm.pfor import BLOCK_LENGTH, pack_blocks, unpack_blocks
from tallystar.llm.tokenizing import make_text_encoder

MAGIC = b"TOKPFOR1"

_TRAILER_FORMAT = "<qq8s"
_TRAILER_BYTES = struct.calcsize(_TRAILER_FORMAT)
_MANIFEST_SCHEMA = (
    "shard int, file string, n_documents long, n_tokens long, n_bytes long"
)
_TOKENS_PER_READ = 1 << 18

# Length of the text prefix in the range key, which splits a hot id across files in text order.
_RANGE_KEY_BYTES = 64


def write_token_file(
    stream: BinaryIO,
    documents: Iterable[tuple[np.ndarray, RaggedArray]],
    percentile: int = 90,
) -> tuple[int, int]:
    """Write batches of (document ids, tokens) and return the document and token counts."""
    block_sizes = [np.zeros(1, np.int64)]
    doc_index = [np.empty((0, 2), np.int64)]

    def write_blocks(tokens: np.ndarray) -> None:
        if len(tokens):
            blocks = pack_blocks(tokens, percentile)
            stream.write(blocks.values)
            block_sizes.append(blocks.lengths)

    buffer = np.empty(0, np.uint32)
    for doc_ids, tokens in documents:
        doc_index.append(np.stack([doc_ids, tokens.lengths], axis=1))
        buffer = np.concatenate([buffer, tokens.values])
        full_blocks, buffer = np.split(
            buffer, [len(buffer) - len(buffer) % BLOCK_LENGTH]
        )
        write_blocks(full_blocks)
    write_blocks(buffer)

    block_starts = np.cumsum(np.concatenate(block_sizes))
    doc_index = np.concatenate(doc_index)
    stream.write(
        np.concatenate([block_starts, doc_index.ravel()]).astype("<i8").tobytes()
    )
    stream.write(
        struct.pack(_TRAILER_FORMAT, len(block_starts) - 1, len(doc_index), MAGIC)
    )
    return len(doc_index), int(doc_index[:, 1].sum())


class TokenFile:
    """Token file reader. Document ``doc_ids[i]`` spans tokens ``offsets[i]:offsets[i + 1]``."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        trailer_start = stream.seek(0, 2) - _TRAILER_BYTES
        trailer = self._read(max(trailer_start, 0), _TRAILER_BYTES)
        if trailer_start < 0 or not trailer.endswith(MAGIC):
            raise ValueError("not a complete token file")
        n_blocks, n_documents, _ = struct.unpack(_TRAILER_FORMAT, trailer)
        index_bytes = 8 * (n_blocks + 1 + 2 * n_documents)
        index = np.frombuffer(
            self._read(trailer_start - index_bytes, index_bytes), "<i8"
        )
        self._block_starts, doc_index = np.split(index, [n_blocks + 1])
        self.doc_ids = doc_index[::2].copy()
        self.offsets = np.concatenate([[0], np.cumsum(doc_index[1::2])])

    def _read(self, offset: int, n_bytes: int) -> bytes:
        self._stream.seek(offset)
        return self._stream.read(n_bytes)

    def tokens(self, start: int, end: int) -> np.ndarray:
        """Return a non-empty range of tokens, reading only the blocks that contain it."""
        first_block, offset = divmod(start, BLOCK_LENGTH)
        bounds = self._block_starts[first_block : (end - 1) // BLOCK_LENGTH + 2]
        packed = np.frombuffer(self._read(bounds[0], bounds[-1] - bounds[0]), np.uint8)
        return unpack_blocks(RaggedArray(packed, bounds - bounds[0]))[
            offset : offset + end - start
        ]


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    shards: int | None = None,
    percentile: int = 90,
) -> None:
    """Tokenize each ``text``, append ``end_id``, and write the token ids sorted by ``doc_id``.

    Null or empty text produces only ``end_id``, and long text is never truncated. Rows with
    duplicate ids are all written, sorted by text, because a data mix repeats documents on purpose.
    Rows with a null id are dropped, and other columns are ignored. Empty input produces an empty
    manifest. At most ``shards`` files are written, by default one per shuffle partition. A
    completed output folder is never overwritten.
    """
    spark = docs.sparkSession
    folder_uri = StoragePath(spark, folder).uri
    end_token = struct.pack("<I", end_id)
    # Workers cache broadcast values, so an encoder stored in one is reused across tasks.
    tokenizer_broadcast = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text("utf-8")}
    )

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[BatchColumns]:
        if (first_batch := next(batches, None)) is None:
            return
        if "encode" not in (worker_cache := tokenizer_broadcast.value):
            worker_cache["encode"] = make_text_encoder(worker_cache["definition"])
        chunks = slice_text_batches(chain([first_batch], batches))
        documents = (
            _encode_batch(chunk, worker_cache["encode"], end_token) for chunk in chunks
        )
        file_name, stream = create_part_file(folder_uri, ".pfor")
        with stream:
            counts = [*write_token_file(stream, documents, percentile), stream.tell()]
        yield [
            [value] for value in (TaskContext.get().partitionId(), file_name, *counts)
        ]

    text = F.coalesce(F.make_valid_utf8("text"), F.lit("")).cast("binary")
    shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_docs = (
        docs.select(F.col("doc_id").cast("long"), text.alias("text"))
        .where(F.col("doc_id").isNotNull())
        .repartitionByRange(shards, "doc_id", F.substring("text", 1, _RANGE_KEY_BYTES))
        .sortWithinPartitions("doc_id", "text")
    )
    write_manifest(map_batches(sorted_docs, write_shard, _MANIFEST_SCHEMA), folder_uri)
    tokenizer_broadcast.destroy()


def _encode_batch(
    batch: pa.RecordBatch, encode: Callable[[bytes], bytes], end_token: bytes
) -> tuple[np.ndarray, RaggedArray]:
    encoded = [encode(text) + end_token for text in batch["text"].to_pylist()]
    tokens = np.frombuffer(b"".join(encoded), "<u4")
    counts = [len(ids) // 4 for ids in encoded]
    return batch["doc_id"].to_numpy(), RaggedArray.from_lengths(tokens, counts)


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Read every document in a folder as ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's token offset within the corpus, and ``ids`` holds its tokens as
    little-endian uint32 values.
    """
    folder_uri = StoragePath(spark, folder).uri
    manifest = read_manifest(spark, folder_uri)
    # The unpartitioned window is safe because there is only one row per file.
    file_start = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    files = manifest.select("shard", "file", file_start.alias("start"))

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[BatchColumns]:
        for row in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_file(f"{folder_uri}/{row['file']}") as stream:
                yield from _read_documents(TokenFile(stream), row["start"])

    partitioned = files.repartitionById(max(manifest.count(), 1), "shard")
    return map_batches(
        partitioned, read_shards, "doc_id long, start long, n_tokens long, ids binary"
    )


def _read_documents(file: TokenFile, file_start: int) -> Iterator[BatchColumns]:
    batch_starts = find_run_starts(file.offsets[:-1] // _TOKENS_PER_READ)
    for start, end in pairwise([*batch_starts, len(file.doc_ids)]):
        offsets = file.offsets[start : end + 1]
        tokens = RaggedArray(file.tokens(offsets[0], offsets[-1]), offsets - offsets[0])
        yield file.doc_ids[start:end], file_start + offsets[
            :-1
        ], tokens.lengths, tokens.to_binary()
