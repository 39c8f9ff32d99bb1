"""Build training sequences by power-of-two decomposition (Pouransari et al., NeurIPS 2024).

Each document is split into maximum-length chunks, and the remainder into powers of two: 5,000 tokens become
2048 + 2048 + 512 + 256 + 128 + 8. Each chunk is a separate sequence, and sequences are bucketed by length.
A batch sampled from one bucket needs no padding and has no cross-document attention.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirestrata.llm.arrays import (
    split_batches_by_size,
    lengths_to_offsets,
    unflatten_bytes,
    concat_ranges,
)
from hirestrata.llm.frames import broadcast_model
from hirestrata.llm.token_ids import Encoder
from hirestrata.scratch import materialize

SEQUENCE_TOKENS = 2048
_SLICE_BITS = 12


def pack_sequences(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    longest: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Tokenize each document's full `text`, append `end_id` and return one row per chunk.

    Each chunk has `doc_id`, its `start` and `length` within the document's `doc_tokens` tokens, its `token_ids` as
    little-endian 32-bit integers, and their checksum `ids_crc32`. `sequence_id` numbers the chunks from 0, longest
    bucket first and in deterministic pseudorandom order within each. `batch` indexes runs of `longest` tokens per bucket.

    A null or empty text produces only `end_id`. Rows with null or duplicate ids are packed too. Only `doc_id` and
    `text` are read, and empty input returns no rows. The vocabulary file is read on the driver.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("The longest sequence must be a power of two.")
    encoder = broadcast_model(documents, Encoder(tokenizer_path))

    def tokenize_and_chunk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "text"):
            token_ids, offsets = encoder.value.encode(batch["text"])
            yield _split_into_chunks(
                batch["doc_id"],
                np.insert(token_ids, offsets[1:], end_id),
                np.diff(offsets) + 1,
                longest,
            )

    texts = documents.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    chunks = texts.mapInArrow(
        tokenize_and_chunk,
        "doc_id long, copy long, start long, length long, doc_tokens long, token_ids binary",
    )
    return _assign_sequence_ids(
        materialize(chunks.withColumn("ids_crc32", F.crc32("token_ids"))), longest
    )


def write_buckets(sequences: DataFrame, output_dir: str) -> None:
    """Write sequences to a new Parquet directory partitioned by `length`, with each file sorted by `sequence_id`."""
    sequences.sortWithinPartitions("length", "sequence_id").write.partitionBy(
        "length"
    ).parquet(output_dir)


def _split_into_chunks(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_lengths: np.ndarray, longest: int
) -> pa.RecordBatch:
    """Split tokenized documents into power-of-two chunks. `copy` distinguishes rows with the same `doc_id`."""
    chunk_sizes = longest >> np.arange(longest.bit_length())
    chunk_counts = doc_lengths[:, None] // chunk_sizes
    chunk_counts[:, 1:] %= 2
    lengths = np.repeat(np.tile(chunk_sizes, len(doc_lengths)), chunk_counts.ravel())
    rows = np.repeat(np.arange(len(doc_lengths)), chunk_counts.sum(axis=1))
    offsets = lengths_to_offsets(lengths)
    codes = doc_ids.dictionary_encode("encode").indices.to_numpy()
    copy_indices = np.empty(len(codes), np.int64)
    copy_indices[np.argsort(codes, kind="stable")] = concat_ranges(
        0, np.bincount(codes)
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(rows),
            "copy": copy_indices[rows],
            "start": offsets[:-1] - lengths_to_offsets(doc_lengths)[rows],
            "length": lengths,
            "doc_tokens": doc_lengths[rows],
            "token_ids": unflatten_bytes(token_ids.astype("<u4", copy=False), offsets),
        }
    )


def _assign_sequence_ids(chunks: DataFrame, longest: int) -> DataFrame:
    """Assign sequence and batch ids. Each bucket is hash-partitioned into slices to avoid skew from large buckets."""
    sliced = chunks.withColumn(
        "draw", F.xxhash64("doc_id", "copy", "start", "ids_crc32")
    )
    sliced = sliced.withColumn("slice", F.shiftright("draw", 64 - _SLICE_BITS))
    # At most one row per bucket and slice, regardless of corpus size.
    slice_offsets = sliced.groupBy("length", "slice").count()
    slice_offsets = slice_offsets.selectExpr(
        "*", "sum(count) OVER (ORDER BY length DESC, slice) - count AS before"
    ).selectExpr(
        "length",
        "slice",
        "before",
        "min(before) OVER (PARTITION BY length) AS bucket_start",
    )
    index_in_slice = (
        F.row_number().over(
            Window.partitionBy("length", "slice").orderBy("draw", "doc_id", "start")
        )
        - 1
    )
    numbered = sliced.join(F.broadcast(slice_offsets), ["length", "slice"]).withColumn(
        "sequence_id", F.col("before") + index_in_slice
    )
    batch = F.expr(f"(sequence_id - bucket_start) * length DIV {longest}").alias(
        "batch"
    )
    return numbered.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        batch,
        "token_ids",
    )
