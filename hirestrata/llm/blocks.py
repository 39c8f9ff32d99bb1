"""Find the hashed text spans of each document that occur more than once in the corpus.

A corpus has a shingle or an anchor every few bytes, so one row per span would be many times larger than the text.
Instead, documents are grouped into blocks. Each block sends its distinct keys to hash buckets as packed arrays
(seven bytes per key), and each bucket responds with only the duplicate keys. A key found in most documents costs
one entry per block, which avoids skewed buckets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirestrata.llm.arrays import (
    lengths_to_offsets,
    run_start_mask,
    unflatten_bytes,
    flatten_bytes,
    find_run_offsets,
)
from hirestrata.llm.frames import Materializer
from hirestrata.scratch import staging

BLOCK_BYTES = 8 << 20
PAGE_BYTES = 4096
_ROW_BYTES = 64
_PARTITION_BYTES = 1 << 40


class HashedSpans(NamedTuple):
    """Hashed spans of a batch of texts: each span's key, row index, and start and end offsets within its text."""

    keys: np.ndarray
    rows: np.ndarray
    starts: np.ndarray | int = 0
    ends: np.ndarray | int = 0


class DuplicateKeys(NamedTuple):
    """Indices of the spans with a duplicate key, with each key's count and the first corpus page containing it.

    Equal keys always get equal results. Keys are truncated for the shuffle, so collisions cause a few false
    positives. Each block contributes at most 255 to a count.
    """

    pieces: np.ndarray
    counts: np.ndarray
    pages: np.ndarray


SpanExtractor = Callable[[np.ndarray, np.ndarray], HashedSpans]


@dataclass(frozen=True)
class Blocks:
    """Materialized `rows` with a `text` and a unique `address`. Adjacent addresses form blocks of bounded size."""

    rows: DataFrame
    block_bytes: int

    @classmethod
    def of(
        cls, df: DataFrame, materializer: Materializer, block_bytes: int = BLOCK_BYTES
    ) -> Blocks:
        """Assign each row an address without a shuffle, and materialize the result to keep the addresses stable."""
        row_size = (
            F.coalesce(F.octet_length("text").cast("long"), F.lit(0)) + _ROW_BYTES
        )
        offset = F.arrow_udf(_exclusive_prefix_sums, "long").asNondeterministic()(
            row_size
        )
        address = F.spark_partition_id().cast("long") * _PARTITION_BYTES + offset
        return cls(materializer(df.withColumn("address", address)), block_bytes)

    def block_of(self, address_col: str) -> Column:
        """Return the id of the block that contains each address."""
        return F.expr(f"{address_col} DIV {self.block_bytes}").alias("block")

    def beside(
        self,
        other: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup the documents with `other` by `block` and apply `func` to each pair of groups."""
        documents = self.rows.select(
            self.block_of("address"), "address", "doc_id", "text"
        )
        return (
            documents.groupBy("block")
            .cogroup(other.groupBy("block"))
            .applyInArrow(func, schema)
        )

    def with_repeats(
        self,
        extract_spans: SpanExtractor,
        func: Callable[[pa.Table, HashedSpans, DuplicateKeys], pa.Table],
        schema: str,
        materializer: Materializer,
    ) -> DataFrame:
        """Apply `func` to each block's documents, extracted spans and duplicate keys, and materialize the result."""
        spark = self.rows.sparkSession
        num_blocks = self.rows.select(self.block_of("address")).distinct().count()
        num_buckets = max(
            num_blocks, int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
        block_bytes = self.block_bytes

        def generate_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start, end in pairwise(
                    find_run_offsets(
                        run_start_mask(batch["address"].to_numpy() // block_bytes)
                    )
                ):
                    yield _build_lookup_requests(
                        batch[start:end], extract_spans, num_buckets, block_bytes
                    )

        def process_block(documents: pa.Table, responses: pa.Table) -> pa.Table:
            spans = extract_spans(*flatten_bytes(documents["text"]))
            return func(
                documents,
                spans,
                _lookup_duplicates(_compact_keys(spans.keys, num_buckets), responses),
            )

        message_schema = (
            "block long, bucket long, tags binary, counts binary, pages binary"
        )
        requests = self.rows.select("address", "text").mapInArrow(
            generate_requests, message_schema
        )
        with staging(spark) as stage:
            responses = stage(
                requests.groupBy("bucket").applyInArrow(
                    _build_lookup_responses, message_schema
                )
            )
            return materializer(self.beside(responses, process_block, schema))


def _exclusive_prefix_sums(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    total = 0
    for sizes in batches:
        offsets = total + lengths_to_offsets(sizes.to_numpy())
        total = offsets[-1]
        yield pa.array(offsets[:-1])


def _compact_keys(keys: np.ndarray, num_buckets: int) -> np.ndarray:
    """Pack each key's bucket id into the upper 32 bits and its hash tag into the lower 32 bits."""
    return ((keys >> 32) * np.uint64(num_buckets) >> 32 << 32) | keys.astype(np.uint32)


def _build_lookup_requests(
    documents: pa.RecordBatch,
    extract_spans: SpanExtractor,
    num_buckets: int,
    block_bytes: int,
) -> pa.RecordBatch:
    """Pack the distinct keys of documents from a single block into one request per bucket."""
    spans = extract_spans(*flatten_bytes(documents["text"]))
    block_ids, doc_offsets = np.divmod(documents["address"].to_numpy(), block_bytes)
    pages = ((doc_offsets[spans.rows] + spans.starts) // PAGE_BYTES).astype(np.uint16)
    keys = _compact_keys(spans.keys, num_buckets)
    order = np.argsort(keys)
    keys = keys[order]
    key_offsets = find_run_offsets(run_start_mask(keys))
    keys = keys[key_offsets[:-1]]
    bucket_offsets = find_run_offsets(run_start_mask(keys >> 32))
    return pa.record_batch(
        {
            "block": np.full(len(bucket_offsets) - 1, block_ids[0]),
            "bucket": (keys[bucket_offsets[:-1]] >> 32).astype(np.int64),
            "tags": unflatten_bytes(keys.astype(np.uint32), bucket_offsets),
            "counts": unflatten_bytes(
                np.minimum(np.diff(key_offsets), 255).astype(np.uint8), bucket_offsets
            ),
            "pages": unflatten_bytes(
                np.minimum.reduceat(pages[order], key_offsets[:-1]), bucket_offsets
            ),
        }
    )


def _build_lookup_responses(questions: pa.Table) -> pa.Table:
    """Pack the duplicate keys of a single bucket into one response per requesting block."""
    tags, block_ids = _unpack_tags(questions, "block")
    encoded = pa.array(tags).dictionary_encode()
    codes = encoded.indices.to_numpy()
    counts = np.bincount(codes, _unpack(questions, "counts", np.uint8)).astype(
        np.float32
    )
    duplicate_indices = np.flatnonzero(counts[codes] > 1)
    codes = codes[duplicate_indices]
    block_ids = block_ids[duplicate_indices]
    first_pages = np.full(len(counts), np.iinfo(np.int64).max)
    np.minimum.at(
        first_pages,
        codes,
        block_ids << 16 | _unpack(questions, "pages", np.uint16)[duplicate_indices],
    )
    block_offsets = find_run_offsets(run_start_mask(block_ids))
    return pa.table(
        {
            "block": block_ids[block_offsets[:-1]],
            "bucket": np.full(len(block_offsets) - 1, questions["bucket"][0].as_py()),
            "tags": unflatten_bytes(tags[duplicate_indices], block_offsets),
            "counts": unflatten_bytes(counts[codes], block_offsets),
            "pages": unflatten_bytes(first_pages[codes], block_offsets),
        }
    )


def _lookup_duplicates(keys: np.ndarray, responses: pa.Table) -> DuplicateKeys:
    tags, bucket_ids = _unpack_tags(responses, "bucket")
    positions = (
        pc.index_in(keys, pa.array(bucket_ids.astype(np.uint64) << 32 | tags))
        .fill_null(-1)
        .to_numpy()
    )
    matched = np.flatnonzero(positions >= 0)
    counts = _unpack(responses, "counts", np.float32)
    pages = _unpack(responses, "pages", np.int64)
    return DuplicateKeys(matched, counts[positions[matched]], pages[positions[matched]])


def _unpack(messages: pa.Table, column: str, dtype: type) -> np.ndarray:
    return flatten_bytes(messages[column])[0].view(dtype)


def _unpack_tags(messages: pa.Table, id_col: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened tags and, for each tag, the `id_col` value of its message."""
    data, offsets = flatten_bytes(messages["tags"])
    return data.view(np.uint32), np.repeat(
        messages[id_col].to_numpy(), np.diff(offsets) // 4
    )
