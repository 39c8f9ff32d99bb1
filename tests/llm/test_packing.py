"""Test that sequence packing round-trips the tokenizer's token IDs exactly."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from hirestrata.llm import queries
from hirestrata.llm.packing import pack_sequences, write_buckets
from hirestrata.llm.token_ids import Encoder
from tests.compare import assert_same_rows
from tests.llm.corpora import generate_text, table, with_conflicting_columns


def get_tokenizer_path(filename=queries.TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def encode_texts(texts, tokenizer_file=queries.TOKENIZER_FILE):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_file))
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_per_word_encoding_matches_reference_tokenizer(name):
    rng = random.Random(9)
    fragments = [
        *"     \n\n\t\r\x1c\x85  　'sat1.é猫🙂€<\0",
        "'ll",
        "the",
        "<|endoftext|>",
    ]
    encoder = Encoder(get_tokenizer_path(name))
    for _ in range(3):
        texts = [
            None,
            "",
            *(
                "".join(rng.choices(fragments, k=rng.randrange(40)))
                for _ in range(1500)
            ),
        ]
        token_ids, offsets = encoder.encode(pa.array(texts))
        assert [
            doc_tokens.tolist() for doc_tokens in np.split(token_ids, offsets[1:-1])
        ] == encode_texts(texts, name)


def test_splits_documents_into_power_of_two_chunks(spark, tmp_path):
    rng = random.Random(10)
    texts = [
        None,
        "",
        generate_text(rng, 40_000),
        *(generate_text(rng, rng.randrange(90)) for _ in range(60)),
    ]
    documents_df = with_conflicting_columns(table(spark, enumerate(texts)))
    sequences_df = pack_sequences(
        documents_df, get_tokenizer_path(), end_id=1, longest=64
    )
    chunks = sorted(sequences_df.collect(), key=lambda chunk: chunk.sequence_id)
    assert [chunk.sequence_id for chunk in chunks] == list(range(len(chunks)))
    assert [chunk.length for chunk in chunks] == sorted(
        (chunk.length for chunk in chunks), reverse=True
    )
    assert all(
        length * count <= 64
        for (length, _), count in Counter(
            (chunk.length, chunk.batch) for chunk in chunks
        ).items()
    )

    reconstructed = defaultdict(list)
    lengths = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        assert chunk.start == len(
            reconstructed[chunk.doc_id]
        ) and chunk.ids_crc32 == zlib.crc32(chunk.token_ids)
        reconstructed[chunk.doc_id] += np.frombuffer(chunk.token_ids, "<u4").tolist()
        lengths[chunk.doc_id].append(chunk.length)
    for doc_id, token_ids in enumerate(encode_texts(texts)):
        num_tokens = len(token_ids) + 1
        assert reconstructed[doc_id] == [*token_ids, 1]
        assert lengths[doc_id] == [64] * (num_tokens // 64) + [
            size for size in (32, 16, 8, 4, 2, 1) if num_tokens & size
        ]

    assert_same_rows(
        pack_sequences(
            documents_df.repartition(5), get_tokenizer_path(), end_id=1, longest=64
        ),
        chunks,
    )
    write_buckets(sequences_df, str(tmp_path / "buckets"))
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "buckets")).select(*sequences_df.columns),
        chunks,
    )


def test_packs_all_rows_with_duplicate_or_null_doc_ids(spark):
    chunks = pack_sequences(
        table(spark, [(1, "a b")] * 40 + [(None, "")]), get_tokenizer_path(), end_id=1
    ).collect()
    assert Counter(chunk[:3] for chunk in chunks) == {
        (1, 0, 2): 40,
        (1, 2, 1): 40,
        (None, 0, 1): 1,
    }
    assert sorted(chunk.sequence_id for chunk in chunks) == list(range(81))


def test_handles_empty_table_and_rejects_invalid_max_length(spark):
    assert pack_sequences(table(spark, []), get_tokenizer_path(), end_id=1).isEmpty()
    with pytest.raises(ValueError, match="power of two"):
        pack_sequences(table(spark, []), get_tokenizer_path(), end_id=1, longest=100)


def test_query_packs_each_sample_token_exactly_once(spark, sample_dir):
    texts = dict(
        queries.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    tokens_by_doc = {
        doc_id: np.array([*token_ids, 1], "<u4")
        for doc_id, token_ids in zip(texts, encode_texts(texts.values()))
    }
    packed_counts = Counter()
    for chunk in queries.packed_pieces(spark, sample_dir).orderBy("start").collect():
        assert (chunk.start, chunk.offset, chunk.doc_tokens) == (
            packed_counts[chunk.doc_id],
            0,
            len(tokens_by_doc[chunk.doc_id]),
        )
        assert chunk.ids_crc32 == zlib.crc32(
            tokens_by_doc[chunk.doc_id][chunk.start : chunk.start + chunk.length]
        )
        packed_counts[chunk.doc_id] += chunk.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
