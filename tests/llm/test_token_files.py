"""Token IDs match the reference tokenizer and round-trip through the block format."""

import json
import zlib
from functools import cache
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from loadlens.llm.batches import sizes_to_offsets
from loadlens.llm.pfor import BLOCK_SIZE, decode_blocks, encode_blocks
from loadlens.llm.presets import BYTE_TOKENIZER, WORD_TOKENIZER
from loadlens.llm.queries import token_file_index
from loadlens.llm.token_files import ShardReader, read_token_files, write_token_files
from loadlens.llm.tokenizing import ID, Encoder, vocabulary_file
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text, read_table_rows
from tests.reading import rows

FRAGMENTS = [*" \n\t\r.,!'s1aZé́  Σд<|", "'ll", "  ", "<|endoftext|>", "the"]


@cache
def tokenizer(name=BYTE_TOKENIZER):
    return Tokenizer.from_file(vocabulary_file(name))


@cache
def encoder(name):
    return Encoder(tokenizer(name).to_str(), 7)


def get_reference_token_ids(text, eos_id=0, name=BYTE_TOKENIZER):
    return [*tokenizer(name).encode(text or "", add_special_tokens=False).ids, eos_id]


def encode_to_id_lists(text_encoder, texts):
    ids, offsets = text_encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text() | st.none())
)
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    assert encode_to_id_lists(encoder(name), texts) == [
        get_reference_token_ids(text, 7, name) for text in texts
    ]


def test_prepend_normalizer_falls_back_to_full_text_encoding():
    config = json.loads(tokenizer().to_str()) | {
        "normalizer": {"type": "Prepend", "prepend": "#"}
    }
    texts = ["one two, three", "four"]
    assert encode_to_id_lists(Encoder(json.dumps(config), 0), texts) == [
        get_reference_token_ids(f"#{text}") for text in texts
    ]


@pytest.mark.parametrize("percentiles", [[0], [50], [90], [100], [0, 50, 90, 100]])
def test_blocks_of_every_bit_width_round_trip(percentiles):
    rng = np.random.default_rng(percentiles)
    bits = np.minimum(np.arange(33)[:, None], rng.integers(0, 60, (33, BLOCK_SIZE)))
    values = np.vstack(
        [rng.integers(0, 1 << bits), np.full(BLOCK_SIZE, 2**32 - 1)]
    ).astype(np.uint32)
    values[::3, 5] = 2**32 - 1
    data, sizes = encode_blocks(values, percentiles)
    offsets = sizes_to_offsets(sizes)
    assert decode_blocks(data, offsets[:-1]).tolist() == values.ravel().tolist()
    for block, (start, end) in zip(values, pairwise(offsets), strict=True):
        assert decode_blocks(data[start:end], np.array([0])).tolist() == block.tolist()


def test_outlier_is_stored_as_exception_without_increasing_bit_width():
    values = (1000 + np.arange(BLOCK_SIZE) % 8).astype(np.uint32)
    values[9] = 1001 + (5 << 3)
    data, _ = encode_blocks(values, [90])
    assert bytes(data[:7]) == (1000).to_bytes(4, "little") + bytes([3, 1, 3])
    assert data[7 + 3 * 16 :].tolist() == [9, 0x80, 0, 0x80]


def test_any_exception_count_round_trips_with_smaller_encoding():
    rng = np.random.default_rng(0)
    counts = np.arange(BLOCK_SIZE)
    values = rng.permuted(np.arange(BLOCK_SIZE) < counts[:, None], axis=1).astype(
        np.uint32
    )
    data, sizes = encode_blocks(values, [0])
    assert sizes.tolist() == [7 + min(count, 16) + -(-count // 8) for count in counts]
    assert (
        decode_blocks(data, sizes_to_offsets(sizes)[:-1]).tolist()
        == values.ravel().tolist()
    )


def test_blocks_use_best_percentile_and_average_under_16_bits_per_token(fleet_dir):
    ids, _ = encoder(BYTE_TOKENIZER).encode(
        pa.array(doc["text"] for doc in read_table_rows(fleet_dir, "documents"))
    )
    ids, percentiles = ids[: len(ids) // BLOCK_SIZE * BLOCK_SIZE], [50, 75, 90, 100]
    data, sizes = encode_blocks(ids, percentiles)
    sizes_by_percentile = [
        encode_blocks(ids, [percentile])[1] for percentile in percentiles
    ]
    assert sizes.tolist() == np.min(sizes_by_percentile, axis=0).tolist()
    assert len(data) == sizes.sum() < 1.8 * len(ids)


def test_edge_case_rows_round_trip_in_order_with_offsets(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 800_000), "twice", "twice"]
    corpus = list(
        zip([None, -5, *range(len(texts) - 4), 2**62, 2**62], texts, strict=True)
    )
    vocab_path = vocabulary_file(BYTE_TOKENIZER)
    manifest = write_token_files(
        documents(spark, reversed(corpus)), str(tmp_path), vocab_path, 0
    )
    expected = [np.array(get_reference_token_ids(text), "<u4") for text in texts]
    offsets = accumulate(map(len, expected), initial=0)
    assert rows(read_token_files(spark, str(tmp_path))) == [
        (doc_id, start, len(ids), ids.tobytes())
        for (doc_id, _), start, ids in zip(corpus, offsets, expected, strict=False)
    ]
    largest_shard = max(manifest, key=lambda entry: entry["tokens"])
    assert (
        len(manifest) > 1
        and largest_shard["bytes"] < 0.55 * ID.itemsize * largest_shard["tokens"]
    )
    with pa.OSFile(str(tmp_path / largest_shard["file"])) as file:
        expected_slice = np.concatenate(expected)[largest_shard["start"] :][
            70_001:70_300
        ]
        assert (
            ShardReader(file).tokens(70_001, 70_300).tolist() == expected_slice.tolist()
        )


def test_large_partition_is_split_into_size_limited_shards(spark, tmp_path):
    texts = [generate_text(i, 5000 if i == 30 else 100) for i in range(60)]
    docs_df = documents(spark, enumerate(texts))
    vocab_path = vocabulary_file(BYTE_TOKENIZER)
    manifest = write_token_files(
        docs_df, str(tmp_path), vocab_path, 0, tasks=1, shard_text_bytes=1500
    )
    assert len(manifest) > 10 and max(entry["documents"] for entry in manifest) < 6
    expected = [np.array(get_reference_token_ids(text), ID) for text in texts]
    offsets = accumulate(map(len, expected), initial=0)
    assert rows(read_token_files(spark, str(tmp_path)).select("start", "ids")) == [
        (start, ids.tobytes()) for start, ids in zip(offsets, expected, strict=False)
    ]


def test_writes_empty_corpus_and_rejects_overwrite(spark, tmp_path):
    args = (documents(spark, []), str(tmp_path), vocabulary_file(BYTE_TOKENIZER), 0)
    assert write_token_files(*args) == []
    assert rows(read_token_files(spark, str(tmp_path))) == []
    with pytest.raises(FileExistsError):
        write_token_files(*args)


def test_rejects_truncated_shard():
    with pytest.raises(ValueError, match="not a whole shard"):
        ShardReader(pa.BufferReader(bytes(100)))


def test_corpus_index_matches_reference_tokenizer(spark, fleet_dir):
    docs = sorted(
        (doc["doc_id"], get_reference_token_ids(doc["text"]))
        for doc in read_table_rows(fleet_dir, "documents")
    )
    offsets = accumulate((len(ids) for _, ids in docs), initial=0)
    assert rows(token_file_index(spark, fleet_dir)) == [
        (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for (doc_id, ids), start in zip(docs, offsets, strict=False)
    ]
