"""Test that packing preserves tokens, wastes less than one sequence per pool and balances cost."""

import zlib
from collections import Counter, defaultdict

import numpy as np

from loadlens.llm.packing import PackingConfig, pack_sequences, place_pieces
from loadlens.llm.presets import WORD_TOKENIZER
from loadlens.llm.queries import packed_pieces
from loadlens.llm.tokenizing import vocabulary_file
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text, read_table_rows
from tests.llm.test_token_files import get_reference_token_ids
from tests.reading import get_query_plan, rows


def pack(spark, corpus, config):
    docs_df = documents(spark, corpus).coalesce(1)
    return rows(pack_sequences(docs_df, vocabulary_file(WORD_TOKENIZER), 1, config))


def test_assigns_piece_to_lowest_cost_sequence_with_capacity():
    # With pieces [6] and [4, 3] placed, the second sequence has more tokens but costs 25 vs. 36.
    placements = place_pieces(
        np.array([2, 3, 4, 6]), PackingConfig(10, linear=0, quadratic=1)
    )
    assert placements.tolist() == [
        [0, 3, 0, 6],
        [1, 2, 0, 4],
        [1, 1, 0, 3],
        [1, 0, 0, 2],
    ]


def test_splits_piece_that_does_not_fit_instead_of_adding_sequence():
    placements = place_pieces(np.array([7, 7, 26]), PackingConfig(10))
    shared_placements = [[0, 0, 0, 7], [0, 2, 20, 3], [1, 1, 0, 7], [1, 2, 23, 3]]
    assert placements.tolist() == [*shared_placements, [2, 2, 0, 10], [3, 2, 10, 10]]


def test_balances_costs_better_than_first_fit():
    config = PackingConfig()
    sizes = np.repeat([1024, 16], [100, 6400])
    sequence_ids, _, _, lengths = place_pieces(sizes, config).T
    first_fit_costs = np.bincount((sizes.cumsum() - 1) // 2048, config.cost(sizes))
    balanced_costs = np.bincount(sequence_ids, config.cost(lengths))
    assert len(balanced_costs) == len(first_fit_costs) and np.ptp(
        balanced_costs
    ) == 0 < np.ptp(first_fit_costs)


def test_packs_edge_case_rows_without_losing_tokens(spark):
    corpus = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(1, 30_000)]),
        (None, "no id"),
        *[(99, "twice")] * 2,
    ]
    sequences = pack(spark, corpus, PackingConfig(64, pad_id=9))
    token_counts = Counter()
    for _, n_tokens, _, ids, pieces in sequences:
        ids = np.frombuffer(ids, "<u4").tolist()
        offset = 0
        for piece in pieces:
            assert piece["offset"] == offset
            piece_tokens = ids[offset : (offset := offset + piece["length"])]
            token_counts.update(
                (piece["doc_id"], *pair)
                for pair in enumerate(piece_tokens, piece["start"])
            )
        assert offset == n_tokens <= 64 and set(ids[offset:]) <= {9}
    assert token_counts == Counter(
        (doc_id, *pair)
        for doc_id, text in corpus
        for pair in enumerate(get_reference_token_ids(text, 1, WORD_TOKENIZER))
    )
    assert (
        len({row[0] for row in sequences})
        == len(sequences)
        == -(-token_counts.total() // 64)
    )


def test_skips_padding_only_for_power_of_two_lengths(spark):
    assert pack(spark, [], PackingConfig(16)) == []
    for num_words, expected_length in ((3, 4), (4, 16)):
        [(_, n_tokens, _, ids, _)] = pack(
            spark, [(1, "a " * num_words)], PackingConfig(16)
        )
        assert (n_tokens, len(ids)) == (num_words + 1, 4 * expected_length)


def test_corpus_pieces_cover_documents_and_sequences_without_gaps_or_overlaps(
    spark, fleet_dir
):
    docs = read_table_rows(fleet_dir, "documents")
    tokens_by_doc = {
        doc["doc_id"]: np.array(
            get_reference_token_ids(doc["text"], 1, WORD_TOKENIZER), "<u4"
        )
        for doc in docs
    }
    pieces_df = packed_pieces(spark, fleet_dir)
    packed_counts = Counter()
    positions_by_sequence = defaultdict(list)
    for doc_id, start, length, checksum, doc_tokens, sequence_id, offset in rows(
        pieces_df
    ):
        assert (start, doc_tokens) == (
            packed_counts[doc_id],
            len(tokens_by_doc[doc_id]),
        )
        assert checksum == zlib.crc32(tokens_by_doc[doc_id][start : start + length])
        packed_counts[doc_id] += length
        positions_by_sequence[sequence_id] += range(offset, offset + length)
    assert packed_counts == {
        doc_id: len(tokens) for doc_id, tokens in tokens_by_doc.items()
    }
    assert all(
        sorted(positions) == list(range(len(positions))) and len(positions) <= 2048
        for positions in positions_by_sequence.values()
    )
    assert packed_counts.total() > 0.99 * 2048 * len(positions_by_sequence)
    assert "Exchange" not in get_query_plan(pieces_df)
