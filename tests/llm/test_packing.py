"""Sequence packing tests. All prompts and answers are synthetic."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kerbline.llm import jobs
from kerbline.llm.packing import (
    SequenceLimits,
    Piece,
    assemble_sequences,
    fill_sequences,
    pack_examples,
)
from kerbline.llm.tokenizing import resolve_tokenizer_path
from tests.builders import make_df, read_stored_rows
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    random_text,
    assert_same_rows,
)


@pytest.fixture(scope="module")
def tokenizer_file():
    return resolve_tokenizer_path("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def encode(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def decode_token_ids(row):
    return np.frombuffer(row.ids, "<u4").tolist()


def validate_and_collect_sequences(pieces, limits):
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sum(
            previous.length for previous in sequences[piece.sequence_id]
        )
        assert 0 < piece.length <= limits.tokens - piece.offset
        sequences[piece.sequence_id].append(piece)
    assert max(map(len, sequences.values())) <= limits.segments
    return list(sequences.values())


@pytest.mark.parametrize("max_gap", [None, 0])
def test_packs_each_token_of_edge_case_rows_exactly_once(
    spark, tokenizer_file, encode, max_gap
):
    rng = random.Random(1)
    limits = SequenceLimits(tokens=64, segments=5, loss_tokens=64)
    rows = make_edge_case_rows(
        [
            random_text(rng, 20_000),
            *(random_text(rng, rng.randrange(60)) for _ in range(90)),
        ]
    )
    docs = documents(spark, rows).withColumns(
        dict.fromkeys(["pool", "draw", "prompt", "start"], F.lit("other"))
    )
    pieces, repartitioned_pieces = (
        pack_examples(
            df, tokenizer_file, 7, limits, max_gap=max_gap, pool_examples=40
        ).collect()
        for df in (docs, docs.repartition(5))
    )
    validate_and_collect_sequences(pieces, limits)
    assert_same_rows(repartitioned_pieces, pieces)
    tokenized_docs = [(doc_id, [*encode(text), 7]) for doc_id, text in rows]
    assert_same_rows(
        [
            (piece.doc_id, piece.doc_tokens, *indexed_token)
            for piece in pieces
            for indexed_token in enumerate(decode_token_ids(piece), piece.start)
        ],
        [
            (doc_id, len(ids), *indexed_token)
            for doc_id, ids in tokenized_docs
            for indexed_token in enumerate(ids)
        ],
    )


def test_instruction_packing_respects_limits_and_splits_only_oversized_examples(
    spark, tokenizer_file, encode
):
    rng = random.Random(2)
    limits = SequenceLimits(tokens=256, segments=4, loss_tokens=96)
    rows = [
        (
            n,
            random_text(rng, rng.randrange(50)),
            random_text(rng, rng.choice([1, 5, 20, 50])),
        )
        for n in range(300)
    ]
    examples = make_df(spark, rows, "doc_id long, question string, text string")
    pieces = pack_examples(
        examples, tokenizer_file, 0, limits, prompt="question"
    ).collect()
    sequences = validate_and_collect_sequences(pieces, limits)
    assert (
        max(sum(piece.loss_tokens for piece in sequence) for sequence in sequences)
        <= 96
    )
    loss_token_counts = [len(encode(answer)) + 1 for *_, answer in rows]
    for doc_id, n_loss_tokens in enumerate(loss_token_counts):
        doc_pieces = [piece for piece in pieces if piece.doc_id == doc_id]
        assert sum(piece.loss_tokens for piece in doc_pieces) == n_loss_tokens
        assert (len(doc_pieces) == 1) == (
            n_loss_tokens <= 96 and doc_pieces[0].doc_tokens <= 256
        )
    # Lower bound: a piece at the loss-token limit needs its own sequence; the rest pack at most four per sequence.
    n_at_loss_limit = sum(piece.loss_tokens == 96 for piece in pieces)
    assert len(sequences) <= 1.1 * (
        n_at_loss_limit + (len(pieces) - n_at_loss_limit) / 4
    )


def test_dot_product_heuristic_pairs_complementary_pieces():
    def make_piece(doc_id, n_tokens, n_loss_tokens):
        return Piece(
            0, doc_id, np.zeros(n_tokens), n_tokens - n_loss_tokens, 0, n_tokens
        )

    # Packing by length alone would pair the prompt-heavy pieces, leaving each answer-only piece in its own sequence.
    pieces = [
        make_piece(0, 50, 5),
        make_piece(1, 50, 5),
        make_piece(2, 45, 45),
        make_piece(3, 45, 45),
    ]
    sequences = fill_sequences(
        pieces, SequenceLimits(tokens=100, segments=8, loss_tokens=50), max_gap=None
    )
    assert [[piece.doc_id for piece in sequence] for sequence in sequences] == [
        [2, 0],
        [3, 1],
    ]


def test_sequences_are_padded_unless_length_is_power_of_two(
    spark, tokenizer_file, encode
):
    pieces = pack_examples(
        documents(spark, ["a b c d", "a b c"]),
        tokenizer_file,
        0,
        SequenceLimits(7, 2, 7),
    )
    actual = [
        (decode_token_ids(row), [segment.doc_id for segment in row.segments])
        for row in assemble_sequences(pieces, 7, 9).collect()
    ]
    assert_same_rows(
        actual, [([*encode("a b c d"), 0, 9, 9], [0]), ([*encode("a b c"), 0], [1])]
    )


def test_sample_documents_are_packed_with_little_padding(spark, small_data_dir, encode):
    ids_by_doc = {
        row["doc_id"]: [*encode(row["text"]), 0]
        for row in read_stored_rows(small_data_dir, "documents")
    }
    pieces = jobs.packed_pieces(spark, small_data_dir).collect()
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            np.array(ids_by_doc[piece.doc_id][piece.start :][: piece.length], "<u4")
        )
    total_tokens = sum(map(len, ids_by_doc.values()))
    assert (
        sum(piece.length for piece in pieces)
        == total_tokens
        > 0.99 * 1024 * len(validate_and_collect_sequences(pieces, SequenceLimits()))
    )
