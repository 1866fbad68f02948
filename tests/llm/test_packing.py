"""Test that packing preserves tokenizer output and respects the token, segment and loss-token limits."""

import os
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hailmill.llm import reports
from hailmill.llm.packing import (
    PackingLimits,
    Piece,
    pack_pieces,
    pack_sequences,
    explode_segments,
)
from hailmill.llm.tokens import Encoder
from tests.llm.made_up import (
    documents,
    make_edge_case_documents,
    generate_text,
    table,
    with_clashing_columns,
)


def get_tokenizer_path(name=reports.TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def example(doc_id, num_tokens, loss_tokens):
    return Piece(doc_id, num_tokens, 0, np.arange(num_tokens), loss_tokens)


@pytest.mark.parametrize("name", [reports.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(name):
    tokenizer_json = Path(get_tokenizer_path(name)).read_text("utf-8")
    encoder = Encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    fragments = [
        *"aJÀΣİß'sé1.!\u030c\u0301 \n\x0b\x1c\x00\u00a0\u2003😀",
        "the",
        "'ll",
        "<|endoftext|>",
        "<|",
    ]

    @settings(deadline=None, database=None, max_examples=300)
    @given(
        st.lists(
            st.lists(st.sampled_from(fragments), max_size=20).map("".join), min_size=1
        )
    )
    def assert_token_ids_match(texts):
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            list(token_ids) for token_ids in np.split(ids, offsets[1:-1])
        ] == expected

    assert_token_ids_match()


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(0, 40), st.integers(1, 40)), max_size=30),
    st.builds(
        PackingLimits,
        *[st.integers(1, 30)] * 3,
        st.none() | st.integers(0, 3),
        st.integers(1, 9),
    ),
)
def test_each_token_is_packed_exactly_once_within_limits(sizes, limits):
    examples = [
        example(n, prompt_len + answer_len, answer_len)
        for n, (prompt_len, answer_len) in enumerate(sizes)
    ]
    token_counts = Counter()
    for sequence in pack_pieces(examples, limits):
        assert len(sequence) <= limits.segments
        assert sum(len(piece.ids) for piece in sequence) <= limits.tokens
        assert sum(piece.loss_tokens for piece in sequence) <= limits.loss_tokens
        for piece in sequence:
            assert piece.ids[0] == piece.start
            assert piece.loss_tokens == np.sum(piece.ids >= sizes[piece.doc_id][0])
            token_counts.update((piece.doc_id, token) for token in piece.ids)
    assert token_counts == Counter(
        (piece.doc_id, token) for piece in examples for token in piece.ids
    )


def test_long_prompts_are_paired_with_long_answers():
    examples = [example(n, 50, 45) for n in range(4)] + [
        example(n, 50, 5) for n in range(4, 8)
    ]
    sequences = pack_pieces(examples, PackingLimits(tokens=100, loss_tokens=50))
    assert [[piece.doc_id for piece in sequence] for sequence in sequences] == [
        [n, n + 4] for n in range(4)
    ]


def test_prompt_tokens_are_excluded_from_loss(spark, ids_of):
    # Synthetic question-answer pairs.
    rows = [
        (n, generate_text(5 + n % 30, n), generate_text(35 - n % 30, -n))
        for n in range(60)
    ] + [(60, None, None)]
    examples = table(spark, rows, doc_id="bigint", question="string", text="string")
    limits = PackingLimits(tokens=512, segments=4, loss_tokens=200)
    packed = pack_sequences(
        examples, get_tokenizer_path(), 7, limits, prompt="question"
    )
    segments = (
        explode_segments(packed).select("doc_id", "token_ids", "loss_tokens").collect()
    )
    assert sorted(
        (n, list(np.frombuffer(ids, "<u4")), loss_tokens)
        for n, ids, loss_tokens in segments
    ) == [
        (n, ids_of(question) + ids_of(text) + [7], len(ids_of(text)) + 1)
        for n, question, text in rows
    ]


def test_all_edge_case_rows_are_packed(spark, ids_of):
    rows = make_edge_case_documents()
    token_counts = Counter()
    for piece in reports.pack_documents(
        with_clashing_columns(documents(spark, rows))
    ).collect():
        ids = np.frombuffer(piece.token_ids, "<u4").tolist()
        token_counts.update(
            (piece.doc_id, *token) for token in enumerate(ids, piece.start)
        )
    assert token_counts == Counter(
        (n, *t) for n, text, _ in rows for t in enumerate(ids_of(text) + [1])
    )
    assert reports.pack_documents(documents(spark, [])).collect() == []


def test_sample_documents_round_trip_with_little_padding(spark, sample_dir, ids_of):
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    tokens_by_doc = {
        n: np.array(ids_of(text) + [1], "<u4")
        for n, text in zip(docs["doc_id"], docs["text"])
    }
    pieces = reports.packed_pieces(spark, sample_dir).collect()
    doc_offsets = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for doc_id, start, length, checksum, doc_tokens, *_ in sorted(pieces):
        assert (start, doc_tokens) == (doc_offsets[doc_id], len(tokens_by_doc[doc_id]))
        assert checksum == zlib.crc32(tokens_by_doc[doc_id][start : start + length])
        doc_offsets[doc_id] += length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert doc_offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    assert max(sequence_lengths.values()) <= 2048 and sum(
        sequence_lengths.values()
    ) > 0.995 * 2048 * len(sequence_lengths)
