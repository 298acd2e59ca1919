"""Tests for encoder parity with the SentencePiece library and for token length statistics."""

import struct

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from panelworks.llm import pieces, token_counts
from panelworks.llm.kernels import viterbi
from panelworks.llm.piece_model import parse_piece_model
from tests.compare import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, TextGenerator, by_id, documents


def make_synthetic_model(model_type: int, extra: bytes = b"") -> bytes:
    """Serialize a small SentencePiece model with arbitrary scores and no byte fallback."""

    def field(number: int, content: bytes) -> bytes:
        return bytes([number << 3 | 2, len(content)]) + content

    vocab = "<unk> ▁ a b c ▁a ab ba bc aa abc ▁ab cab aab ▁bca abab".split()
    scores = (
        -np.random.default_rng(0).permutation(np.arange(64, 64 + 37 * len(vocab), 37))
        / 64
    )
    entries = [
        field(1, piece.encode())
        + b"\x15"
        + struct.pack("<f", score)
        + bytes([0x18, 1 + (not i)])
        for i, (piece, score) in enumerate(zip(vocab, scores))
    ]
    return (
        b"".join(field(1, x) for x in entries)
        + field(2, bytes([0x18, model_type]))
        + extra
    )


@settings(deadline=None)
@given(
    st.sampled_from([1, 2]),
    st.lists(st.text("abc xé", max_size=25), min_size=1, max_size=8),
)
def test_unigram_and_bpe_encodings_match_sentencepiece(model_type, texts):
    content = make_synthetic_model(model_type)
    expected = sentencepiece.SentencePieceProcessor(model_proto=content).encode(texts)
    assert (
        viterbi.encode(pa.array(texts), parse_piece_model(content)).to_pylist()
        == expected
    )


def test_piece_boundaries_match_sentencepiece(piece_model, piece_library):
    rng = TextGenerator(6).random
    vocab = [piece_library.id_to_piece(i) for i in range(259, len(piece_library))]
    texts = ["".join(rng.choices(vocab, k=4)) for _ in range(5000)]
    texts += [f"{char * n}a" for char in " =a\r" for n in range(50)]
    assert viterbi.encode(
        pa.array(texts), piece_model
    ).to_pylist() == piece_library.encode(texts)


def test_long_word_encoding_matches_sentencepiece(piece_model, piece_library):
    rng = TextGenerator(15).random
    texts = [f"b{unit * 20_001}" for unit in ("a", " ", "=", "abc", "tion")]
    texts += [
        "".join(rng.choices(letters, k=50_000)) for letters in ("acgt", "aaaaaaaaab")
    ]
    assert viterbi.encode(
        pa.array(texts), piece_model
    ).to_pylist() == piece_library.encode(texts)


def test_encode_decode_round_trip(spark, piece_model):
    texts = [
        *EDGE_CASE_TEXTS,
        "  spaces  before and after ",
        "\N{ZERO WIDTH NO-BREAK SPACE}𝒳",
    ]
    encoded = pieces.encode_pieces(documents(spark, texts), piece_model)
    decoded = by_id(pieces.decode_pieces(encoded.drop("text"), piece_model))
    assert [(row.text, row.lossless) for row in decoded] == [
        (text or "", True) for text in texts
    ]


def test_literal_word_boundary_marker_is_flagged_as_lossy(spark, piece_model):
    assert (
        not pieces.encode_pieces(documents(spark, ["a▁b"]), piece_model)
        .first()
        .lossless
    )


def test_edge_case_ids_decode_without_error(spark, piece_model):
    ids = pa.array(
        [None, [], [1, 2], [None], [-5], [10**6], [3 + 0xFF]], pa.list_(pa.int32())
    )
    df = spark.createDataFrame(pa.table({"doc_id": range(len(ids)), "token_ids": ids}))
    decoded = [row.text for row in by_id(pieces.decode_pieces(df, piece_model))]
    assert decoded == [""] * 3 + [" ⁇ "] * 3 + ["\N{REPLACEMENT CHARACTER}"]


@pytest.mark.parametrize(
    "content", [make_synthetic_model(3), make_synthetic_model(1, b"\x1a\x03\x12\x01x")]
)
def test_rejects_unsupported_models(content):
    with pytest.raises(ValueError, match="supported"):
        parse_piece_model(content)


def test_computes_quantiles_and_truncation_stats_from_histogram(spark):
    rng = TextGenerator(7).random
    counts = [
        None,
        0,
        4095,
        4096,
        90_000,
        *[700] * 40,
        *rng.choices(range(20_000), k=55),
    ]
    histogram = token_counts.build_length_histogram(
        spark.createDataFrame(pa.table({"n_tokens": counts}))
    )
    lengths = np.sort([count or 0 for count in counts])
    limits = [0, 699, 700, 4096, 50_000, 10**6]
    quantiles = token_counts.compute_length_quantiles(
        histogram, [x / 100 for x in range(101)]
    )
    assert collect_sorted_rows(quantiles) == [
        (x / 100, lengths[max(x - 1, 0)]) for x in range(101)
    ]
    stats = token_counts.compute_truncation_stats(histogram, limits)
    assert collect_sorted_rows(
        stats, "context_limit", "n_truncated", "kept_tokens"
    ) == [
        (limit, (lengths > limit).sum(), np.minimum(lengths, limit).sum())
        for limit in limits
    ]
