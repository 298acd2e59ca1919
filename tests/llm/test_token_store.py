"""Tests for token id parity with the reference tokenizer and for token store round trips."""

import heapq
import json
import os
import zlib
from itertools import accumulate, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from panelworks.llm import jobs, token_store
from panelworks.llm.kernels import wordwise
from panelworks.llm.kernels.huffman import (
    CanonicalHuffmanCode,
    CorruptStreamError,
    code_lengths,
)
from panelworks.llm.token_ids import DEFAULT_TOKENIZER, tokenize
from panelworks.llm.token_store import TokenStore, write_token_store
from tests.compare import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, TextGenerator, documents

WHITESPACE_CHARS = " \n\t\r\x85\xa0\N{EM SPACE}\N{LINE SEPARATOR}\N{IDEOGRAPHIC SPACE}"
FRAGMENTS = [*WHITESPACE_CHARS, *"abZ1.,\x1f\x7féíяɏ×梦😀", "'s", "'", "<|endoftext|>"]


def tokenizer_path(name: str = DEFAULT_TOKENIZER) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_path())


def reference_token_ids(library: Tokenizer, text: str | None) -> list[int]:
    return [*library.encode(text or "", add_special_tokens=False).ids, 0]


def assert_job_matches_reference_tokenizer(spark, library, data_dir) -> None:
    docs = pq.read_table(f"{data_dir}/documents.parquet")
    docs = docs.sort_by("doc_id", null_placement="at_start")
    ids = [reference_token_ids(library, text) for text in docs["text"].to_pylist()]
    lengths = list(map(len, ids))
    checksums = [zlib.crc32(np.array(x, "<u4")) for x in ids]
    expected = zip(
        docs["doc_id"].to_pylist(), accumulate([0, *lengths]), lengths, checksums
    )
    assert collect_sorted_rows(jobs.stored_token_ids(spark, str(data_dir))) == list(
        expected
    )


def test_supplied_documents_round_trip(spark, library, supplied_dir):
    assert_job_matches_reference_tokenizer(spark, library, supplied_dir)


@pytest.mark.parametrize(
    "n_rows", [None, 1, 0], ids=["odd", "only the end id", "empty"]
)
def test_edge_case_tables_round_trip(spark, library, tmp_path, n_rows):
    texts = [
        *EDGE_CASE_TEXTS,
        TextGenerator(13).prose(150_000),
        "a <|endoftext|> b",
        "twice",
        "twice",
    ]
    ids = [*range(5, 5 - len(EDGE_CASE_TEXTS), -1), 2**62, None, 9, 9]
    colliding_columns = dict.fromkeys(
        ["ids", "start", "n_tokens", "row_no"], ["x"] * len(ids)
    )
    table = pa.table({"doc_id": ids, "text": texts} | colliding_columns)
    pq.write_table(table[:n_rows], tmp_path / "documents.parquet")
    assert_job_matches_reference_tokenizer(spark, library, tmp_path)


@pytest.fixture(scope="module")
def written(spark, library, tmp_path_factory) -> tuple[TokenStore, list[int]]:
    """Return a store with many shards, segments and blocks, along with its expected token ids."""
    gen = TextGenerator(3)
    texts = [gen.prose(gen.random.randrange(90)) for _ in range(120)]
    store_dir = str(tmp_path_factory.mktemp("tokens") / "store")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(token_store, "SEGMENT_BYTES", 1000)
        store = write_token_store(
            tokenize(documents(spark, texts)), store_dir, 11, block_ids=16
        )
    return store, [
        token for text in texts for token in reference_token_ids(library, text)
    ]


def test_segment_files_use_canonical_huffman_encoding(written):
    store, sequence = written
    lengths = json.loads(Path(store.folder, "manifest.json").read_text())[
        "code_lengths"
    ]
    assert max(lengths) == 11
    codes, next_code, prev_length = {}, 0, 0
    for length, token in sorted(
        (length, token) for token, length in enumerate(lengths) if length
    ):
        next_code <<= length - prev_length
        codes[token], next_code, prev_length = (
            f"{next_code:0{length}b}",
            next_code + 1,
            length,
        )
    offset = 0
    for path in sorted(Path(store.folder, "segments").glob("*.parquet")):
        for segment in pq.read_table(path).to_pylist():
            codewords = [
                codes[token]
                for token in sequence[offset : offset + segment["n_tokens"]]
            ]
            bits = "".join(f"{byte:08b}" for byte in segment["stream"])
            assert bits == "".join(codewords).ljust(len(bits), "0")
            assert (
                segment["checkpoints"] == [0, *accumulate(map(len, codewords))][:-1:16]
            )
            offset += len(codewords)
    assert offset == len(sequence) == store.n_tokens


@pytest.mark.parametrize(
    ("first", "end"), [(0, 1), (17, 31), (700, 6001), (-5, 10**9), (40, 40)]
)
def test_reads_arbitrary_token_ranges(written, first, end):
    store, sequence = written
    tokens = store.stretch(first, end)
    actual = np.frombuffer(
        b"".join(ids for _, ids in collect_sorted_rows(tokens.rows)), tokens.dtype
    )
    assert actual.tolist() == sequence[max(first, 0) : end]


def test_corrupt_store_fails_checksum(spark, written, tmp_path):
    store, _ = written
    segments = pq.read_table(f"{store.folder}/segments")
    # Simulate corruption by flipping one bit in each stream.
    flipped = [bytes([x[0] ^ 1]) + x[1:] for x in segments["stream"].to_pylist()]
    corrupted = segments.drop_columns("stream").append_column("stream", [flipped])
    pq.write_to_dataset(corrupted, tmp_path / "segments")
    (tmp_path / "manifest.json").write_text(
        Path(store.folder, "manifest.json").read_text()
    )
    with pytest.raises(PythonException, match="checksum"):
        TokenStore.open(spark, str(tmp_path)).documents().rows.collect()


def test_write_fails_if_directory_exists(spark, tmp_path):
    with pytest.raises(FileExistsError):
        write_token_store(tokenize(documents(spark, ["a"])), str(tmp_path))


def test_normalising_tokenizer_encodes_whole_texts(spark):
    path = tokenizer_path("word_bpe_49k.json")
    tokens = tokenize(documents(spark, EDGE_CASE_TEXTS), path)
    reference = Tokenizer.from_file(path)
    actual = [
        np.frombuffer(ids, tokens.dtype).tolist()
        for _, ids in collect_sorted_rows(tokens.rows)
    ]
    assert actual == [reference_token_ids(reference, text) for text in EDGE_CASE_TEXTS]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), min_size=1)
)
def test_cached_word_encoder_matches_reference_tokenizer(library, texts):
    encoder = wordwise.load_encoder(Path(tokenizer_path()).read_text(), False)
    assert isinstance(encoder, wordwise.CachedWordEncoder)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(wordwise, "MEMO_WORDS", 30)
        ids, offsets = encoder.encode(pa.array(texts))
    actual = [[*doc_tokens.tolist(), 0] for doc_tokens in np.split(ids, offsets[1:-1])]
    assert actual == [reference_token_ids(library, text) for text in texts]


@settings(deadline=None)
@given(st.lists(st.integers(1, 10**4), min_size=2, max_size=6), st.integers(3, 4))
def test_length_limited_codes_are_optimal(counts, max_bits):
    candidates = np.array(list(product(range(1, max_bits + 1), repeat=len(counts))))
    feasible = candidates[(0.5**candidates).sum(axis=1) <= 1]
    lengths = code_lengths(np.array(counts), max_bits)
    assert lengths.tolist() in feasible.tolist()
    assert lengths @ counts == (feasible @ counts).min()


def test_non_binding_length_limit_matches_unconstrained_huffman_cost():
    counts = np.random.default_rng(0).integers(0, 1000, 500)
    heap, cost = sorted(counts[counts > 0]), 0
    while len(heap) > 1:
        merged = heapq.heappop(heap) + heapq.heappop(heap)
        heapq.heappush(heap, merged)
        cost += merged
    assert code_lengths(counts, 24) @ counts == cost
    with pytest.raises(ValueError, match="up to 8 bits"):
        code_lengths(counts, 8)


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 40), min_size=1, max_size=200), st.integers(1, 9), st.data()
)
def test_blocks_decode_independently(ids, block_size, data):
    code = CanonicalHuffmanCode(
        code_lengths(np.bincount(ids) ** 3, max_bits=6), block_size
    )
    start = data.draw(st.integers(0, len(ids)))
    end = data.draw(st.integers(start, len(ids)))
    assert (
        code.decode(*code.encode(np.array(ids)), start, end).tolist() == ids[start:end]
    )


def test_invalid_checkpoint_raises_corrupt_stream_error():
    ids = np.arange(64) % 4
    code = CanonicalHuffmanCode(code_lengths(np.bincount(ids), max_bits=4), block_ids=8)
    stream, checkpoints = code.encode(ids)
    checkpoints[3] += 1
    with pytest.raises(CorruptStreamError):
        code.decode(stream, checkpoints, 0, 64)
