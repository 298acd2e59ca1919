"""Parse a SentencePiece model file into the arrays used by the encoder."""

import os
import re
import struct
from collections import defaultdict
from pathlib import Path

import numpy as np

from panelworks.llm.kernels import ragged
from panelworks.llm.kernels.viterbi import (
    Lookup,
    BpeMerges,
    PieceModel,
    pair_keys,
    piece_key,
)

DEFAULT_MODEL_FILE = "piece_bpe_32k.model"
SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
UNKNOWN_SURFACE = " \N{DOUBLE QUESTION MARK} "
UNKNOWN_PENALTY = 10.0

# Field numbers and enum values from the public SentencePiece protobuf schema.
PIECES, TRAINER, NORMALIZER = 1, 2, 3
PIECE_TEXT, PIECE_SCORE, PIECE_TYPE = 1, 2, 3
MODEL_TYPE = 3
CHARACTER_MAP = 2
DUMMY_PREFIX = 3
SQUEEZE_SPACES = 4
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
UNIGRAM, BPE = 1, 2


def load_piece_model(path: str | None = None) -> PieceModel:
    """Load a model file, defaulting to ``$TOKENIZER_DIR/piece_bpe_32k.model``."""
    model_path = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)
    )
    return parse_piece_model(model_path.read_bytes())


def parse_piece_model(content: bytes) -> PieceModel:
    """Parse a unigram or BPE model, raising ``ValueError`` if exact encoding is not supported."""
    message = _fields(content)
    trainer, normalizer = (
        _last_field_values(b"".join(message[field])) for field in (TRAINER, NORMALIZER)
    )
    entries = [_last_field_values(entry) for entry in message[PIECES]]
    texts = [entry[PIECE_TEXT].decode().replace(SPACE_MARK, " ") for entry in entries]
    scores = np.array(
        [struct.unpack("<f", entry.get(PIECE_SCORE, bytes(4)))[0] for entry in entries]
    )
    types = np.array([entry.get(PIECE_TYPE, NORMAL) for entry in entries])
    vocab = {texts[i]: int(i) for i in np.flatnonzero(types == NORMAL)}
    model_type = trainer.get(MODEL_TYPE, UNIGRAM)

    if model_type not in (UNIGRAM, BPE) or normalizer.get(CHARACTER_MAP):
        raise ValueError(
            "only unigram and BPE models without a normalisation map are supported"
        )
    if not np.isin(types, (NORMAL, UNKNOWN, CONTROL, BYTE)).all():
        raise ValueError("user-defined and unused pieces are not supported")
    if any(re.search("[^ ] ", text) for text in vocab):
        raise ValueError("pieces that span several words are not supported")

    unknown_id = int(np.flatnonzero(types == UNKNOWN)[0])
    scores[unknown_id] = scores[types == NORMAL].min() - UNKNOWN_PENALTY
    merges = _build_merges(vocab, scores) if model_type == BPE else None
    reachable_vocab = {
        text: i
        for text, i in vocab.items()
        if not merges or len(text) == 1 or merges.left[i] != i
    }
    surfaces = [
        _surface_bytes(text, piece_type) for text, piece_type in zip(texts, types)
    ]
    char_bigrams = {
        pair_keys(ord(a), ord(b)): 0 for text in vocab for a, b in zip(text, text[1:])
    }
    byte_ids = sorted(np.flatnonzero(types == BYTE), key=lambda i: surfaces[i])
    return PieceModel(
        pieces=Lookup.of({piece_key(text): i for text, i in reachable_vocab.items()}),
        scores=scores,
        longest=max(map(len, vocab)),
        neighbours=Lookup.of(char_bigrams),
        merges=merges,
        unknown=unknown_id,
        byte_ids=np.array(byte_ids, np.int32) if len(byte_ids) == 256 else None,
        surfaces=np.frombuffer(b"".join(surfaces), np.uint8),
        surface_offsets=ragged.lengths_to_offsets(
            np.array([len(surface) for surface in surfaces])
        ),
        dummy_prefix=bool(normalizer.get(DUMMY_PREFIX, True)),
        squeeze_spaces=bool(normalizer.get(SQUEEZE_SPACES, True)),
    )


def _surface_bytes(text: str, piece_type: int) -> bytes:
    if piece_type == BYTE:
        return bytes([int(text[1:-1], 16)])
    return {NORMAL: text, UNKNOWN: UNKNOWN_SURFACE, CONTROL: ""}[piece_type].encode()


def _build_merges(vocab: dict[str, int], scores: np.ndarray) -> BpeMerges:
    """Build the BPE merge table and record the final merge that produces each piece."""
    left = np.arange(len(scores))
    right = np.arange(len(scores))
    ranks = np.full(len(scores), -np.inf)
    merge_table = {}
    rank_by_text = {text: -float(scores[piece_id]) for text, piece_id in vocab.items()}
    for text, piece_id in vocab.items():
        for split in range(1, len(text)):
            if text[:split] in vocab and text[split:] in vocab:
                merge_table[pair_keys(vocab[text[:split]], vocab[text[split:]])] = (
                    piece_id
                )
                ranks[piece_id] = rank_by_text[text]
        symbols = list(text)
        while len(symbols) > 2:
            rank, pos = min(
                (rank_by_text.get(a + b, np.inf), i)
                for i, (a, b) in _enumerate_adjacent_pairs(symbols)
            )
            if rank == np.inf:
                break
            symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
        if len(symbols) == 2:
            left[piece_id], right[piece_id] = vocab[symbols[0]], vocab[symbols[1]]
    return BpeMerges(Lookup.of(merge_table), ranks, left, right)


def _enumerate_adjacent_pairs(symbols: list[str]) -> enumerate:
    return enumerate(zip(symbols, symbols[1:]))


def _last_field_values(message: bytes) -> dict:
    return {
        field_number: values[-1] for field_number, values in _fields(message).items()
    }


def _fields(message: bytes) -> dict[int, list]:
    """Parse a protobuf message into values by field number: integers for varints, otherwise bytes."""
    fields, offset = defaultdict(list), 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if wire_type == 2
                else ({1: 8, 5: 4}[wire_type], offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        fields[field_number].append(value)
    return fields


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] & 0x80:
        value = value | (message[offset] & 0x7F) << shift
        shift = shift + 7
        offset = offset + 1
    return value | message[offset] << shift, offset + 1
