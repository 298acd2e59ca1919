"""Store a corpus as a single Huffman-coded sequence of token ids, ordered by ``doc_id``.

A store is a folder containing:

- ``segments``: Parquet rows, each with the bit ``stream`` of a run of consecutive documents, its
  ``checkpoints`` and ``crc32``, the documents' ``doc_ids`` and ``lengths``, and its location: the
  ``shard`` (one file) and the ``offset`` of its first token within that shard;
- ``manifest.json``: the code length of each token id (enough to rebuild a canonical code), the
  number of tokens per block, and the start position of each shard. It is written last as a commit
  marker, so an interrupted write does not leave a valid store.

Any token range can be read by decoding only the blocks that overlap it.
"""

import json
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelworks import settings
from panelworks.llm.frames import map_slices, releasing_shuffles, materialize
from panelworks.llm.kernels import ragged
from panelworks.llm.kernels.huffman import (
    CanonicalHuffmanCode,
    CorruptStreamError,
    code_lengths,
)
from panelworks.llm.kernels.words import iter_slices
from panelworks.llm.token_ids import TokenIds
from panelworks.sources import files

# Approximate maximum number of tokens per file, and bytes of uncompressed token ids per segment.
TOKENS_PER_SHARD = 64 * 1024 * 1024
SEGMENT_BYTES = 1024 * 1024

# Token ids are read back as little-endian 32-bit integers, regardless of vocabulary size.
READ_DTYPE = np.dtype("<u4")

_MANIFEST_FILE = "manifest.json"
_SEGMENT_SCHEMA = (
    "shard int, offset long, n_tokens long, doc_ids array<long>, lengths array<long>, "
    "checkpoints array<long>, stream binary, crc32 long"
)

# Segment rows are large, so Parquet must check the page size after every row.
_WRITE_OPTIONS = {
    "parquet.block.size": 16 * 1024 * 1024,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
}


@dataclass(frozen=True)
class TokenStore:
    """A persisted token store. Shard ``i`` spans from ``shard_starts[i]`` to the next start."""

    spark: SparkSession
    folder: str
    code: CanonicalHuffmanCode
    shard_starts: np.ndarray

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> Self:
        manifest = json.loads(files.read_text(spark, f"{folder}/{_MANIFEST_FILE}"))
        code = CanonicalHuffmanCode(
            np.array(manifest["code_lengths"], np.uint8), manifest["block_ids"]
        )
        return cls(spark, folder, code, np.array(manifest["shard_starts"], np.int64))

    @property
    def n_tokens(self) -> int:
        return int(self.shard_starts[-1])

    def documents(self) -> TokenIds:
        """Return each document's ``ids``, ``start`` position in the sequence and ``n_tokens``.

        Reading a corrupt segment raises ``CorruptStreamError``.
        """
        code = self.code
        shard_starts = self.shard_starts
        n_ids = len(self.code.lengths)

        def decode_documents(shards, offsets, doc_ids, lengths, *encoded_cols) -> dict:
            segment_starts = shard_starts[shards.to_numpy()] + offsets.to_numpy()
            doc_bounds = [
                ragged.lengths_to_offsets(doc_lengths.values.to_numpy())
                for doc_lengths in lengths
            ]
            ids = [
                _decode_segment(code, *segment, 0, bounds[-1])
                for *segment, bounds in zip(*encoded_cols, doc_bounds)
            ]
            flat_ids = np.concatenate(ids).astype(READ_DTYPE)
            return {
                "doc_id": doc_ids.flatten(),
                "start": np.concatenate(
                    [
                        start + bounds[:-1]
                        for start, bounds in zip(segment_starts, doc_bounds)
                    ]
                ),
                "n_tokens": lengths.flatten(),
                "ids": ragged.as_binary(
                    flat_ids, ragged.lengths_to_offsets(lengths.flatten().to_numpy())
                ),
            }

        segments = self._segments().drop("n_tokens")
        schema = "doc_id long, start long, n_tokens long, ids binary"
        return TokenIds(
            map_slices(segments, decode_documents, schema, by="stream"),
            n_ids,
            READ_DTYPE,
        )

    def stretch(self, start: int, end: int) -> TokenIds:
        """Return the token range ``[start, end)`` as chunks of ``ids`` with their start positions."""
        code = self.code
        shard_starts = self.shard_starts
        n_ids = len(self.code.lengths)

        def decode_range(shards, offsets, sizes, *encoded_cols) -> dict:
            segment_starts, sizes = (
                shard_starts[shards.to_numpy()] + offsets.to_numpy(),
                sizes.to_numpy(),
            )
            local_starts, local_ends = (
                (position - segment_starts).clip(0, sizes) for position in (start, end)
            )
            ids = [
                _decode_segment(code, *segment)
                for segment in zip(*encoded_cols, local_starts, local_ends)
            ]
            packed = [segment_ids.astype(READ_DTYPE).tobytes() for segment_ids in ids]
            return {"start": segment_starts + local_starts, "ids": packed}

        first_shard, last_shard = (
            np.searchsorted(shard_starts, [start, end], "right") - 1
        ).clip(0)
        overlapping_segments = self._segments().where(
            f"shard BETWEEN {first_shard} AND {last_shard} AND {start} < {end} "
            f"AND (shard > {first_shard} OR offset + n_tokens > {start - shard_starts[first_shard]}) "
            f"AND (shard < {last_shard} OR offset < {end - shard_starts[last_shard]})"
        )
        encoded_df = overlapping_segments.drop("doc_ids", "lengths")
        schema = "start long, ids binary"
        return TokenIds(
            map_slices(encoded_df, decode_range, schema, by="stream"), n_ids, READ_DTYPE
        )

    def _segments(self) -> DataFrame:
        return _read_segments(self.spark, self.folder)


def write_token_store(
    tokens: TokenIds, folder: str, max_bits: int = 18, block_ids: int = 256
) -> TokenStore:
    """Huffman-encode token ids by their corpus frequency and write them to a new ``folder``.

    Codes are at most ``max_bits`` long, and a checkpoint is stored every ``block_ids`` tokens.
    Documents are never split, regardless of length. Rows with a null ``doc_id`` sort first, and
    ties on ``doc_id`` are broken by a hash of the token ids. Empty input produces an empty store.
    Other columns are ignored. Raises ``FileExistsError`` if the folder already exists.
    """
    spark = tokens.rows.sparkSession
    if files.exists(spark, folder):
        raise FileExistsError(
            f"{folder} exists; a token store is written to a new folder"
        )
    numbered_df = tokens.rows.select(
        "doc_id", "ids", monotonically_increasing_id().alias("row_no")
    )
    tokens = tokens._replace(rows=materialize(numbered_df, "token-ids"))
    counts = count_token_ids(tokens)
    code = CanonicalHuffmanCode(code_lengths(counts, max_bits), block_ids)
    n_shards = max(
        -(-int(counts.sum()) // TOKENS_PER_SHARD), settings.get_core_count(spark)
    )

    # The row number is a tiebreaker that lets duplicate rows be split across shards.
    sort_keys = ["doc_id", xxhash64("ids"), "row_no"]
    sorted_df = tokens.rows.repartitionByRange(
        n_shards, *sort_keys
    ).sortWithinPartitions(*sort_keys)
    segments = _encode_segments(tokens._replace(rows=sorted_df.drop("row_no")), code)
    with releasing_shuffles(spark):
        segments.write.options(**_WRITE_OPTIONS).parquet(
            f"{folder}/segments", compression="none"
        )

    sizes = dict(
        _read_segments(spark, folder).groupBy("shard").sum("n_tokens").collect()
    )
    starts = ragged.lengths_to_offsets(
        [sizes.get(shard, 0) for shard in range(max(sizes, default=0) + 1)]
    )
    manifest = {
        "block_ids": block_ids,
        "shard_starts": starts.tolist(),
        "code_lengths": code.lengths.tolist(),
    }
    files.write_text(spark, f"{folder}/{_MANIFEST_FILE}", json.dumps(manifest))
    return TokenStore.open(spark, folder)


def count_token_ids(tokens: TokenIds) -> np.ndarray:
    """Count occurrences of each token id. Each task pre-aggregates to at most one row per id."""
    n_ids, dtype = tokens.n_ids, tokens.dtype

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_ids, np.int64)
        for (ids,) in (batch.columns for batch in batches):
            for part in iter_slices(ids):
                counts += np.bincount(
                    ragged.from_binary(ids[part], dtype)[0], minlength=n_ids
                )
        yield pa.record_batch(
            {"token_id": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = tokens.rows.select("ids").mapInArrow(
        count_partition, "token_id long, count long"
    )
    token_ids, totals = (
        partial_counts.groupBy("token_id").sum("count").toArrow().columns
    )
    counts = np.zeros(n_ids, np.int64)
    counts[token_ids.to_numpy()] = totals.to_numpy()
    return counts


def _encode_segments(sorted_tokens: TokenIds, code: CanonicalHuffmanCode) -> DataFrame:
    dtype = sorted_tokens.dtype
    segment_bytes = SEGMENT_BYTES
    arrow_schema = to_arrow_schema(StructType.fromDDL(_SEGMENT_SCHEMA))

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, offset = TaskContext.get().partitionId(), 0
        for docs in (
            batch[part]
            for batch in batches
            for part in iter_slices(batch["ids"], segment_bytes)
        ):
            ids, doc_bounds = ragged.from_binary(docs["ids"], dtype)
            stream, checkpoints = code.encode(ids)
            array_fields = docs["doc_id"].to_pylist(), np.diff(doc_bounds), checkpoints
            segment = shard, offset, len(ids), *array_fields, stream, zlib.crc32(stream)
            yield pa.record_batch([[value] for value in segment], arrow_schema)
            offset += len(ids)

    return sorted_tokens.rows.mapInArrow(encode_partition, _SEGMENT_SCHEMA)


def _read_segments(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_SEGMENT_SCHEMA).parquet(f"{folder}/segments")


def _decode_segment(
    code: CanonicalHuffmanCode,
    checkpoints: pa.Scalar,
    stream: pa.Scalar,
    crc32: pa.Scalar,
    start: int,
    end: int,
) -> np.ndarray:
    if zlib.crc32(stream.as_buffer()) != crc32.as_py():
        raise CorruptStreamError("a segment does not match its checksum")
    return code.decode(
        stream.as_buffer(), checkpoints.values.to_numpy(), int(start), int(end)
    )
