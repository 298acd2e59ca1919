"""Encode texts as SentencePiece token ids and decode them, without a shuffle.

Rows are processed independently, so duplicate rows and null ids pass through and empty input
produces empty output. Input columns with the same names as the added columns are overwritten.
"""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from panelworks.llm.frames import with_kernel_columns, text_or_empty
from panelworks.llm.kernels import viterbi
from panelworks.llm.kernels.viterbi import PieceModel

# Each distinct word in a slice is encoded only once, so larger slices reuse more work.
SLICE_BYTES = 4 * 1024 * 1024


def encode_pieces(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``lossless`` (whether decoding reproduces the text).

    The ids match those of the SentencePiece library. A null or empty text has no tokens.
    Out-of-vocabulary characters use byte fallback if the model supports it. Ties between paths are
    broken in favour of the longer final piece.
    """

    def encode(texts: pa.Array) -> dict:
        token_ids = viterbi.encode(texts, model)
        is_lossless = pc.equal(viterbi.decode(token_ids, model), texts)
        return {
            "token_ids": token_ids,
            "n_tokens": pc.list_value_length(token_ids),
            "lossless": is_lossless,
        }

    schema = "token_ids array<int>, n_tokens long, lossless boolean"
    return with_kernel_columns(
        docs, encode, schema, text_or_empty(), slice_bytes=SLICE_BYTES
    )


def count_pieces(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Add only the ``n_tokens`` column of ``encode_pieces``; the ids stay in the Python worker."""

    def count_tokens(texts: pa.Array) -> dict:
        return {"n_tokens": pc.list_value_length(viterbi.encode(texts, model))}

    return with_kernel_columns(
        docs, count_tokens, "n_tokens long", text_or_empty(), slice_bytes=SLICE_BYTES
    )


def decode_pieces(encoded_df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode ``token_ids`` into a ``text`` column.

    A null list decodes to an empty string and control ids are skipped. Null or out-of-vocabulary
    ids decode to the unknown piece, and invalid UTF-8 bytes become replacement characters.
    """

    def decode(token_ids: pa.Array) -> dict:
        return {"text": viterbi.decode(token_ids, model)}

    return with_kernel_columns(encoded_df, decode, "text string", col("token_ids"))
