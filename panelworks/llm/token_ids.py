"""Encode documents as token ids using a tokenizer file from the ``tokenizers`` library."""

import os
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from panelworks.llm.frames import select_id_and_text, map_slices
from panelworks.llm.kernels import ragged
from panelworks.llm.kernels.wordwise import load_encoder
from panelworks.sources import files

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Larger than the default slice size, because each slice is looked up against the whole word cache.
_ENCODE_BATCH_BYTES = 4 * 1024 * 1024


class TokenIds(NamedTuple):
    """Tokenized ``rows`` of ``doc_id`` and ``ids``; ids are below ``n_ids``, packed as ``dtype``."""

    rows: DataFrame
    n_ids: int
    dtype: np.dtype


def tokenize(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    end_id: int = 0,
    special_tokens_as_text: bool = False,
) -> TokenIds:
    """Tokenize each document without truncation and append ``end_id``.

    The tokenizer defaults to ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``. No special tokens are
    added. Special tokens that appear in the text are recognised unless ``special_tokens_as_text``
    is set. Null or empty text yields only the end id. Each input row produces one output row, even
    with a null or duplicate id, so empty input yields no rows. Other columns are ignored.
    """
    tokenizer_json = files.read_text(
        docs.sparkSession, tokenizer_path or _default_tokenizer_path()
    )
    n_ids = max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()) + 1
    dtype = np.min_scalar_type(n_ids - 1).newbyteorder("<")
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        {"definition": tokenizer_json}
    )

    def encode(doc_ids: pa.Array, texts: pa.Array) -> dict:
        # Workers reuse the broadcast value across tasks, which preserves the encoder's word cache.
        if "encoder" not in (worker_cache := tokenizer_broadcast.value):
            worker_cache["encoder"] = load_encoder(
                worker_cache["definition"], special_tokens_as_text
            )
        ids, offsets = worker_cache["encoder"].encode(texts)
        terminated_ids = np.insert(ids.astype(dtype), offsets[1:], end_id)
        terminated_offsets = offsets + np.arange(len(offsets))
        return {
            "doc_id": doc_ids,
            "ids": ragged.as_binary(terminated_ids, terminated_offsets),
        }

    schema = "doc_id long, ids binary"
    tokenized_df = map_slices(
        select_id_and_text(docs), encode, schema, slice_bytes=_ENCODE_BATCH_BYTES
    )
    return TokenIds(tokenized_df, n_ids, dtype)


def _default_tokenizer_path() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            "name a tokenizer file, or set TOKENIZER_DIR to the folder that has it"
        )
    folder = os.environ["TOKENIZER_DIR"]
    return f"{folder if ':' in folder else 'file:' + os.path.abspath(folder)}/{DEFAULT_TOKENIZER}"
