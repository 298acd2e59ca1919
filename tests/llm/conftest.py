import os
from pathlib import Path

import pytest
import sentencepiece

from panelworks.llm.piece_model import DEFAULT_MODEL_FILE, load_piece_model


@pytest.fixture(scope="session")
def spark(spark):
    """Use a separate session because the operators enable shuffle cleanup while they run."""
    return spark.newSession()


@pytest.fixture(scope="session")
def piece_model():
    return load_piece_model()


@pytest.fixture(scope="session")
def piece_library():
    path = Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)
    return sentencepiece.SentencePieceProcessor(model_file=str(path))
