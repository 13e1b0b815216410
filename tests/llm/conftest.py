import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def tokenizer_dir():
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def documents(usual_folder):
    """Return the rows of the standard documents table, keyed by ``doc_id``."""
    rows = pq.read_table(f"{usual_folder}/documents.parquet").to_pylist()
    return {row["doc_id"]: row for row in rows}
