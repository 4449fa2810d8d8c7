from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.llm.documents import Document
from tracemill.llm.corpus import resolve_tokenizer_path
from tracemill.llm.queries import PIECE_MODEL_FILE


@pytest.fixture(scope="session")
def corpus(data_dir: Path) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def given_documents(corpus: str) -> list[Document]:
    table = pq.read_table(f"{corpus}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(scope="session")
def piece_model() -> str:
    return resolve_tokenizer_path(PIECE_MODEL_FILE)
