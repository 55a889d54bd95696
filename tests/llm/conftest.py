"""Fixtures for the sample corpus, extended with edge-case documents."""

import shutil
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.texts import EDGE_CASE_TEXTS, generate_prose


@pytest.fixture(scope="session")
def corpus_dir(sample_dir, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("corpus")
    for name in ("benchmark", "labels", "pages"):
        shutil.copyfile(Path(sample_dir, f"{name}.parquet"), folder / f"{name}.parquet")
    docs = pq.read_table(Path(sample_dir, "documents.parquet"))
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, generate_prose(60_000, "long")]
    extra_rows = [{"doc_id": 2**40 + i, "text": text} for i, text in enumerate(texts)]
    docs = pa.concat_tables([docs, pa.Table.from_pylist(extra_rows, docs.schema)])
    pq.write_table(docs, folder / "documents.parquet", row_group_size=300)
    return str(folder)


@pytest.fixture(scope="session")
def corpus(corpus_dir) -> dict[int, str | None]:
    docs = pq.read_table(Path(corpus_dir, "documents.parquet"))
    return dict(sorted(zip(docs["doc_id"].to_pylist(), docs["text"].to_pylist())))


@pytest.fixture
def database(corpus_dir):
    with duckdb.connect() as connection:
        for path in Path(corpus_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        yield connection
