"""Corpus directory fixtures for the query tests."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import make_edge_case_rows, generate_text

_SCHEMAS = {
    "documents": [("doc_id", pa.int64()), ("text", pa.string()), ("lang", pa.string())],
    "labels": [("doc_id", pa.int64()), ("quality", pa.int32())],
    "benchmark": [("item_id", pa.int64()), ("text", pa.string())],
    "pages": [("page_id", pa.int64()), ("url", pa.string()), ("html", pa.string())],
}


@pytest.fixture(scope="session")
def write_corpus(tmp_path_factory):
    """Return a function that writes tables to a new directory; omitted tables are empty."""

    def write_tables(**tables: list[tuple]) -> str:
        folder = tmp_path_factory.mktemp("corpus")
        for name, fields in _SCHEMAS.items():
            schema = pa.schema(fields)
            rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
            pq.write_table(
                pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet"
            )
        return str(folder)

    return write_tables


@pytest.fixture(scope="session")
def odd_corpus(write_corpus):
    shared = generate_text(1, 40)
    texts = [
        f"{shared}\nCC BY, cc-by! ALL rights\nreserved",
        f"{generate_text(2, 9)} {shared} {shared}",
    ]
    rows = [*make_edge_case_rows(), *enumerate(texts)]
    return write_corpus(
        documents=[(*row, "en" if row[0] % 2 else None) for row in rows],
        labels=[(row[0], [0, 1, None][row[0] % 3]) for row in rows],
        benchmark=[(1, shared), (2, None), (None, "")],
        pages=[(1, None, None), (2, "", "<p>text"), (3, "http://a.example/", "")],
    )
