"""Check that queries with an exact result match equivalent SQL that operates on the raw words."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from gridmarket.equivalent_sql import get_equivalent_sql
from gridmarket.llm import queries
from tests.compare import run_sql
from tests.llm.texts import make_text

QUERIES = [
    queries.repeated_passages,
    queries.repeated_lines,
    queries.near_duplicate_groups,
    queries.benchmark_leaks,
    queries.source_divergence,
]


@pytest.fixture(scope="module")
def odd_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    page = "\n".join(make_text(line, 20) for line in range(6))
    question = make_text(100, 14)
    texts = [
        *(
            None,
            "",
            " \n\n\n ",
            "Two words",
            "two\tWORDS",
            "again " * 120,
            "same\n" * 8,
        ),
        *(page, page, page.upper(), f" é😀 {page}\v", page.replace("\n", " \r\n")),
        *(
            f"{make_text(101, 30)}\n{page}\n{question.title()}?",
            question[:-16],
            question[:-24],
        ),
    ]
    benchmark_items = {
        "item_id": [1, 1, None, 2, 3],
        "text": [*[question] * 3, None, "two words"],
    }
    data_dir = tmp_path_factory.mktemp("corpus")
    metadata_columns = {
        "lang": ["xx"] * len(texts),
        "source": [text and text[0] for text in texts],
    }
    documents = pa.table(
        {"doc_id": range(len(texts)), "text": texts, **metadata_columns}
    )
    pq.write_table(documents, data_dir / "documents.parquet")
    pq.write_table(pa.table(benchmark_items), data_dir / "benchmark.parquet")
    return str(data_dir)


@pytest.mark.parametrize("query", QUERIES)
@pytest.mark.parametrize("tables", ["odd_corpus", "sample"])
def test_query_matches_equivalent_sql(spark, request, tables, query):
    data_dir = request.getfixturevalue(tables)
    actual = query(spark, data_dir).toArrow()
    expected = run_sql(get_equivalent_sql(query), data_dir)
    assert actual.column_names == expected.column_names
    sort_keys = [
        (field.name, "ascending")
        for field in actual.schema
        if not field.type.num_fields
    ]
    sorted_results = (
        table.sort_by(sort_keys).to_pylist() for table in (actual, expected)
    )
    for actual_row, expected_row in zip(*sorted_results, strict=True):
        assert actual_row == expected_row
