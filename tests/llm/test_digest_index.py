"""Exact duplicates against SQL, and the index over several batches."""

import pytest

from liquida.llm.digest_index import DOCUMENT_DUPLICATES_SQL, deduplicate, document_duplicates, new_index
from tests.oracle import assert_same_rows, duckdb_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_same_as_sql(spark, test_data_dir, folder):
    path = f"{test_data_dir}/{folder}"
    assert_same_rows(document_duplicates(spark, path).collect(), duckdb_rows(path, DOCUMENT_DUPLICATES_SQL))


def test_white_space_and_empty_texts(spark, documents):
    texts = ["a b", "a \t\r\n b", " a b", "a\u00a0b", None, "", " ", "A b", "x" * 100_000, "x" * 100_000]
    got = {r.doc_id: r.keep_id for r in deduplicate(documents(texts), new_index(spark)).collect()}
    assert got == {0: 0, 1: 0, 2: 2, 3: 3, 4: 4, 5: 4, 6: 6, 7: 7, 8: 8, 9: 8}
    assert deduplicate(documents([]), new_index(spark)).count() == 0


def test_later_batches(spark, documents):
    index, first = new_index(spark), documents(["one", "two", "two"]).selectExpr("doc_id + 10 AS doc_id", "text", "'x' AS digest")
    again = [sorted(deduplicate(first, index).collect()) for _ in range(2)]
    assert again[0] == again[1] and [r.kept for r in again[0]] == [True, True, False]
    later = {r.doc_id: (r.keep_id, r.kept) for r in deduplicate(documents(["two", "three", "three"]), index).collect()}
    assert later == {0: (11, False), 1: (1, True), 2: (1, False)}
    assert spark.table(index).count() == 3
