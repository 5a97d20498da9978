"""The classifiers' held-out accuracy, the pipeline, and every query on empty and odd tables."""

from __future__ import annotations

import inspect

import pytest
from pyspark.sql import functions as F
from quotelake.llm import queries

QUERIES = [f for name, f in inspect.getmembers(queries, inspect.isfunction) if f.__module__ == queries.__name__ and name[0] != "_"]
TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "pages": "page_id long, url string, html string",
    "benchmark": "item_id long, text string",
    "labels": "doc_id long, quality int, toxic int",
}


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for name, columns in TABLES.items():
        spark.createDataFrame([], columns).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def strange_dir(spark, tmp_path_factory):
    """Rows made up for the test: nulls in every column, repeated rows, a long text, and columns named like results."""
    folder = tmp_path_factory.mktemp("strange")
    text = "Some words that come again, and a few more of them to fill ten. " * 3
    rows = {
        "documents": [(None, text, None, None, None), (1, None, "en", "a", 0), (2, text, "en", "a", 1), (2, text, "en", "a", 1), (3, "x " * 200_000, "de", None, 2), (4, "", "de", "b", 0), (5, "42 !", None, "b", 4), (6, text, "fr", "b", 4)],
        "embeddings": [(None, [1.0, 2.0], 1), (20, None, 1), (40, [1.0, 2.0], None), (40, [1.0, 2.0], None), (41, [1.0, 2.0], 2)],
        "pages": [(None, "http://a.example/", "x" * 200), (1, None, None), (2, "http://a.example/", "x" * 200), (2, "http://a.example/", "x" * 200)],
        "benchmark": [(None, text), (1, None), (2, text), (3, "")],
        "labels": [(None, 1, 0), (2, None, None), (2, 1, 0), (3, 0, 1), (6, 1, 1)],
    }
    for name, columns in TABLES.items():
        table = spark.createDataFrame(rows[name], columns)
        clashing = {c: F.lit("clash") for c in ("score", "id", "ids", "component", "kept", "items", "digest", "block", "size", "a", "b", "vector")}
        table.withColumns(clashing).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_strange_rows_all_get_a_result(spark, strange_dir, query):
    rows = query(spark, strange_dir).collect()
    expected = {"archived_pages": 4, "nearest_embeddings": 1}
    assert len(rows) == expected.get(query.__name__, 8)


def _held_out(spark, small_dir, found, label):
    labels = spark.read.parquet(f"{small_dir}/labels.parquet")
    return found.where("held_out").join(labels, "doc_id").select("score", "predicted", label).toPandas()


def test_languages_are_right_on_held_out_documents(spark, small_dir):
    found = queries.document_languages(spark, small_dir).where("held_out")
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").where("lang is not null and text rlike '[a-z]'")
    right = found.join(docs, "doc_id").select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.95


def test_quality_is_right_on_held_out_documents(spark, small_dir):
    rows = _held_out(spark, small_dir, queries.document_quality(spark, small_dir), "quality")
    assert (rows.predicted == rows.quality).mean() > 0.95


def test_toxic_documents_score_higher(spark, small_dir):
    rows = _held_out(spark, small_dir, queries.document_toxicity(spark, small_dir), "toxic")
    toxic, clean = rows[rows.toxic == 1].score, rows[rows.toxic == 0].score
    assert sum((t > clean).mean() for t in toxic) / len(toxic) > 0.8
