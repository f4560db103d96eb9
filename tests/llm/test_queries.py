"""Test the built-in corpus jobs and the pipeline on generated tables and edge-case rows."""

from collections import Counter
from random import Random

import duckdb
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.comparison import sort_rows, collect_sorted
from tests.llm.corpus import (
    documents,
    replace_random_words,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tillhouse.llm import queries
from tillhouse.llm.tables import read_table
from tillhouse.plain_sql import load_sql
from tillhouse.sources.scratch import materialize


def make_corpus(spark, rows):
    docs = documents(spark, rows, "lang string, source string")
    return docs.withColumn("n_chars", F.length("text").cast("long"))


@pytest.mark.parametrize("name", ["archived_pages", "document_groups"])
def test_job_matches_reference_sql(spark, medium_dir, name):
    with duckdb.connect() as connection:
        for table in ("documents", "pages"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM read_parquet('{medium_dir}/{table}.parquet')"
            )
        expected = connection.sql(load_sql("tillhouse.llm", name))
        result = getattr(queries, f"run_{name}")(spark, medium_dir)
        assert (result.columns, collect_sorted(result)) == (
            expected.columns,
            sort_rows(expected.fetchall()),
        )


def test_language_id_is_accurate_on_held_out_documents(spark, medium_dir):
    result = queries.run_languages(spark, medium_dir).join(
        read_table(spark, medium_dir, "documents"), "doc_id"
    )
    assert (
        result.filter("held_out")
        .agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int")))
        .first()[0]
        > 0.97
    )


def test_each_stage_processes_previous_stage_output(spark):
    rng = Random(6)
    passage = generate_text(rng, 60)
    original = generate_text(rng, 200)
    first_line = generate_text(rng, 40)
    texts = [
        original,
        "12 34",
        passage,
        f"{first_line}\n{passage}",
        passage,
        replace_random_words(rng, original, 1),
    ]
    docs = make_corpus(
        spark, [(doc_id, text, "xx", "one") for doc_id, text in enumerate(texts)]
    )
    outputs = []
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, ""))
        outputs.append(docs.orderBy("doc_id").collect())
    identified, line_deduped, near_deduped, mixed, packed = (
        [row.doc_id for row in rows] for rows in outputs
    )
    assert (identified, line_deduped, near_deduped) == (
        [0, 2, 3, 4, 5],
        [0, 2, 3, 5],
        [0, 2, 3],
    )
    assert tuple(outputs[2][2]) == (3, first_line, "xx", "one", len(first_line))
    assert (
        set(Counter(mixed).values()) == {1, 2}
        and set(mixed) == {0, 2, 3}
        and packed == mixed
    )


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("language_id", [-7, 4, 5, 5, 6, 6, 2**62, None]),
        ("line_dedup", [-7, 1, 2, 3, 4, 5, 5, 6, 2**62, None, None]),
        ("jaccard_join", [-7, 1, 2, 3, 4, 5, 6, 2**62, None, None]),
    ],
)
def test_filter_stages_handle_edge_case_rows(spark, name, kept):
    rows = [
        (doc_id, text, "xx" if doc_id == 5 else None, None)
        for doc_id, text in make_edge_case_documents()
    ]
    docs = with_conflicting_columns(make_corpus(spark, rows))
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, "")
    assert result.dtypes == docs.dtypes
    assert collect_sorted(result.select("doc_id", "removed_lines", "score")) == [
        (doc_id, "extra", "extra") for doc_id in kept
    ]


@pytest.mark.parametrize("rows", [[], make_edge_case_documents()], ids=["empty", "odd"])
def test_pipeline_runs_end_to_end(spark, tmp_path, rows):
    docs = with_conflicting_columns(
        make_corpus(spark, [(*row, "xx", None) for row in rows])
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {row.doc_id for row in packed} == {
        doc_id for doc_id, text in rows if (text or "").strip()
    }
