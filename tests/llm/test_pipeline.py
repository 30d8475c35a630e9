"""Tests for each pipeline stage, and for queries on edge-case tables and under task failures."""

import random
import re
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrameWriter

import corpus_pipeline
from redletter.llm import __main__ as command
from redletter.llm import queries, queries_sql
from redletter.llm.exact_dedup import find_copies
from redletter.llm.substring_dedup import remove_repeated_passages
from redletter.sources.scratch import materialise
from redletter.sources.tables import read_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    load_fixture_texts,
    random_words,
    with_clashing_columns,
)
from tests.support import (
    assert_matches_sql,
    bag,
    get_test_data_dir,
    physical_plan,
    write_table,
)

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality BIGINT, toxic BIGINT",
    "pages": "page_id BIGINT, url STRING, html STRING",
}


def write_data_dir(data_dir, **tables):
    for name, schema in SCHEMAS.items():
        write_table(data_dir / f"{name}.parquet", tables.get(name, []), schema)
    return str(data_dir)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    rng = random.Random(15)
    clean_words = [random_words(rng, 200) for _ in range(200)] + [
        random_words(rng, 200_000)
    ]
    texts = dict(enumerate(map(" ".join, clean_words)))
    low_quality = dict(
        enumerate([*EDGE_CASE_TEXTS[:6], *EDGE_CASE_TEXTS[9:]], start=1000)
    )
    duplicates = {2000 + n: "\n".join(clean_words[n]) for n in range(20)}
    near_duplicates = {
        3000 + n: " ".join([*apply_random_edits(rng, clean_words[n], 1), "end"])
        for n in (5, 30, 200)
    }
    documents = [
        (doc_id, text, None, [None, "hot", "hot", "cold"][doc_id % 4], None)
        for doc_id, text in (texts | low_quality | duplicates | near_duplicates).items()
    ]
    labels = [(n, 1, 0) for n in range(90)] + [(90, 0, 0), (91, 1, 1), (92, None, None)]
    data_dir = write_data_dir(
        tmp_path, documents=documents + documents[:3], labels=labels
    )

    source_df = docs_df = with_clashing_columns(
        read_table(spark, data_dir, "documents")
    )
    ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.schema.names == source_df.schema.names and bag(docs_df) <= bag(
            source_df
        )
        docs_df = materialise(stage(spark, docs_df, data_dir), name)
        ids_by_stage[name] = sorted(
            row.doc_id for row in docs_df.select("doc_id").collect()
        )

    assert ids_by_stage["quality_rules"] == sorted(
        [0, 1, 2, *texts, *duplicates, *near_duplicates]
    )
    assert ids_by_stage["exact_dedup"] == [*texts, *near_duplicates]
    assert ids_by_stage["near_dedup"] == [*texts]
    assert 50 < len(set(ids_by_stage["mix"])) == len(ids_by_stage["mix"]) < len(texts)
    assert ids_by_stage["bpe_encode"] == ids_by_stage["mix"]
    assert docs_df.where(
        "NOT round_trip OR length(token_ids) != 4 * n_tokens"
    ).isEmpty()


def test_mix_keeps_all_documents_when_corpus_matches_weights(spark, tmp_path):
    rng = random.Random(17)
    documents = [
        (n, " ".join(random_words(rng, 50)), None, "xyz"[n % 3], None)
        for n in range(60)
    ]
    data_dir = write_data_dir(
        tmp_path, documents=documents, labels=[(n, 1, 0) for n in range(60)]
    )
    docs_df = read_table(spark, data_dir, "documents")
    assert bag(corpus_pipeline.mix(spark, docs_df, data_dir)) == bag(docs_df)


def test_full_pipeline_encodes_subset_of_fixture_documents(spark):
    rows = corpus_pipeline.run(spark, get_test_data_dir("sf0.001")).collect()
    assert 50 < len({row.doc_id for row in rows if row.round_trip}) == len(rows) < 200


def test_cli_writes_query_result(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(command, "open_session", lambda: spark)
    data_dir = write_data_dir(tmp_path, pages=[(1, "u", "<p>Hello.")])
    command.main(["main_text", "--data", data_dir, "--output", str(tmp_path / "out")])
    assert spark.read.parquet(str(tmp_path / "out")).collect() == [
        (1, "u", "Hello.", 6)
    ]


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.exact_dedup, queries_sql.EXACT_DEDUP_SQL),
        (queries.jaccard_components, queries_sql.NEAR_DEDUP_SQL),
        (queries.substring_dedup, queries_sql.SUBSTRING_DEDUP_SQL),
    ],
    ids=["copies", "near copies", "passages"],
)
def test_query_matches_sql_on_fixture_and_edge_case_texts(spark, tmp_path, query, sql):
    rows = [*load_fixture_texts(), *enumerate(2 * EDGE_CASE_TEXTS, start=-100)]
    data_dir = write_data_dir(
        tmp_path, documents=[(*row, None, None, None) for row in rows]
    )
    assert_matches_sql(query(spark, data_dir), sql, data_dir)


@pytest.mark.parametrize("n_rows", [0, 1], ids=["no rows", "a row of nulls"])
def test_all_queries_handle_empty_tables_and_null_rows(spark, tmp_path, n_rows):
    tables = {
        name: [(7, *[None] * ddl.count(","))] * n_rows for name, ddl in SCHEMAS.items()
    }
    data_dir = write_data_dir(tmp_path, **tables)
    with ThreadPoolExecutor(4) as executor:
        results = executor.map(
            lambda query: query(spark, data_dir).collect(), command.QUERIES.values()
        )
        assert corpus_pipeline.run(spark, data_dir).collect() == []
        assert list(map(len, results)) == [n_rows] * 10


@pytest.mark.parametrize(
    "query", [queries.balanced_shards, queries.exact_dedup, queries.soft_mix]
)
def test_native_query_plans_have_no_python_operators_or_cross_joins(
    spark, monkeypatch, query
):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    plans.append(physical_plan(query(spark, get_test_data_dir("sf0.001"))))
    assert not re.search("Python|Arrow|Pandas|RDD|Cartesian|NestedLoop", "".join(plans))


@pytest.mark.parametrize("operator", [find_copies, remove_repeated_passages])
def test_results_are_deterministic_under_task_retries_and_row_reordering(
    spark, operator
):
    def reorder_and_fail_first_attempt(batches):
        for batch in batches:
            yield batch.take(random.sample(range(len(batch)), len(batch)))
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("lost on purpose")

    docs_df = read_table(spark, get_test_data_dir("sf0.001"), "documents")
    results = [
        operator(df)
        for df in (
            docs_df,
            docs_df.mapInArrow(reorder_and_fail_first_attempt, docs_df.schema),
        )
    ]
    assert sorted(results[0].collect()) == sorted(results[1].collect())
