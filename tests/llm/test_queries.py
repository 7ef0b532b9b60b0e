"""Test the corpus queries on sample data and the pipeline on synthetic documents."""

import html
import os
import random
import re
from collections import Counter

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.support import (
    DOCS_WITH_SOURCE_SCHEMA,
    random_words,
    collect_row_counts,
    table,
    with_conflicting_columns,
)
from wedgework.llm import queries
from wedgework.llm.__main__ import main
from wedgework.llm.token_files import read_token_files
from wedgework.plans.scratch import materialize


def sample(scale, table_name=None):
    sf_dir = f"{os.environ['TEST_DATA_DIR']}/{scale}"
    return pq.read_table(f"{sf_dir}/{table_name}.parquet") if table_name else sf_dir


def write_inputs(spark, input_dir, docs, items=()):
    with_conflicting_columns(
        table(spark, docs, DOCS_WITH_SOURCE_SCHEMA), "score", "size", "matches"
    ).write.parquet(f"{input_dir}/documents.parquet")
    table(spark, items, "item_id bigint, text string").write.parquet(
        f"{input_dir}/benchmark.parquet"
    )
    table(spark, [], "doc_id bigint, toxic int").write.parquet(
        f"{input_dir}/labels.parquet"
    )
    return str(input_dir)


@pytest.mark.parametrize("name", ["texts_without_boilerplate", "repeated_passages"])
def test_queries_match_reference_sql(spark, tmp_path, name):
    rows = (
        sample("sf0.001", "documents").select(["doc_id", "text", "source"]).to_pylist()
    )
    docs = [*(tuple(row.values()) for row in rows), (-1, None, None), (-2, "", "a")]
    input_dir = write_inputs(spark, tmp_path, docs)
    connection = duckdb.connect()
    connection.register("documents", pq.read_table(f"{input_dir}/documents.parquet"))
    expected = connection.sql(getattr(queries, f"{name.upper()}_SQL")).fetchall()
    assert collect_row_counts(getattr(queries, name)(spark, input_dir)) == Counter(
        expected
    )


def test_license_findings_count_base_phrases_separately(spark, tmp_path):
    text = "MIT license, Lesser General Public License, mit-license"
    input_dir = write_inputs(spark, tmp_path, [(1, text, "a"), (2, None, "a")])
    assert sorted(queries.license_findings(spark, input_dir).collect()) == [
        (1, 8, 3, 0, 6, "gpl,mit", "gpl,lgpl,mit", 1.0),
        (2, 0, 0, None, None, "", "", 0.0),
    ]


def test_toxicity_recall_and_precision_on_held_out_labels(spark):
    labels = {
        row["doc_id"]: row["toxic"] for row in sample("sf0.1", "labels").to_pylist()
    }
    rows = queries.toxicity_scores(spark, sample("sf0.1")).filter("held_out").collect()
    confusion_matrix = Counter(
        (labels[row.doc_id], row.predicted) for row in rows if row.doc_id in labels
    )
    assert confusion_matrix[1, 1] >= 0.85 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[1, 1] >= 0.95 * (
        confusion_matrix[1, 1] + confusion_matrix[0, 1]
    )


def test_recall_on_sample_embeddings(spark):
    vectors = np.array(
        sample("sf0.1", "embeddings").sort_by("vec_id")["embedding"].to_pylist()
    )
    expected = {
        (query, neighbor)
        for query in range(0, len(vectors), 100)
        for neighbor in np.argsort(np.linalg.norm(vectors - vectors[query], axis=1))[
            1:11
        ]
    }
    actual = collect_row_counts(
        queries.embedding_neighbors(spark, sample("sf0.1")), "query_id", "vec_id"
    )
    assert len(actual) == len(expected) and len(expected & actual.keys()) >= 0.9 * len(
        expected
    )


def test_each_pipeline_stage_outputs_expected_documents(spark, tmp_path):
    rng = random.Random(0)
    item, *texts = (" ".join(random_words(rng, 400)) for _ in range(31))
    clean = [(n, text, "ab"[n % 2]) for n, text in enumerate(texts)]
    clean += [(None, "no id", None), (50, None, "a"), (52, "long " * 100_000, "c")]
    # The insult is synthetic test data.
    toxic = (100, "you stupid 1diot", "a")
    leaked = (101, f"see {item}", "a")
    duplicates = [
        (102, texts[0], "b"),
        (103, f"{texts[1]} more", "b"),
        clean[2],
        (51, "", "a"),
    ]
    input_dir = write_inputs(
        spark, tmp_path, [*clean, toxic, leaked, *duplicates], [(0, item)]
    )

    docs, ids_by_stage = spark.read.parquet(f"{input_dir}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES:
        input_columns, docs = docs.columns, materialize(stage(spark, docs, input_dir))
        assert docs.columns == input_columns or name == "token_output"
        ids_by_stage.append(Counter(row.doc_id for row in docs.collect()))
    clean_ids = Counter(doc_id for doc_id, _, _ in clean)
    assert ids_by_stage[0] == clean_ids + Counter([101, 102, 103, 2, 51])
    assert ids_by_stage[1] == clean_ids + Counter([101])
    assert ids_by_stage[2] == clean_ids
    assert (
        ids_by_stage[3] == ids_by_stage[4]
        and ids_by_stage[3][0] == 3
        and 50 not in ids_by_stage[3]
    )


def test_query_runs_from_cli(spark, tmp_path):
    main(["page_main_texts", sample("sf0.001"), str(tmp_path / "texts")])
    pages = {
        row["page_id"]: row["html"] for row in sample("sf0.001", "pages").to_pylist()
    }
    for row in pq.read_table(tmp_path / "texts").to_pylist():
        article = re.search(
            "<article>(.*)</article>", pages.pop(row["page_id"]), re.DOTALL
        )[1]
        assert (
            row["text"].split() == html.unescape(re.sub("<.*?>", " ", article)).split()
        )
    assert not pages


def test_pipeline_handles_empty_tables(spark, tmp_path):
    corpus_pipeline.main([write_inputs(spark, tmp_path, []), str(tmp_path / "out")])
    assert read_token_files(spark, str(tmp_path / "out" / "tokens")).isEmpty()
    manifest = spark.read.parquet(str(tmp_path / "out" / "manifest"))
    assert (
        manifest.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
        and manifest.isEmpty()
    )
