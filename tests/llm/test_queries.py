"""Tests for the named corpus queries on the sample dataset."""

import hashlib
import html
import os
import re
import zlib

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame
from tokenizers import Tokenizer

from quotelake.llm import dataset, queries, sql
from quotelake.llm.__main__ import main
from tests.builders import collect_dicts, collect_sorted_tuples
from tests.oracle import assert_same_table, run_sql


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.nearest_vectors, sql.NEAREST_VECTORS),
        (queries.similar_documents, sql.SIMILAR_DOCUMENTS),
        (queries.quality_verdicts, sql.QUALITY_COUNTS),
        (queries.license_findings, sql.WATCHED_PHRASE_PLACES),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_exact_columns_match_reference_sql(spark, data_dir, query, statement):
    expected = run_sql(data_dir, statement, ["documents", "embeddings"])
    assert_same_table(
        query(spark, data_dir).select(expected.column_names).toArrow(), expected
    )


def test_page_main_text_matches_article_content(spark, data_dir):
    def extract_article(page_html):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page_html, re.DOTALL)[1]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    pages = pq.read_table(f"{data_dir}/pages.parquet").sort_by("page_id").to_pylist()
    expected = [
        (
            page["page_id"],
            extract_article(page["html"]),
            len(extract_article(page["html"])),
        )
        for page in pages
    ]
    assert (
        collect_sorted_tuples(
            queries.page_main_text(spark, data_dir), "page_id", "text", "n_chars"
        )
        == expected
    )


def test_token_digests_match_reference_tokenizer(spark, data_dir):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], dataset.VOCABULARY_FILE)
    )

    def compute_digests(text):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        hash_inputs = ",".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        return len(ids), *(
            hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs
        )

    docs = pq.read_table(f"{data_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    assert collect_sorted_tuples(queries.token_round_trip(spark, data_dir)) == [
        (doc["doc_id"], *compute_digests(doc["text"])) for doc in docs
    ]


def test_language_model_outperforms_unigram_baseline_on_held_out_documents(
    spark, data_dir
):
    rows = collect_dicts(queries.language_model_scores(spark, data_dir))
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 7 == 2) for row in rows
    )
    assert sum(row["score"] - row["base_score"] for row in rows if row["held_out"]) > 0


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.toxicity_scores, "toxic"), (queries.quality_scores, "quality")],
)
def test_predicts_held_out_labels_without_leakage(
    spark, data_dir, tmp_path, query, label
):
    scores_df = query(spark, data_dir)
    labels_df = dataset.read_table(spark, data_dir, "labels")
    held_out_df = scores_df.where("held_out").join(labels_df, "doc_id")
    assert (
        held_out_df.agg(
            F.avg((F.col("predicted") == F.col(label)).cast("int"))
        ).first()[0]
        >= 0.95
    )

    flipped_label = (
        F.when(F.col("held_out"), 1 - F.col(label)).otherwise(F.col(label)).alias(label)
    )
    labels_df.join(scores_df, "doc_id").select("doc_id", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    assert collect_sorted_tuples(
        query(spark, str(tmp_path)), "doc_id", "score"
    ) == collect_sorted_tuples(scores_df, "doc_id", "score")


@pytest.mark.parametrize("query", [queries.quality_verdicts, queries.source_mix])
def test_quality_rules_and_source_mix_avoid_python_udfs_and_scan_text_once(
    spark, data_dir, monkeypatch, capsys, query
):
    original_write = DataFrame.write.fget
    monkeypatch.setattr(
        DataFrame, "write", property(lambda df: df.explain() or original_write(df))
    )
    query(spark, data_dir).explain()
    plans = capsys.readouterr().out
    assert not re.findall(
        "Python|Pandas|Arrow|RDD|CartesianProduct|BroadcastNestedLoopJoin", plans
    )
    assert len(re.findall(r"FileScan parquet \[[^\]]*text#", plans)) == 1


def test_cli_writes_full_result(spark, data_dir, tmp_path):
    main(
        [
            "license_findings",
            "--data-dir",
            data_dir,
            "--output",
            str(tmp_path / "found"),
        ]
    )
    assert (
        pq.read_table(tmp_path / "found").num_rows
        == pq.read_table(f"{data_dir}/documents.parquet").num_rows
    )
