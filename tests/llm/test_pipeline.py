"""Test the corpus pipeline stages individually and end to end."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from quotelake.llm.storage import materialize
from tests.builders import collect_dicts, collect_sorted_tuples, values
from tests.llm.corpus import (
    documents,
    edge_case_documents,
    edge_case_rows,
    generate_text,
    table,
    split_words,
)

STAGES = dict(corpus_pipeline.STAGES)
CLEAN, JUNK = range(400), range(400, 500)
SHORT, COPY, NEAR_COPY, QUOTING = range(500, 504)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(1)
    path = tmp_path_factory.mktemp("corpus")
    clean = [generate_text(rng, 120) for _ in CLEAN]
    junk = [generate_text(rng, 80).replace(" ", "### ") for _ in JUNK]
    special_cases = [
        "Too short.",
        clean[0],
        f"{clean[1]} and more",
        f"{clean[2][:300]} {generate_text(rng, 90)}",
    ]
    documents(
        spark, [*clean, *junk, *special_cases], sources=("a", "b", "c")
    ).write.parquet(f"{path}/documents.parquet")
    labels = [(doc_id, int(doc_id in CLEAN)) for doc_id in (*CLEAN[:350], *JUNK[:70])]
    table(spark, "doc_id long, quality int", labels).write.parquet(
        f"{path}/labels.parquet"
    )
    return str(path)


@pytest.mark.parametrize(
    ("stage", "dropped"),
    [
        ("quality_rules", {*JUNK, SHORT}),
        ("quality_classifier", set(JUNK)),
        ("near_duplicates", {COPY, NEAR_COPY}),
    ],
)
def test_filter_stage_drops_only_expected_documents(spark, folder, stage, dropped):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    assert collect_sorted_tuples(STAGES[stage](spark, docs, folder)) == [
        row for row in collect_sorted_tuples(docs) if row[0] not in dropped
    ]


def test_pipeline_outputs_tokenized_mix_of_clean_documents(spark, folder):
    rows = collect_dicts(corpus_pipeline.run(spark, folder))
    assert all(
        row["round_trip"] and row["n_tokens"] == len(row["token_ids"]) > 0
        for row in rows
    )
    epochs = Counter(row["doc_id"] for row in rows)
    assert set(epochs) <= {*CLEAN, QUOTING} and max(epochs.values()) == 2
    # The highest-weight source reaches the two-epoch cap, and the lowest-weight source is only partially sampled.
    assert {epochs[doc_id] for doc_id in CLEAN[::3]} == {2} and {
        epochs[doc_id] for doc_id in CLEAN[2::3]
    } == {0, 1}


@pytest.mark.parametrize("stage", STAGES)
def test_handles_edge_case_rows(spark, folder, stage):
    docs = materialize(edge_case_documents(spark), "odd")
    result_df = materialize(STAGES[stage](spark, docs, folder), stage)
    doc_ids = values(result_df, "doc_id")
    if stage == "bpe_tokens":
        assert values(result_df, "round_trip") == [True] * len(edge_case_rows())
    else:
        assert result_df.schema == docs.schema
    if stage == "quality_rules":
        assert doc_ids == [None, 4, 4, 4, 5, 6]
    elif stage == "quality_classifier":
        assert doc_ids.count(4) == 3
    elif stage == "near_duplicates":
        assert doc_ids == [None, None, -(2**63), 1, 2, 3, 4, 4, 6, 7]
    elif stage == "source_mix":
        input_words, output_words = (
            sum(len(split_words(text)) for text in values(df, "text"))
            for df in (docs, result_df)
        )
        assert output_words == pytest.approx(1.5 * input_words, abs=2)

    empty_df = STAGES[stage](spark, materialize(docs.limit(0), "empty"), folder)
    assert empty_df.isEmpty() and empty_df.columns == result_df.columns
