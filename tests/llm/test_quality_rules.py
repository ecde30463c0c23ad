"""Test quality counts against a pure Python reference, and the false rejection bound of the calibrated cutoffs."""

import math
import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from quotelake.llm.binomial import binomial_cdf
from quotelake.llm.quality_rules import RiskLimit, apply_rules, calibrate
from quotelake.llm.quality_signals import SIGNALS, measure
from tests.builders import collect_dicts, collect_sorted_tuples, values
from tests.llm.corpus import (
    documents,
    sort_nulls_first,
    labels,
    edge_case_documents,
    edge_case_rows,
    generate_text,
    table,
    split_words,
)

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_quality_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    base_failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_counts_match_python_reference(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("aaaB#|é🚀\xa0    \n\n\t\r\x0b", k=rng.randrange(300)))
        for _ in range(400)
    ]
    half_repeated = " ".join([*map(str, range(30)), *"abc" * 10])
    texts += [half_repeated, half_repeated + " a"]
    assert collect_sorted_tuples(
        measure(documents(spark, texts)), "doc_id", *COUNT_COLUMNS
    ) == [(i, *reference_quality_counts(text)) for i, text in enumerate(texts)]


def test_binomial_cdf_matches_exact_values(spark):
    def exact_cdf(k, n):
        return float(
            sum(Fraction(math.comb(n, i) * 19 ** (n - i), 20**n) for i in range(k + 1))
        )

    cases = [
        (0, 0),
        (0, 1),
        (0, 59),
        (1, 20),
        (3, 21),
        (7, 7),
        (40, 3000),
        (140, 3000),
        (400, 3000),
    ]
    cdf_df = table(spark, "k long, n long", cases).select(
        "k", "n", binomial_cdf(F.col("k"), F.col("n"), 0.05)
    )
    assert collect_sorted_tuples(cdf_df) == [
        (k, n, pytest.approx(exact_cdf(k, n), rel=1e-9)) for k, n in cases
    ]


def generate_document_metrics(spark, num_docs, seed):
    """Generate labelled document metrics, 20% of them low quality.

    The signal distributions of the two classes overlap and are shifted upward
    for "fr". The "rare" language has too few documents to calibrate.
    """
    df = spark.range(num_docs).withColumns(
        {"doc_id": F.col("id"), "label": (F.col("id") % 5 > 0).cast("int")}
    )
    lang = F.when(F.col("id") % 997 == 0, "rare").otherwise(
        F.lit(["en", "fr", None])[(F.col("id") % 3).cast("int")]
    )
    shift = 500 * (1 - F.col("label")) + F.when(lang == "fr", 40).otherwise(0)
    signal = (
        shift
        + 280 * (F.rand(seed) + F.rand(seed + 1)) * (2 - F.col("label"))
        - 280 * (1 - F.col("label"))
    ).cast("int")
    signals = F.array(F.least(signal, F.lit(1000)), *[F.lit(0)] * (len(SIGNALS) - 1))
    return df.withColumns(
        {
            "lang": lang,
            "signals": signals,
            "base_failed": F.lit(False),
            "text_hash": F.xxhash64("id"),
        }
    )


def test_held_out_false_rejection_rate_is_within_limit_per_stratum(spark, at_scale):
    labelled_df = generate_document_metrics(spark, 30_000, seed=1)
    limit = RiskLimit(false_rejection=0.01)
    cutoffs_df = calibrate(labelled_df.drop("label"), labelled_df, limit=limit)
    assert values(cutoffs_df, "stratum") == [None, "en", "fr"]
    assert all(row["p_value"] <= 0.05 / 4 for row in collect_dicts(cutoffs_df))

    held_out_groups = apply_rules(
        generate_document_metrics(spark, 100_000, seed=5), cutoffs_df
    ).groupBy("lang", "label")
    for lang, is_good, rejection_rate in collect_sorted_tuples(
        held_out_groups.agg(F.avg((~F.col("kept")).cast("int")))
    ):
        assert (
            rejection_rate == 0
            if lang == "rare"
            else rejection_rate <= 0.01 if is_good else rejection_rate > 0.7
        )


def test_cutoff_is_rejected_in_stratum_where_it_exceeds_risk_limit(spark):
    rng = random.Random(2)
    # Uppercase text is low quality in most of the corpus, but 10% of the good texts in "caps" are also uppercase.
    doc_specs = [("caps", i % 10 == 0, 1) for i in range(300)] + [
        ("en", i % 2 == 0, i % 2) for i in range(1200)
    ]
    texts = [
        generate_text(rng, 60).upper() if is_upper else generate_text(rng, 60)
        for _, is_upper, _ in doc_specs
    ]
    metrics_df = measure(documents(spark, texts, [lang for lang, _, _ in doc_specs]))
    result_df = apply_rules(
        metrics_df,
        calibrate(metrics_df, labels(spark, [is_good for _, _, is_good in doc_specs])),
    )
    assert values(result_df.where("kept"), "doc_id") == [
        i for i, (_, _, is_good) in enumerate(doc_specs) if is_good
    ]


def test_calibration_ignores_duplicate_texts(spark):
    docs = documents(spark, [generate_text(random.Random(3), 60)] * 2000)
    assert calibrate(measure(docs), labels(spark, [1] * 2000)).isEmpty()


def test_handles_edge_case_rows(spark):
    labels_df = table(
        spark, "doc_id long, label int", [(1, 0), (4, 1), (4, 0), (5, None), (None, 1)]
    )
    metrics_df = measure(edge_case_documents(spark))
    expected = [
        (doc_id, *counts, not counts[-1])
        for doc_id, text, *_ in edge_case_rows()
        for counts in [reference_quality_counts(text)]
    ]
    assert collect_sorted_tuples(
        apply_rules(metrics_df, calibrate(metrics_df, labels_df)),
        "doc_id",
        *COUNT_COLUMNS,
        "kept",
    ) == sort_nulls_first(expected)
    assert apply_rules(
        metrics_df.limit(0), calibrate(metrics_df.limit(0), labels_df)
    ).isEmpty()
