"""From raw documents to a tokenised training mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the dataset directory containing the ``documents`` and
``labels`` tables. Every stage except the last preserves its input columns. The first stage filters out null or empty
text, but all stages handle it, along with nulls in other columns, duplicate rows, extra columns and empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm import bpe, dataset
from quotelake.llm.batches import sanitize_text
from quotelake.llm.jaccard_join import JaccardJoin, Similarity
from quotelake.llm.quality_classifier import NeighbourModel, score_quality
from quotelake.llm.quality_rules import apply_rules, calibrate
from quotelake.llm.quality_signals import measure
from quotelake.llm.storage import broadcast_if_small, materialize
from quotelake.session import build_session


def keep_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short or repetitive, or fail a quality rule calibrated for their language."""
    signals_df = materialize(
        measure(docs.select("doc_id", "text", "lang")).drop("text"), "measures"
    )
    rule_results_df = apply_rules(
        signals_df, calibrate(signals_df, dataset.read_labels(spark, sf_dir, "quality"))
    )
    rejected_df = materialize(
        rule_results_df.where("NOT kept").select(
            F.struct("doc_id", "lang", "text_hash").alias("row")
        ),
        "rejected",
    )
    join_key = F.struct(
        docs["doc_id"], docs["lang"], F.xxhash64(docs["text"]).alias("text_hash")
    )
    return docs.join(
        broadcast_if_small(rejected_df), join_key == rejected_df["row"], "left_anti"
    )


def keep_by_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose nearest neighbours are mostly labelled low quality.

    Documents are kept if the vote is tied or there are no labels. The model is fitted on the unfiltered ``documents``
    table, which still contains the negative examples removed by the quality rules.
    """
    labels_df = dataset.read_labels(spark, sf_dir, "quality", dataset.QUALITY_HOLDOUT)
    model = NeighbourModel.fit(
        dataset.read_table(spark, sf_dir, "documents"), labels_df
    )
    scoring_input_df = docs.select("text", F.struct("*").alias("original"))
    return (
        score_quality(scoring_input_df, model)
        .where(F.col("score") >= 0.5)
        .select("original.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest ID in each cluster of near-duplicates.

    Clusters use a Jaccard similarity threshold of 0.8 on five-word shingles. Documents with no words are always kept.
    """
    return JaccardJoin.of(docs, Similarity(width=5, threshold=0.8)).one_of_each()


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample, truncate or drop documents to meet each source's target, and recompute ``n_chars`` if present."""
    mixed_df = dataset.standard_mix(docs).documents()
    return (
        mixed_df.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else mixed_df
    )


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and ``round_trip`` (whether decoding gives the sanitized text)."""
    decoded_df = bpe.round_trip(docs, dataset.read_vocabulary())
    return decoded_df.withColumn(
        "round_trip", F.col("decoded") == sanitize_text()
    ).drop("text", "decoded")


STAGES = [
    ("quality_rules", keep_by_rules),
    ("quality_classifier", keep_by_classifier),
    ("near_duplicates", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("bpe_tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet for the next stage to read."""
    docs = dataset.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data-dir",
        required=True,
        help="folder with documents.parquet and labels.parquet",
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the token ids, as Parquet"
    )
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).write.parquet(arguments.output)
