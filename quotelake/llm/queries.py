"""Queries that run each corpus operator on its full input table in a dataset directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm import bpe, dataset
from quotelake.llm.dataset import held_out, read_labels, read_table
from quotelake.llm.jaccard_join import JaccardJoin, Similarity
from quotelake.llm.language_model import score_language_model
from quotelake.llm.license_rules import PHRASE, RULES, LicenseRule
from quotelake.llm.licenses import scan_licenses
from quotelake.llm.main_text import extract_main_text
from quotelake.llm.quality_classifier import NeighbourModel, score_quality
from quotelake.llm.quality_rules import apply_rules, calibrate
from quotelake.llm.quality_signals import measure
from quotelake.llm.storage import materialize
from quotelake.llm.top_k import top_k_search
from quotelake.llm.toxicity import ToxicityModel, score_toxicity

# Every occurrence of these phrases is counted, regardless of whether a signature rule matches.
WATCHED_PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing menus, ads, comments and other boilerplate."""
    pages = extract_main_text(read_table(spark, data_dir, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return pages.select(
        "page_id", "url", "text", n_chars, "n_blocks", "n_content_blocks"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words, symbols and repeats, and apply quality rules calibrated per language."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    metrics = materialize(measure(docs).drop("text"), "measures")
    flagged = apply_rules(
        metrics, calibrate(metrics, read_labels(spark, data_dir, "quality"))
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    broken_rules = F.array_join("broken_rules", ",").alias("broken_rules")
    return flagged.select("doc_id", *count_cols, "base_failed", "kept", broken_rules)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a model trained with one seventh of the documents held out."""
    scores = score_language_model(
        read_table(spark, data_dir, "documents"),
        ~held_out(dataset.LANGUAGE_MODEL_HOLDOUT),
    )
    renamed = scores.withColumnsRenamed(
        {"training": "held_out", "unigram_score": "base_score"}
    )
    return renamed.withColumn("held_out", ~F.col("held_out"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans, training with one fifth of the labels held out."""
    docs = read_table(spark, data_dir, "documents")
    model = ToxicityModel.fit(
        docs, read_labels(spark, data_dir, "toxic", dataset.TOXICITY_HOLDOUT)
    )
    return score_toxicity(docs, model).select(
        *_prediction_columns(dataset.TOXICITY_HOLDOUT), "spans"
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count, with SHA-256 digests of the token ids and the decoded text."""
    return bpe.round_trip(
        read_table(spark, data_dir, "documents"), dataset.read_vocabulary()
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates, linking documents whose three-word shingles have Jaccard similarity of at least 0.9."""
    return JaccardJoin.of(
        read_table(spark, data_dir, "documents"), Similarity(width=3, threshold=0.9)
    ).components()


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected licenses, highest confidence and ``WATCHED_PHRASES`` match positions."""

    def format_labels(detections: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(detections["label"])), ",")

    phrase_rules = [
        LicenseRule(PHRASE, label, f"`{phrase}`")
        for phrase, label in WATCHED_PHRASES.items()
    ]
    phrase_matches = F.filter(
        "detections", lambda detection: detection["evidence"] == PHRASE.name
    )
    return scan_licenses(
        read_table(spark, data_dir, "documents"), [*phrase_rules, *RULES]
    ).select(
        "doc_id",
        "n_words",
        F.size(phrase_matches).cast("long").alias("n_base"),
        F.array_min(phrase_matches["first_word"]).alias("first_word"),
        F.array_max(phrase_matches["first_word"]).alias("last_word"),
        format_labels(phrase_matches).alias("base_labels"),
        format_labels(F.col("detections")).alias("labels"),
        F.coalesce(F.array_max("detections.confidence"), F.lit(0.0)).alias("score"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the source mix takes from each document, with the source's size and target."""
    return dataset.standard_mix(read_table(spark, data_dir, "documents")).taken()


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours of every 20th embedding by inner product, after quantizing to steps of 1/64."""

    def quantize(component: Column) -> Column:
        return F.when(
            F.abs(component) < float("inf"), F.floor(component.cast("double") * 64)
        )

    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", F.transform("embedding", quantize).alias("vector")
    )
    return top_k_search(vectors.where(F.col("vec_id") % 20 == 0), vectors, k=20)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality using a k-NN classifier trained with one third of the labels held out."""
    docs = read_table(spark, data_dir, "documents")
    model = NeighbourModel.fit(
        docs, read_labels(spark, data_dir, "quality", dataset.QUALITY_HOLDOUT)
    )
    return score_quality(docs, model).select(
        *_prediction_columns(dataset.QUALITY_HOLDOUT)
    )


def _prediction_columns(holdout: tuple[int, int]) -> list[Column]:
    predicted = (F.col("score") >= 0.5).cast("int")
    return [
        F.col("doc_id"),
        held_out(holdout).alias("held_out"),
        F.col("score"),
        predicted.alias("predicted"),
    ]
