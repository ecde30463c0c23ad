"""Readers for the corpus tables in a dataset directory, and settings shared by the named queries and the pipeline."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.errors import ConfigurationError
from quotelake.llm.bpe import Vocabulary
from quotelake.llm.mixing import MixPlan, Mixer, round_robin_weights

VOCABULARY_FILE = "byte_bpe_50k.json"

# Holdout split excluded from each model's training data: (number of folds, held-out fold).
LANGUAGE_MODEL_HOLDOUT = (7, 2)
TOXICITY_HOLDOUT = (5, 0)
QUALITY_HOLDOUT = (3, 1)

# Source weights (assigned round-robin), mix size as a multiple of the corpus size, and maximum epochs per source.
SOURCE_WEIGHTS = (5, 2, 1)
MIX_VOLUME = 1.5
MAX_EPOCHS = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``pages`` or ``embeddings`` table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out(holdout: tuple[int, int]) -> Column:
    """Return whether the CRC-32 of ``doc_id``, cast to string, falls in the held-out fold; false for a null id."""
    num_folds, holdout_fold = holdout
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(holdout_fold)


def read_labels(
    spark: SparkSession,
    data_dir: str,
    column: str,
    holdout: tuple[int, int] | None = None,
) -> DataFrame:
    """Read ``doc_id`` and ``column`` (aliased to ``label``) from the labels table, excluding any held-out rows."""
    labels = read_table(spark, data_dir, "labels").select(
        "doc_id", F.col(column).alias("label")
    )
    return labels.where(~held_out(holdout)) if holdout else labels


def read_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the byte-level vocabulary from ``tokenizer_dir`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ConfigurationError(
            f"Set TOKENIZER_DIR to the folder that holds {VOCABULARY_FILE}"
        )
    return Vocabulary.load(os.path.join(tokenizer_dir, VOCABULARY_FILE))


def standard_mix(docs: DataFrame) -> MixPlan:
    """Build the mix plan for ``docs`` using this module's source weights, volume and epoch limit."""
    return Mixer(MIX_VOLUME, MAX_EPOCHS).mix(docs, round_robin_weights(SOURCE_WEIGHTS))
