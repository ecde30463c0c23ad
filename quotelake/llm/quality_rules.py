"""Quality rules with cutoffs calibrated to bound the false rejection rate (Angelopoulos et al., 2021).

A third of the labelled texts is used to propose increasingly strict cutoff levels. The rest is a holdout, on which an
exact binomial test is run per stratum and level, with the null hypothesis that the level rejects too many good
documents. Levels are tested in a fixed sequence up to the first failure, with a Bonferroni correction across strata,
so the guarantee holds for all strata simultaneously. Each stratum then uses the certified level with the fewest
misclassifications. Only built-in expressions are used.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.llm.batches import temp_column_name
from quotelake.llm.binomial import binomial_cdf
from quotelake.llm.quality_signals import SCALE, SIGNALS
from quotelake.llm.storage import materialize
from quotelake.llm.training import resolve_labels
from quotelake.operators.lookup import lookup_join

# A rule's gain is the number of bad documents it rejects, minus a cost per false rejection. Each level specifies that
# cost and the fraction of the maximum gain at which the cutoff stops tightening.
CUTOFF_LEVELS = (
    (1000, 0.5),
    (1000, 0.9),
    (1000, 1.0),
    (100, 1.0),
    (30, 1.0),
    (10, 1.0),
    (3, 1.0),
)
# Exceeds the maximum signal value, so the rule never fires.
DISABLED_CUTOFF = SCALE + 1


@dataclass(frozen=True)
class RiskLimit:
    """With probability ``confidence``, no stratum's false rejection rate exceeds ``false_rejection``.

    This applies to documents that pass the base rules, assuming the labelled ones are a representative sample.
    """

    false_rejection: float = 0.05
    confidence: float = 0.95

    def __post_init__(self) -> None:
        if not (0 < self.false_rejection < 1 and 0 < self.confidence < 1):
            raise ValueError("The rate and the confidence must lie between 0 and 1")


def calibrate(
    metrics: DataFrame,
    labels: DataFrame,
    stratum_col: str = "lang",
    limit: RiskLimit = RiskLimit(),
) -> DataFrame:
    """Calibrate cutoffs from the output of ``measure`` and from ``labels`` (``doc_id``, and ``label`` 1 for good).

    Returns one row per stratum with a certified level: ``stratum``, ``rung`` (the level index), ``cutoffs`` (in
    ``SIGNALS`` order), ``n_good`` (good holdout texts), ``n_lost`` (false rejections among them) and ``p_value``.
    All labels are used. Texts are deduplicated, null is a separate stratum, and ties go to the most lenient level.
    Strata with too few labels to reach significance are omitted.
    """
    texts = (
        metrics.where(~F.col("base_failed"))
        .select("doc_id", F.col(stratum_col).alias("stratum"), "text_hash", "signals")
        .join(resolve_labels(labels), "doc_id")
        .groupBy("stratum", "text_hash", "signals")
        .agg((F.avg("label") >= 0.5).alias("good"))
    )
    texts = materialize(texts, "labelled")
    is_training = F.col("text_hash") % 3 == 0
    cutoffs_by_level = F.array(*map(F.lit, _propose_cutoffs(texts.where(is_training))))

    is_rejected = F.size(_violated_rules(F.col("signals"), F.col("cutoffs"))) > 0
    trials = (
        texts.where(~is_training)
        .select("*", F.posexplode(cutoffs_by_level).alias("rung", "cutoffs"))
        .groupBy("stratum", "rung")
        .agg(
            F.count_if("good").alias("n_good"),
            F.count_if(F.col("good") & is_rejected).alias("n_lost"),
            F.count_if(F.col("good") == is_rejected).alias("mistakes"),
        )
        .withColumn(
            "p_value",
            binomial_cdf(F.col("n_lost"), F.col("n_good"), limit.false_rejection),
        )
    )
    trials = materialize(trials, "trials")
    alpha = (1 - limit.confidence) / max(1, trials.count() // len(CUTOFF_LEVELS))

    window = Window.partitionBy("stratum")
    certified = trials.withColumn(
        "worst", F.max("p_value").over(window.orderBy("rung"))
    ).where(F.col("worst") <= alpha)
    best = certified.withColumn(
        "place", F.row_number().over(window.orderBy("mistakes", "rung"))
    ).where("place = 1")
    cutoffs = cutoffs_by_level[F.col("rung")].alias("cutoffs")
    return materialize(
        best.select("stratum", "rung", cutoffs, "n_good", "n_lost", "p_value"),
        "cutoffs",
    )


def _propose_cutoffs(texts: DataFrame) -> list[list[int]]:
    """Compute a candidate cutoff per level and rule, from histograms of at most ``SCALE + 1`` rows per rule."""
    descending_window = Window.partitionBy("rule").orderBy(F.desc("value"))
    levels = F.array(
        *(
            F.struct(F.lit(cost).alias("cost"), F.lit(share).alias("share"))
            for cost, share in CUTOFF_LEVELS
        )
    )
    candidates = (
        texts.select("good", F.posexplode("signals").alias("rule", "value"))
        .groupBy("rule", "value")
        .agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"))
        .withColumns(
            {name: F.sum(name).over(descending_window) for name in ("good", "bad")}
        )
        .select("*", F.posexplode(levels).alias("rung", "terms"))
        .withColumn("gain", F.col("bad") - F.col("terms.cost") * F.col("good"))
        .withColumn("best", F.max("gain").over(Window.partitionBy("rule", "rung")))
        .where(
            (F.col("best") > 1)
            & (F.col("gain") >= F.col("terms.share") * F.col("best"))
        )
        .groupBy("rung", "rule")
        .agg(F.max("value"))
    )
    cutoffs_by_level = [[DISABLED_CUTOFF] * len(SIGNALS) for _ in CUTOFF_LEVELS]
    for level, rule, cutoff in candidates.collect():
        cutoffs_by_level[level][rule] = cutoff
    return cutoffs_by_level


def _violated_rules(signals: Column, cutoffs: Column) -> Column:
    names = [
        F.when(signals[rule] >= cutoffs[rule], name)
        for rule, name in enumerate(SIGNALS)
    ]
    return F.array_compact(F.array(*names))


def apply_rules(
    metrics: DataFrame, cutoffs: DataFrame, stratum_col: str = "lang"
) -> DataFrame:
    """Add or replace ``broken_rules`` (the signals at or above their cutoffs) and ``kept``.

    A document is kept unless it failed the base rules, as null and empty texts do, or violates a rule. In a stratum
    without cutoffs only the base rules apply. Duplicate rows are preserved, and empty input gives empty output.
    """
    key = temp_column_name(metrics, "stratum")
    cutoffs_col = temp_column_name(metrics, "cutoffs")
    # Wrap the join key in an array to make the join null-safe.
    rules = cutoffs.select(
        F.array("stratum").alias(key), F.col("cutoffs").alias(cutoffs_col)
    )
    joined = lookup_join(
        metrics.withColumn(key, F.array(stratum_col)),
        rules,
        [key],
        spread_by=["doc_id", "text_hash"],
    )
    flagged = joined.withColumn(
        "broken_rules", _violated_rules(F.col("signals"), F.col(cutoffs_col))
    ).drop(key, cutoffs_col)
    return flagged.withColumn(
        "kept", ~F.col("base_failed") & (F.size("broken_rules") == 0)
    )
