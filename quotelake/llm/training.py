"""Label resolution and bounded sampling of labelled texts for training classifiers."""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.llm.batches import sanitize_text
from quotelake.operators.frames import small_frame


@dataclass(frozen=True)
class SampleLimits:
    """Upper limits on the size of a training sample, regardless of corpus size."""

    documents: int = 6000
    text_bytes: int = 20 * 2**20


def resolve_labels(labels: DataFrame) -> DataFrame:
    """Return one ``label`` (0 or 1) per ``doc_id`` by majority vote. Ties resolve to 1; other values are ignored."""
    valid = labels.where(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
    return valid.groupBy("doc_id").agg(
        (F.avg("label") >= 0.5).cast("int").alias("label")
    )


def collect_labelled_sample(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits, balanced: bool = False
) -> pa.Table:
    """Collect ``doc_id``, ``text`` and ``label`` for a sample of distinct labelled texts, selected in hash order.

    Selection uses ids, hashes and sizes, so only the selected texts are shuffled, and it is independent of
    partitioning. A text that exceeds the remaining byte budget is skipped, never truncated. With ``balanced``, each
    class gets half of ``limits``; otherwise the original class distribution is preserved.
    """
    texts = docs.select(
        "doc_id", sanitize_text().alias("text"), F.xxhash64("text").alias("hash")
    )
    distinct = (
        texts.select("doc_id", "hash", F.octet_length("text").alias("size"))
        .join(resolve_labels(labels), "doc_id")
        .groupBy("hash", "size")
        .agg(
            F.min("doc_id").alias("doc_id"),
            (F.avg("label") >= 0.5).cast("int").alias("label"),
        )
    )
    strata = [F.col("label") == 0, F.col("label") == 1] if balanced else [F.lit(True)]
    per_stratum = [
        distinct.where(stratum).orderBy("hash").limit(limits.documents // len(strata))
        for stratum in strata
    ]
    candidates = per_stratum[0].union(per_stratum[1]) if balanced else per_stratum[0]

    remaining_bytes = [limits.text_bytes // len(strata)] * len(strata)
    selected_rows = []
    for row in sorted(candidates.collect()):
        stratum = row.label if balanced else 0
        if row.size <= remaining_bytes[stratum]:
            remaining_bytes[stratum] -= row.size
            selected_rows.append(row.asDict())

    selected_docs = F.broadcast(
        small_frame(docs.sparkSession, selected_rows, distinct.schema)
    )
    sample = texts.join(selected_docs, ["doc_id", "hash"]).distinct().toArrow()
    return sample.sort_by("hash").select(["doc_id", "text", "label"])
