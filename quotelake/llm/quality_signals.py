"""Text statistics and signals for the quality rules, computed with built-in expressions and without a shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.llm.batches import temp_column_name
from quotelake.llm.words import SPACE, WORD, split_words
from quotelake.operators.frames import named

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOL = "[#*$%&|<>]"

# Each signal is an integer from 0 to SCALE. Higher values suggest lower quality.
SIGNALS = (
    "symbols",
    "capitals",
    "digits",
    "punctuation",
    "long_words",
    "short_words",
    "repeats",
    "repeated_lines",
)
SCALE = 1000

_POSITION_BITS = 32


def measure(docs: DataFrame) -> DataFrame:
    """Add or replace the following columns, computed over the full ``text``. Null text is treated as empty.

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols``;
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: the number of words covered by a trigram that occurs more than once in the text;
    - ``base_failed``: whether the text has too few words or too many repeated words;
    - ``signals`` (the values of ``SIGNALS``) and ``text_hash`` (the deduplication key).
    """
    # Each of these is referenced several times, so Spark computes it once instead of inlining it.
    temp_cols = [
        temp_column_name(docs, name)
        for name in ("words", "lines", "marks", "hashed", "suspects")
    ]
    words, lines, special_chars, trigram_keys, candidates = map(F.col, temp_cols)
    text = F.coalesce("text", F.lit(""))
    expressions = (
        split_words(text),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)),
        F.regexp_replace(text, f"[a-z{SPACE[1:-1]}]+", ""),
        _hashed_windows(words),
        _candidate_repeat_windows(words, trigram_keys),
    )
    staged = docs
    for name, expression in zip(temp_cols, expressions, strict=True):
        staged = staged.withColumn(name, expression)

    def count_chars(pattern: str) -> Column:
        return F.length(special_chars) - F.length(
            F.regexp_replace(special_chars, f"{pattern}+", "")
        )

    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": count_chars(SYMBOL),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_words_in_repeats(candidates),
    }
    internal_counts = {
        "lines": F.size(lines),
        "capitals": count_chars(r"\p{Lu}"),
        "digits": count_chars(r"\p{Nd}"),
        "punctuation": count_chars(r"[\p{P}\p{S}]"),
    }
    counts_col = temp_column_name(staged, "tally")
    fields = named(
        {name: count.cast("long") for name, count in (counts | internal_counts).items()}
    )
    # Exploding a single-element array is an optimizer barrier that stops later filters from recomputing the counts.
    with_counts = staged.withColumn(
        counts_col, F.explode(F.array(F.struct(*fields)))
    ).drop(*temp_cols)
    output_cols = {name: F.col(counts_col)[name] for name in counts} | _quality_columns(
        F.col(counts_col)
    )
    return with_counts.withColumns(
        output_cols | {"text_hash": F.xxhash64("text")}
    ).drop(counts_col)


def _hashed_windows(words: Column) -> Column:
    """Pack each trigram's hash (high bits) and position (low bits) into a key, and sort the keys to group by hash."""

    def pack_trigram(start: Column) -> Column:
        trigram_hash = F.xxhash64(words[start], words[start + 1], words[start + 2])
        return F.shiftleft(trigram_hash, _POSITION_BITS).bitwiseOR(start)

    starts = F.when(
        F.size(words) >= 3, F.sequence(F.lit(0), F.size(words) - 3)
    ).otherwise(F.array_repeat(F.lit(0), 0))
    return F.sort_array(F.transform(starts, pack_trigram))


def _candidate_repeat_windows(words: Column, keys: Column) -> Column:
    """Return the text and position of the few trigrams that share a hash with another, sorted by text."""

    def shares_hash(key: Column, i: Column) -> Column:
        prev_diff, next_diff = (
            F.shiftright(key.bitwiseXOR(F.get(keys, i + step)), _POSITION_BITS)
            for step in (-1, 1)
        )
        return (prev_diff == 0) | (next_diff == 0)

    def unpack_trigram(key: Column) -> Column:
        start = key.bitwiseAND(2**_POSITION_BITS - 1).cast("int")
        trigram = F.concat_ws(" ", words[start], words[start + 1], words[start + 2])
        return F.struct(trigram.alias("run"), start.alias("start"))

    return F.sort_array(F.transform(F.filter(keys, shares_hash), unpack_trigram))


def _count_words_in_repeats(candidates: Column) -> Column:
    def is_repeated(trigram: Column, i: Column) -> Column:
        return (trigram["run"] == F.get(candidates, i - 1)["run"]) | (
            trigram["run"] == F.get(candidates, i + 1)["run"]
        )

    repeated = F.filter(candidates, is_repeated)
    word_positions = F.transform(
        repeated, lambda x: F.array(x["start"], x["start"] + 1, x["start"] + 2)
    )
    return F.size(F.array_distinct(F.flatten(word_positions)))


def _quality_columns(counts: Column) -> dict[str, Column]:
    n_words = counts["n_words"]
    n_chars = counts["word_chars"]
    n_repeated = counts["n_repeat_words"]
    ratios = {
        "symbols": (counts["n_symbols"], n_chars),
        "capitals": (counts["capitals"], n_chars),
        "digits": (counts["digits"], n_chars),
        "punctuation": (counts["punctuation"], n_chars),
        "long_words": (n_chars, n_chars + 5 * n_words),
        "short_words": (n_words, n_chars),
        "repeats": (n_repeated, n_words),
        "repeated_lines": (counts["n_dup_lines"], counts["lines"]),
    }
    signals = [
        F.floor(SCALE * count / F.greatest(total, F.lit(1))).cast("int")
        for count, total in map(ratios.get, SIGNALS)
    ]
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeated > MAX_REPEATED_PERCENT * n_words
    )
    return {"base_failed": base_failed, "signals": F.array(*signals)}
