"""Text quality filters: thresholds compiled into a single projection of built-in functions.

Each row is evaluated independently on its full text, so there is no shuffle and no Python runs on
the executors. Duplicates and rows with a null ID are evaluated like any other row. Null text has no
words, and a ratio with a zero denominator is 0.
"""

from collections.abc import Sequence
from math import inf
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartload.functions.columns import matching_condition_names
from cartload.llm.expressions import WORD_PATTERN, let, ratio
from cartload.llm.vocabulary import STOP_WORDS

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 3


class Threshold(NamedTuple):
    """A text passes if ``low <= measure <= high``."""

    measure: str
    low: float = -inf
    high: float = inf


# Minimum requirements for training text of any kind.
BASE_THRESHOLDS = (
    Threshold("n_words", low=50),
    Threshold("repeat_word_ratio", high=0.5),
)
PROSE_THRESHOLDS = (
    *BASE_THRESHOLDS,
    Threshold("mean_word_length", low=2.5, high=12),
    Threshold("symbol_ratio", high=0.1),
    Threshold("stop_word_ratio", low=0.05),
    Threshold("capital_ratio", high=0.4),
    Threshold("dup_line_ratio", high=0.5),
    Threshold("bullet_line_ratio", high=0.9),
    Threshold("ellipsis_line_ratio", high=0.5),
)


def evaluate_quality(
    docs: DataFrame,
    thresholds: Sequence[Threshold] = PROSE_THRESHOLDS,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return ``doc_id``, all counts and ratios, the ``failed`` metrics and ``kept`` per row."""
    return docs.select(
        "doc_id", F.inline(F.array(_quality_result(thresholds, stop_words)))
    )


def drop_low_quality(
    docs: DataFrame,
    thresholds: Sequence[Threshold] = PROSE_THRESHOLDS,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that pass every threshold, with all columns unchanged."""
    return docs.filter(
        _quality_result(
            thresholds, stop_words, _max_ignorable_repeat_ratio(thresholds)
        )["kept"]
    )


def _max_ignorable_repeat_ratio(thresholds: Sequence[Threshold]) -> float:
    """Return the largest repeated-word ratio that the thresholds treat the same as zero."""
    max_ratio = 1.0
    for name, low, high in thresholds:
        if name == "n_repeat_words" or (name == "repeat_word_ratio" and low > 0):
            return 0.0
        if name == "repeat_word_ratio":
            max_ratio = min(max_ratio, high)
    return max_ratio


def _quality_result(
    thresholds: Sequence[Threshold],
    stop_words: Sequence[str],
    repeat_tolerance: float = 0.0,
) -> Column:
    """Build a struct of the quality metrics and their threshold results.

    Repeated words are counted as zero if their ratio is provably at most ``repeat_tolerance``.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    tokenized = F.struct(
        F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
    )
    counts = let(
        tokenized,
        lambda doc: _counts(
            text, doc["words"], doc["lines"], stop_words, repeat_tolerance
        ),
    )

    def apply_thresholds(metrics: Column) -> Column:
        violations: dict[str, Column] = {}
        for name, low, high in thresholds:
            violations[name] = violations.get(name, F.lit(False)) | ~metrics[
                name
            ].between(low, high)
        failed = matching_condition_names(violations).cast("array<string>")
        return metrics.withField("failed", failed).withField(
            "kept", F.size(failed) == 0
        )

    return let(let(counts, _with_ratios), apply_thresholds)


def _counts(
    text: Column,
    words: Column,
    lines: Column,
    stop_words: Sequence[str],
    repeat_tolerance: float,
) -> Column:
    n_repeat_words = _words_in_repeated_windows(words)
    if repeat_tolerance > 0:
        needs_exact_count = (
            ratio(_repeated_words_upper_bound(words), F.size(words)) > repeat_tolerance
        )
        n_repeat_words = F.when(needs_exact_count, n_repeat_words).otherwise(0)
    stop_word_forms = sorted(
        {form for word in stop_words for form in (word, word.capitalize())}
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text, F.lit(f"[{SYMBOLS}]")),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_stop_words": F.size(
            F.filter(words, lambda word: word.isin(stop_word_forms))
        ),
        "n_repeat_words": n_repeat_words,
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_bullet_lines": F.size(
            F.filter(lines, lambda line: _starts_with_bullet(F.ltrim(line)))
        ),
        "n_ellipsis_lines": F.size(
            F.filter(lines, lambda line: _ends_with_ellipsis(F.rtrim(line)))
        ),
    }
    return F.struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _with_ratios(counts: Column) -> Column:
    metrics = counts
    for name, numerator, denominator in (
        ("mean_word_length", "word_chars", "n_words"),
        ("symbol_ratio", "n_symbols", "n_words"),
        ("capital_ratio", "n_capitals", "word_chars"),
        ("stop_word_ratio", "n_stop_words", "n_words"),
        ("repeat_word_ratio", "n_repeat_words", "n_words"),
        ("dup_line_ratio", "n_dup_lines", "n_lines"),
        ("bullet_line_ratio", "n_bullet_lines", "n_lines"),
        ("ellipsis_line_ratio", "n_ellipsis_lines", "n_lines"),
    ):
        metrics = metrics.withField(name, ratio(counts[numerator], counts[denominator]))
    return metrics


def _starts_with_bullet(line: Column) -> Column:
    return F.substring(line, 1, 2).isin("- ", "* ", "• ")


def _ends_with_ellipsis(line: Column) -> Column:
    return line.endswith("...") | line.endswith("…")


def _repeated_words_upper_bound(words: Column) -> Column:
    """Compute an upper bound on ``_words_in_repeated_windows`` without sorting.

    Each duplicate n-gram counts both its own words and those of the first occurrence. Hash
    collisions can loosen the bound but never make it too low.
    """
    n_ngrams = F.size(words) - (REPEAT_WINDOW - 1)
    ngrams = F.arrays_zip(
        *(F.slice(words, i + 1, n_ngrams) for i in range(REPEAT_WINDOW))
    )
    n_distinct = F.size(
        F.array_distinct(F.transform(ngrams, lambda ngram: F.xxhash64(ngram)))
    )
    return F.when(
        n_ngrams > 1, (n_ngrams - n_distinct).cast("long") * 2 * REPEAT_WINDOW
    ).otherwise(0)


def _words_in_repeated_windows(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Sorting makes equal n-grams adjacent, so this takes O(n log n) time for n words.
    """
    n_ngrams = F.size(words) - (REPEAT_WINDOW - 1)

    def build_ngram(start: Column) -> Column:
        ngram_text = F.concat_ws(
            " ", *(F.get(words, start + i) for i in range(REPEAT_WINDOW))
        )
        return F.struct(ngram_text.alias("wording"), start.alias("start"))

    def count_covered_words(ngrams: Column) -> Column:
        repeated = F.filter(
            ngrams,
            lambda ngram, i: (ngram["wording"] == F.get(ngrams, i - 1)["wording"])
            | (ngram["wording"] == F.get(ngrams, i + 1)["wording"]),
        )
        positions = F.transform(
            repeated["start"], lambda i: F.sequence(i, i + REPEAT_WINDOW - 1)
        )
        return F.size(F.array_distinct(F.flatten(positions)))

    sorted_ngrams = F.sort_array(
        F.transform(F.sequence(F.lit(0), n_ngrams - 1), build_ngram)
    )
    return F.when(n_ngrams > 1, let(sorted_ngrams, count_covered_words)).otherwise(0)
