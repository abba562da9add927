"""Quality rules: a table of thresholds, compiled into one projection of built-in Spark expressions."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    get,
    length,
    lit,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from oddhours.llm.columns import (
    WORD_PATTERN,
    let,
    window_starts,
    expand_struct,
    split_words,
)

# The most common function words in English, German, French and Spanish.
STOP_WORDS = (
    *"the of and to a in is that it for was on with as be this by are at from have".split(),
    *"der die und den von zu das mit sich für des auf ist im nicht dem ein eine".split(),
    *"de la le et les un en du que une est pour dans qui au sur par pas".split(),
    *"el y los se del las por con una no para su es al".split(),
)

REPEAT_WINDOW = 8


@dataclass(frozen=True)
class QualityRule:
    """Inclusive bounds on a metric from `compute_text_metrics`, or on its ratio to another metric."""

    name: str
    measure: str
    per: str | None = None
    least: float | None = None
    most: float | None = None

    def is_broken(self, metrics: Column) -> Column:
        """Return whether the rule fails. Ratios are compared in exact decimals without division, so 0/0 passes."""
        value = metrics[self.measure]
        denominator = metrics[self.per] if self.per else lit(1)
        lower, upper = (
            lit(bound).cast("decimal(18, 6)") * denominator
            for bound in (self.least, self.most)
        )
        return coalesce((value < lower) | (value > upper), lit(False))


BASE_RULES = (
    QualityRule("too_short", "n_words", least=20),
    QualityRule("repetitive", "n_repeat_words", per="n_words", most=0.3),
)

RULES = (
    *BASE_RULES,
    QualityRule("odd_word_length", "word_chars", per="n_words", least=2.5, most=12),
    QualityRule("many_symbols", "n_symbols", per="n_words", most=0.1),
    QualityRule("few_stop_words", "n_stop_words", per="n_words", least=0.04),
    QualityRule("repeated_lines", "n_dup_lines", per="n_lines", most=0.4),
    QualityRule("short_lines", "n_words", per="n_lines", least=3),
)


def _count_repeat_words(words: Column) -> Column:
    """Count the words covered by n-grams that occur more than once in the text.

    Sorting makes duplicate n-grams adjacent. Most texts have none, so a cheaper hash check runs first.
    """

    def get_ngram(start: Column) -> Column:
        return F.slice(words, start, REPEAT_WINDOW)

    def find_duplicate_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            return (ngram.text == get(ngrams, index - 1).text) | (
                ngram.text == get(ngrams, index + 1).text
            )

        return sort_array(F.filter(ngrams, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        # The first n-gram has no predecessor, so its distance is null, which `least` ignores.
        increments = transform(
            starts,
            lambda start, i: F.least(start - get(starts, i - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    starts = window_starts(words, REPEAT_WINDOW)
    hashes = transform(starts, lambda start: xxhash64(get_ngram(start)))
    ngrams = transform(
        starts,
        lambda start: struct(
            concat_ws(" ", get_ngram(start)).alias("text"), start.alias("start")
        ),
    )
    count = let(let(sort_array(ngrams), find_duplicate_starts), count_covered_words)
    return when(
        size(array_distinct(hashes)) < size(words) - REPEAT_WINDOW + 1, count
    ).otherwise(0)


def compute_text_metrics(
    text: Column, stop_words: Sequence[str] = STOP_WORDS
) -> Column:
    """Return a struct of the counts used by quality rules. Lines without words are not counted."""
    text = coalesce(text, lit(""))
    stop_word_variants = [
        variant
        for word in stop_words
        for variant in (word, word.capitalize(), word.upper())
    ]

    def build_metrics(words: Column, lines: Column) -> Column:
        metrics = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeat_words(words),
            "n_lines": size(lines),
            "n_stop_words": size(
                F.filter(words, lambda word: word.isin(stop_word_variants))
            ),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in metrics.items())
        )

    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        split_words(text),
        lambda words: let(non_blank_lines, lambda lines: build_metrics(words, lines)),
    )


def assess_quality(
    text: Column,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> Column:
    """Return the `compute_text_metrics` struct, extended with the names of the `failed_rules` and a `kept` flag."""

    def evaluate_rules(metrics: Column) -> Column:
        names = array(
            *(when(rule.is_broken(metrics), rule.name) for rule in rules)
        ).cast("array<string>")
        failed_rules = array_compact(names)
        return metrics.withField("failed_rules", failed_rules).withField(
            "kept", size(failed_rules) == 0
        )

    return let(compute_text_metrics(text, stop_words), evaluate_rules)


def apply_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Add the fields of `assess_quality` to every document, without a shuffle.

    A null text is treated as empty: all its counts are 0 and it fails `too_short`. Rows are evaluated independently,
    so duplicates get identical results. Runtime per text is O(n log n) in the number of words.
    """
    return expand_struct(docs, assess_quality(col("text"), rules, stop_words))
