"""Text quality rules: declarative thresholds compiled into a single projection of built-in Spark functions."""

from collections.abc import Collection, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlife.llm.text import WORD, let, split_words

SYMBOL = "[#*$%&|<>]"
REPEAT_WINDOW = 5

# Common function words in English, German, French and Spanish.
STOP_WORDS = tuple("""
    a an and are as at be by for from has have in is it not of on or that the this to was we with you
    als auf das dem den der des die ein eine für im ist mit nicht sich und von zu
    au avec dans de du en est et la le les par pas pour que qui sur un une
    al con del el es las lo los no para por se su una y
    """.split())


class Rule(NamedTuple):
    """A quality rule requiring `least <= measure / per <= most` for texts with at least `from_words` words.

    If `per` is None, the bounds apply to `measure` directly. See `assess` for the available metrics.
    """

    name: str
    measure: str
    per: str | None = None
    least: float | None = None
    most: float | None = None
    from_words: int = 0


BASE_RULES = (
    Rule("too_short", "n_words", least=10),
    Rule("repeated_phrases", "n_repeat_words", per="n_words", most=0.2),
)
# Stop word and line ratios are unreliable for short texts, so those rules have a minimum word count.
DEFAULT_RULES = (
    *BASE_RULES,
    Rule("word_length", "word_chars", per="n_words", least=2.5, most=12),
    Rule("symbols", "n_symbols", per="n_words", most=0.1),
    Rule("few_stop_words", "n_stop_words", per="n_words", least=0.02, from_words=50),
    Rule("repeated_lines", "n_dup_lines", per="n_lines", most=0.5, from_words=50),
    Rule("short_lines", "n_words", per="n_lines", least=3, from_words=50),
)


def assess(
    text: Column | str,
    rules: Sequence[Rule] = DEFAULT_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> Column:
    """Return a struct of quality metrics for the full text, plus the names of violated rules in `failed_rules`.

    - `n_words` and `word_chars`: the word count and the total word length in code points.
    - `n_symbols`: occurrences of the characters `#*$%&|<>`.
    - `n_stop_words`: stop word count, ignoring case and surrounding punctuation. Pass custom `stop_words`
      for languages other than English, German, French and Spanish.
    - `n_lines` and `n_dup_lines`: the number of non-blank lines, and how many duplicate an earlier line.
    - `n_repeat_words`: words covered by any repeated 5-gram, including its first occurrence.

    All metrics are 0 for null or empty text. Bounds are inclusive, and a ratio of 0/0 passes.
    """
    non_null_text = F.coalesce(text, F.lit(""))

    def compute_metrics(parts: Column) -> Column:
        words, lines = parts["words"], parts["lines"]
        stop_matches = F.filter(
            words,
            lambda word: F.lower(F.btrim(word, F.lit(".,;:!?\"'()"))).isin(*stop_words),
        )
        metrics = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(non_null_text, F.lit(SYMBOL)),
            "n_stop_words": F.size(stop_matches),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in metrics.items())
        )

    def apply_rules(metrics: Column) -> Column:
        failed = F.array(
            *(F.when(_violates_rule(rule, metrics), rule.name) for rule in rules)
        ).cast("array<string>")
        return metrics.withField(
            "failed_rules", F.filter(failed, lambda name: name.isNotNull())
        )

    lines = F.filter(F.split(non_null_text, "\n"), lambda line: line.rlike(WORD))
    return let(
        let(
            F.struct(split_words(non_null_text).alias("words"), lines.alias("lines")),
            compute_metrics,
        ),
        apply_rules,
    )


def drop_low_quality(
    docs: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES, text: str = "text"
) -> DataFrame:
    """Return the rows that pass every rule, preserving all columns. Duplicate rows are evaluated independently."""
    return docs.filter(F.size(assess(text, rules)["failed_rules"]) == 0)


def _violates_rule(rule: Rule, metrics: Column) -> Column:
    """Return whether the rule is violated, using integer arithmetic to avoid rounding and division by zero."""

    def compare_to(bound: float) -> Column:
        numerator, denominator = Fraction(bound).limit_denominator().as_integer_ratio()
        return (
            metrics[rule.measure] * denominator
            - (metrics[rule.per] if rule.per else 1) * numerator
        )

    too_low = F.lit(False) if rule.least is None else compare_to(rule.least) < 0
    too_high = F.lit(False) if rule.most is None else compare_to(rule.most) > 0
    return (metrics["n_words"] >= rule.from_words) & (too_low | too_high)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Sorting makes duplicates adjacent, so the cost is O(n log n). Texts without duplicates skip the sort.
    """

    def count_covered(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return (ngram["run"] == F.get(sorted_ngrams, i - 1)["run"]) | (
                ngram["run"] == F.get(sorted_ngrams, i + 1)["run"]
            )

        def count_newly_covered(starts: Column) -> Column:
            return F.transform(
                starts,
                lambda start, i: F.least(
                    F.lit(REPEAT_WINDOW), start - F.get(starts, i - 1)
                ),
            )

        increments = let(
            F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"]),
            count_newly_covered,
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    def count_repeats(ngrams: Column) -> Column:
        indexed = F.transform(
            ngrams,
            lambda ngram, start: F.struct(ngram.alias("run"), start.alias("start")),
        )
        return F.when(
            F.size(F.array_distinct(ngrams)) < F.size(ngrams),
            let(F.sort_array(indexed), count_covered),
        ).otherwise(0)

    starts = F.sequence(F.lit(1), F.size(words) - REPEAT_WINDOW + 1)
    ngrams = F.transform(
        starts, lambda start: F.concat_ws(" ", F.slice(words, start, REPEAT_WINDOW))
    )
    return F.when(F.size(words) > REPEAT_WINDOW, let(ngrams, count_repeats)).otherwise(
        0
    )
