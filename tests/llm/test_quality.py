"""Tests that quality metrics match a pure Python reference and that each rule flags the expected documents."""

import random
from collections import Counter

from pyspark.sql import functions as F

from fleetlife.llm.quality import Rule, assess, drop_low_quality
from tests.llm.support import EDGE_CASE_TEXTS, generate_words, split_words
from tests.support import make_df, get_physical_plan, to_sorted_tuples


def compute_reference_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def failed_rules(spark, texts, **options) -> list[list[str]]:
    docs = make_df(spark, "n long, text string", list(enumerate(texts)))
    return [
        assessment.failed_rules
        for _, assessment in to_sorted_tuples(
            docs.select("n", assess("text", **options).alias("verdict"))
        )
    ]


def test_metrics_match_python_reference(spark):
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices(["a ", "b ", "a\n", "\t", "| "], k=rng.randrange(40)))
        for _ in range(300)
    ]
    texts = EDGE_CASE_TEXTS + random_texts
    docs = make_df(spark, "n long, text string", list(enumerate(texts))).select(
        "n", assess("text").alias("m")
    )
    actual = to_sorted_tuples(
        docs,
        "n",
        "m.n_words",
        "m.word_chars",
        "m.n_symbols",
        "m.n_dup_lines",
        "m.n_repeat_words",
    )
    assert actual == [
        (n, *compute_reference_metrics(text)) for n, text in enumerate(texts)
    ]


def test_each_rule_flags_only_its_target_defect(spark):
    words = generate_words(random.Random(2), 100)
    # Synthetic low-quality texts, keyed by the rule each should fail.
    cases = {
        "too_short": " ".join(words[:9]),
        "repeated_phrases": " ".join(words + words[:12]),
        "word_length": " ".join(word * 5 for word in words[:20]),
        "symbols": " ".join(words) + " " + "#" * 11,
        "few_stop_words": " ".join(word + "x" for word in words),
        "repeated_lines": " ".join(words) + "\nhome" * 4,
        "short_lines": "\n".join(f"{word} {i}" for i, word in enumerate(words)),
    }
    assert failed_rules(spark, [" ".join(words), *cases.values()]) == [
        [],
        *([name] for name in cases),
    ]
    assert failed_rules(spark, [None, ""]) == [["too_short"]] * 2


def test_custom_rule_ratio_bounds_are_inclusive(spark):
    rules = [Rule("stops", "n_stop_words", per="n_words", least=1 / 3, most=0.5)]
    texts = ["Och, b c", "och b", "och b c d", "och", None]
    assert failed_rules(spark, texts, rules=rules, stop_words=["och"]) == [
        [],
        [],
        ["stops"],
        ["stops"],
        [],
    ]
    assert failed_rules(spark, texts, rules=[]) == [[]] * 5


def test_filter_agrees_with_labels_without_shuffle_or_python_udf(spark, sample_tables):
    docs = spark.read.parquet(f"{sample_tables}/documents.parquet").withColumn(
        "n_words", F.lit("mine")
    )
    filtered_docs = drop_low_quality(docs)
    plan = get_physical_plan(filtered_docs)
    assert (
        filtered_docs.columns == docs.columns
        and "Exchange" not in plan
        and "Python" not in plan
    )
    labels = spark.read.parquet(f"{sample_tables}/labels.parquet")
    total_counts, retained_counts = (
        dict(to_sorted_tuples(df.groupBy("quality").count()))
        for df in (labels, labels.join(filtered_docs, "doc_id"))
    )
    assert (
        retained_counts[1] > 0.95 * total_counts[1]
        and retained_counts.get(0, 0) < 0.05 * total_counts[0]
    )
