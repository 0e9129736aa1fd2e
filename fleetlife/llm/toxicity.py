"""Toxicity scoring based on maximum-scoring segments.

1. Estimate each word's log-odds of appearing in a toxic text from labelled documents, using Dirichlet priors.
2. Give neutral words a small penalty, so a linear scan finds every passage where toxic words outweigh them.
3. Assign each passage an E-value: the expected number of passages scoring at least as high in a clean text
   of the same length. Such chance scores follow an extreme-value distribution (Karlin and Altschul, 1990).
4. Sum `-ln(E-value)` over the significant passages and calibrate it to a probability by logistic regression.

Steps 3 and 4 are fitted on out-of-fold scores, so they reflect the errors expected on unseen texts.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlife.llm.joins import bounded_sample
from fleetlife.llm.runtime import (
    WorkerSingleton,
    limit_arrow_batch_size,
    checkpoint_and_cleanup,
)
from fleetlife.llm.segments import find_maximal_segments
from fleetlife.llm.text import TextBatch, let, sanitize_text

TOXICITY_THRESHOLD = 0.7

_FOLDS = 5
# Words are also counted by prefix, so rare inflections of the same insult pool their counts.
_STEM_LENGTHS = (4, 6)
# The prior on a term's toxic/clean proportions is a mixture of two Dirichlet distributions. Nearly all terms
# are neutral: centred on the corpus base rate with a pseudo-count of 20 texts. The rest skew heavily toxic.
_NEUTRAL_WEIGHT = 20.0
_TOXIC_PRIOR = (4.0, 0.2)
_TOXIC_TERM_SHARE = 0.002
# Words below this log-odds are treated as neutral; twenty of them offset one unit of log-odds.
_MIN_LOG_ODDS = 1.0
_DEFAULT_TERM_SCORE = -0.05
# A passage is significant if its E-value is below this threshold.
_MAX_E_VALUE = 0.5

_PASSAGE_TYPE = pa.struct(
    {"start": pa.int64(), "end": pa.int64(), "log_odds": pa.float64()}
)


class NullDistribution(NamedTuple):
    """Null model for clean text: per word, `rate * exp(-decay * (x - floor))` passages reach a log-odds of `x`."""

    rate: float
    floor: float
    decay: float

    def significant(self, scan_result: Column) -> Column:
        """Return the statistically significant passages of a scanned text, adding `surprise` as `-ln(E-value)`."""

        def with_surprise(passage: Column) -> Column:
            surprise = self.decay * (passage["log_odds"] - self.floor) - F.log(
                self.rate * scan_result["n_words"]
            )
            return passage.withField("surprise", surprise)

        scored_passages = F.transform(scan_result["passages"], with_surprise)
        return F.filter(
            scored_passages,
            lambda passage: passage["surprise"] > -math.log(_MAX_E_VALUE),
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Model fitted by `fit_toxicity`. Lexicon terms ending in `-` are word prefixes."""

    lexicon: dict[str, float]
    chance: NullDistribution
    intercept: float
    slope: float

    def assess(self, spark: SparkSession, text: Column | str) -> Column:
        """Return a struct of the full text's toxicity probability (`score`) and its significant `passages`.

        Each passage has `start` and `end` (zero-based code point offsets, end exclusive), `log_odds` and
        `surprise`. Reads only the text column and requires no shuffle. Null and empty texts have no passages,
        and any text without passages gets the minimum score. Identical texts get identical results.
        """

        def build_result(passages: Column) -> Column:
            score = 1 / (1 + F.exp(-self.intercept - self.slope * _evidence(passages)))
            return F.struct(score.alias("score"), passages.alias("passages"))

        return let(
            let(
                _find_passages(spark, [self.lexicon], text, F.lit(0)),
                self.chance.significant,
            ),
            build_result,
        )


def fit_toxicity(
    docs_df: DataFrame,
    labels_df: DataFrame,
    max_labelled: int = 50_000,
    max_terms: int = 200_000,
) -> ToxicityModel:
    """Fit a model on the `text` of documents whose `doc_id` has a `toxic` label of 0 or 1.

    Samples at most `max_labelled` labels by id hash, and selects the lexicon from the `max_terms` terms most
    associated with toxic texts. Null ids, other label values and other columns are ignored. Texts are
    deduplicated and treated as toxic if any duplicate is labelled toxic. Unless both classes are present,
    all texts get the same score: the smoothed fraction of toxic examples, or 0.5 if there are no examples.
    """
    spark = docs_df.sparkSession
    limit_arrow_batch_size(spark)
    valid_labels_df = (
        labels_df.filter(F.col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    texts_df = docs_df.select("doc_id", sanitize_text("text").alias("text"))
    labelled_df = texts_df.join(
        bounded_sample(valid_labels_df, "doc_id", max_labelled), "doc_id"
    )
    deduplicated_df = labelled_df.groupBy("text").agg(F.max("toxic").alias("toxic"))
    examples_df = checkpoint_and_cleanup(
        deduplicated_df.withColumn("fold", F.pmod(F.xxhash64("text"), F.lit(_FOLDS)))
    )

    n_examples, n_toxic = examples_df.agg(
        F.count("*"), F.count_if(F.col("toxic") == 1)
    ).first()
    base_rate = (n_toxic + 1) / (n_examples + 2)
    terms, counts = _find_candidate_terms(examples_df, base_rate, max_terms)
    total_counts = counts.sum(axis=0)
    out_of_fold_lexicons = [
        _build_lexicon(terms, total_counts - fold_counts, base_rate)
        for fold_counts in counts
    ]

    scan_result = _find_passages(spark, out_of_fold_lexicons, "text", F.col("fold"))
    scanned_df = checkpoint_and_cleanup(
        examples_df.select("toxic", scan_result.alias("scanned"))
    )
    null_dist = _fit_null_distribution(
        scanned_df.filter("toxic = 0").select("scanned.*")
    )
    evidence = scanned_df.select(
        _evidence(null_dist.significant(F.col("scanned"))).alias("evidence"), "toxic"
    ).toArrow()
    coefficients = _fit_logistic(
        evidence["evidence"].to_numpy(), evidence["toxic"].to_numpy() == 1
    )
    return ToxicityModel(
        _build_lexicon(terms, total_counts, base_rate), null_dist, *coefficients
    )


def drop_toxic(
    docs_df: DataFrame,
    model: ToxicityModel,
    threshold: float = TOXICITY_THRESHOLD,
    text: str = "text",
) -> DataFrame:
    """Keep rows whose toxicity score is below the threshold, preserving all columns."""
    return docs_df.filter(model.assess(docs_df.sparkSession, text)["score"] < threshold)


class _WordBatch:
    """A batch of texts split into lowercase alphanumeric words, where word `i` is `distinct[sequence[i]]`."""

    def __init__(self, texts: pa.Array) -> None:
        # Prepend a space so that words cannot span text boundaries.
        batch = TextBatch(pc.binary_replace_slice(texts, 0, 0, " "))
        is_alnum = np.strings.isalnum(batch.code_points.view("U1"))
        boundaries = np.flatnonzero(np.diff(is_alnum, prepend=False, append=False))
        encoded_words = (
            batch.pieces(np.append(0, boundaries))
            .take(np.arange(1, len(boundaries), 2))
            .dictionary_encode()
        )
        self.distinct = pc.utf8_lower(encoded_words.dictionary.cast(pa.string()))
        self.sequence = encoded_words.indices.to_numpy()
        self.bounds = np.searchsorted(boundaries[::2], batch.bounds)
        self.text_no = np.repeat(np.arange(len(texts)), np.diff(self.bounds))
        self.spans = boundaries.reshape(-1, 2) - (batch.bounds[self.text_no, None] + 1)

    def terms(self) -> Iterator[pa.Array]:
        """Yield the distinct words, then their prefixes for each stem length."""
        yield self.distinct
        for length in _STEM_LENGTHS:
            yield pc.binary_join_element_wise(
                pc.utf8_slice_codeunits(self.distinct, 0, length), "", "-"
            )


def _find_passages(
    spark: SparkSession,
    lexicons: list[dict[str, float]],
    text: Column | str,
    lexicon_index: Column,
) -> Column:
    """Return a struct of a text's `n_words` and all its maximum-scoring `passages` under the selected lexicon."""
    score_table = WorkerSingleton(spark, _build_score_table, lexicons)

    @F.arrow_udf(
        "n_words long, passages array<struct<start: long, end: long, log_odds: double>>"
    )
    def toxic_passages(texts: pa.Array, lexicon_indices: pa.Array) -> pa.Array:
        vocabulary, scores_by_lexicon = score_table.get()
        words = _WordBatch(texts)
        term_indices = (
            pc.index_in(terms, vocabulary).fill_null(len(vocabulary)).to_numpy()
            for terms in words.terms()
        )
        max_scores = reduce(
            np.maximum, (scores_by_lexicon[indices] for indices in term_indices)
        )
        scores = max_scores[words.sequence, lexicon_indices.to_numpy()[words.text_no]]
        passages = [
            [
                (
                    words.spans[start + segment.start, 0],
                    words.spans[start + segment.end - 1, 1],
                    segment.score,
                )
                for segment in find_maximal_segments(scores[start:end])
            ]
            for start, end in zip(words.bounds, words.bounds[1:])
        ]
        columns = [
            pa.array(np.diff(words.bounds)),
            pa.array(passages, pa.list_(_PASSAGE_TYPE)),
        ]
        return pa.StructArray.from_arrays(columns, ["n_words", "passages"])

    return toxic_passages(sanitize_text(text), lexicon_index)


def _build_score_table(lexicons: list[dict[str, float]]) -> tuple[pa.Array, np.ndarray]:
    """Build the vocabulary and a term-by-lexicon score matrix whose last row is for out-of-vocabulary terms."""
    terms = sorted(set().union(*lexicons))
    scores = [
        [lexicon.get(term, _DEFAULT_TERM_SCORE) for lexicon in lexicons]
        for term in (*terms, None)
    ]
    return pa.array(terms, pa.string()), np.array(scores)


def _find_candidate_terms(
    examples_df: DataFrame, base_rate: float, limit: int
) -> tuple[list[str], np.ndarray]:
    """Return terms overrepresented in toxic texts, and their document frequencies by fold, label and term."""
    count_cols = [f"n_{fold}_{label}" for fold in range(_FOLDS) for label in (0, 1)]

    def count_document_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = _WordBatch(batch["text"])
            col_index_by_text = 2 * batch["fold"].to_numpy() + batch["toxic"].to_numpy()
            for terms in map(pc.dictionary_encode, words.terms()):
                term_text_keys = np.sort(
                    terms.indices.to_numpy().astype(np.int64)[words.sequence]
                    * len(batch)
                    + words.text_no
                )
                term_indices, text_indices = np.divmod(
                    term_text_keys[np.diff(term_text_keys, prepend=-1) > 0], len(batch)
                )
                counts = np.zeros((len(count_cols), len(terms.dictionary)), np.int64)
                np.add.at(counts, (col_index_by_text[text_indices], term_indices), 1)
                yield pa.record_batch(
                    [terms.dictionary, *counts], names=["term", *count_cols]
                )

    partial_counts_df = examples_df.mapInArrow(
        count_document_frequencies,
        ", ".join(["term string", *(f"{name} long" for name in count_cols)]),
    )
    totals_df = partial_counts_df.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )
    n_texts = sum(map(F.col, count_cols))
    n_toxic = sum(map(F.col, count_cols[1::2]))
    association = (n_toxic - base_rate * n_texts) / F.sqrt(n_texts)
    top_terms = (
        totals_df.filter((n_toxic > 1) & (association > 0))
        .orderBy(association.desc(), "term")
        .limit(limit)
        .toArrow()
    )
    return top_terms["term"].to_pylist(), np.array(
        [top_terms[name].to_numpy() for name in count_cols]
    ).reshape(_FOLDS, 2, len(top_terms))


def _build_lexicon(
    terms: list[str], counts: np.ndarray, base_rate: float
) -> dict[str, float]:
    """Map each informative term to the log-odds ratio of its posterior mean toxic rate against the base rate."""
    n_clean, n_toxic = counts
    log_gamma = np.vectorize(math.lgamma, otypes=[float])

    def log_marginal_likelihood(a: float, b: float) -> np.ndarray:
        posterior_log_beta = (
            log_gamma(n_toxic + a)
            + log_gamma(n_clean + b)
            - log_gamma(n_toxic + n_clean + a + b)
        )
        return posterior_log_beta - (
            math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
        )

    log_joint_toxic = math.log(_TOXIC_TERM_SHARE) + log_marginal_likelihood(
        *_TOXIC_PRIOR
    )
    log_joint_neutral = math.log1p(-_TOXIC_TERM_SHARE) + log_marginal_likelihood(
        _NEUTRAL_WEIGHT * base_rate, _NEUTRAL_WEIGHT * (1 - base_rate)
    )
    p_toxic = np.exp(log_joint_toxic - np.logaddexp(log_joint_toxic, log_joint_neutral))
    posterior_mean = (
        p_toxic * (n_toxic + _TOXIC_PRIOR[0]) / (n_toxic + n_clean + sum(_TOXIC_PRIOR))
        + (1 - p_toxic) * base_rate
    )
    log_odds = np.log(posterior_mean / (1 - posterior_mean)) - math.log(
        base_rate / (1 - base_rate)
    )
    return {
        term: score
        for term, score in zip(terms, log_odds.tolist())
        if score >= _MIN_LOG_ODDS
    }


def _fit_null_distribution(clean_df: DataFrame) -> NullDistribution:
    """Fit an exponential tail to the above-median passage scores of clean texts.

    One pseudo-observation with an excess of 1, as exact log-odds would give, keeps the fit well defined.
    """
    passages_df = clean_df.select(F.explode("passages.log_odds").alias("log_odds"))
    threshold = passages_df.agg(F.median("log_odds")).first()[0] or 0.0
    tail_df = passages_df.filter(F.col("log_odds") > threshold)
    n_tail, total_excess = tail_df.agg(
        F.count("*"), F.sum((F.col("log_odds") - threshold).cast("decimal(28, 9)"))
    ).first()
    n_words = clean_df.agg(F.sum("n_words")).first()[0] or 1
    return NullDistribution(
        (n_tail + 1) / n_words, threshold, (n_tail + 1) / (float(total_excess or 0) + 1)
    )


def _evidence(significant_passages: Column) -> Column:
    return F.log1p(
        F.aggregate(
            significant_passages["surprise"],
            F.lit(0.0),
            lambda acc, surprise: acc + surprise,
        )
    )


def _fit_logistic(evidence: np.ndarray, is_toxic: np.ndarray) -> tuple[float, float]:
    """Fit the intercept and slope by Newton's method. Platt's smoothed targets keep them finite on separable data."""
    n_toxic = is_toxic.sum()
    n_clean = (~is_toxic).sum()
    if not (
        n_toxic and n_clean and evidence[is_toxic].mean() > evidence[~is_toxic].mean()
    ):
        return math.log((n_toxic + 1) / (n_clean + 1)), 0.0
    order = np.lexsort((is_toxic, evidence))
    design_matrix = np.column_stack([np.ones(len(order)), evidence[order]])
    targets = np.where(
        is_toxic[order], (n_toxic + 1) / (n_toxic + 2), 1 / (n_clean + 2)
    )
    weights = np.zeros(2)
    for _ in range(50):
        probabilities = np.exp(-np.logaddexp(0, -design_matrix @ weights))
        hessian = (
            design_matrix.T * (probabilities * (1 - probabilities))
        ) @ design_matrix + 1e-6 * np.eye(2)
        weights += np.linalg.solve(hessian, design_matrix.T @ (targets - probabilities))
    return float(weights[0]), float(weights[1])
