"""Main-text extraction from web pages, using the maximum-scoring subsequence of words and tags.

Words score positive and tags negative, and a single pass finds the contiguous region with the highest total
(Pasternack and Roth, "Extracting Article Text from the Web with Maximum Subsequence Segmentation", 2009).
If a fraction `p` of a token kind is content in labelled pages, a word scores `-ln(1 - p)` and a tag `ln(p)`.

Labels are derived from `article` or `main` landmark elements. Each labelled page is used twice in training,
once with its landmark masked, so that the weights generalize to pages without one.
"""

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlife.llm.joins import bounded_sample
from fleetlife.llm.markup import FURNITURE, LINK, TEXT, Token, tokenize_html
from fleetlife.llm.runtime import limit_arrow_batch_size
from fleetlife.llm.segments import find_best_segment
from fleetlife.llm.text import sanitize_text

# Token locations are relative to the page's landmark. A kind is (location, role, name); there are about 1,600.
INSIDE = "inside"
OUTSIDE = "outside"
UNMARKED = "unmarked"
TokenKind = tuple[str, str, str]

# Prior probability that a token is content, weighted as a pseudocount of two tokens.
_PRIOR_BY_LOCATION = {INSIDE: 0.999, OUTSIDE: 0.001}
_PRIOR_BY_ROLE = {TEXT: 0.6, LINK: 0.25, FURNITURE: 0.1}
_PRIOR_WEIGHT = 2


@dataclass(frozen=True)
class ContentModel:
    """Total and content counts per token kind, learned from labelled pages."""

    counts: dict[TokenKind, tuple[int, int]] = field(default_factory=dict)

    def score(self, kind: TokenKind) -> float:
        """Return the score that one word or tag of this kind contributes to a region."""
        location, role, name = kind
        is_tag = name.startswith("<")
        prior = _PRIOR_BY_LOCATION.get(
            OUTSIDE if role == FURNITURE and not is_tag else location,
            _PRIOR_BY_ROLE[role],
        )
        n_seen, n_content = self.counts.get(kind, (0, 0))
        content_prob = (n_content + _PRIOR_WEIGHT * prior) / (n_seen + _PRIOR_WEIGHT)
        return math.log(content_prob) if is_tag else -math.log1p(-content_prob)

    def extract(self, html: str) -> str:
        """Extract the main text of a single page."""
        tokens = tokenize_html(html)
        kinds = _classify_tokens(tokens, _find_main_landmark(tokens))
        scores = {kind: self.score(kind) for kind in set(kinds)}
        region = find_best_segment(
            scores[kind] * _token_weight(token) for kind, token in zip(kinds, tokens)
        )
        content = (
            token
            for token in tokens[region.start : region.end]
            if token.role != FURNITURE or not token.n_words
        )
        return " ".join("".join(token.text for token in content).split())

    def main_text(self, spark: SparkSession, html: Column | str) -> Column:
        """Extract each page's highest-scoring region, excluding boilerplate (menus, ads, forms, comments).

        Character references are decoded, whitespace is collapsed, and blocks are joined with a space.
        Ties go to the first region. Null, empty and boilerplate-only pages produce an empty string.
        Pages are never truncated. Rows are independent, so duplicate rows and extra columns need no
        special handling, and no shuffle is required.
        """
        limit_arrow_batch_size(spark)

        @F.arrow_udf("string")
        def extract_main_text(pages: pa.Array) -> pa.Array:
            return pa.array(map(self.extract, pages.to_pylist()), pa.string())

        return extract_main_text(sanitize_text(html))


def fit_content_model(pages: DataFrame, max_pages: int = 5_000) -> ContentModel:
    """Fit the weights on the `html` of a hash-based sample of at most `max_pages` `page_id` values.

    Pages without an id or a landmark are skipped. If none remain, the model falls back to the priors.
    """

    def count_token_kinds(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        seen_counts, content_counts = Counter(), Counter()
        for tokens in (
            tokenize_html(html)
            for batch in batches
            for html in batch.column(0).to_pylist()
        ):
            if landmark := _find_main_landmark(tokens):
                for kind, token in zip(
                    _classify_tokens(tokens, landmark) + _classify_tokens(tokens, None),
                    tokens * 2,
                ):
                    seen_counts[kind] += _token_weight(token)
                    if token.landmark == landmark and (
                        token.role != FURNITURE or not token.n_words
                    ):
                        content_counts[kind] += _token_weight(token)
        if seen_counts:
            rows = [
                {"kind": kind, "n_seen": n, "n_content": content_counts[kind]}
                for kind, n in seen_counts.items()
            ]
            yield pa.RecordBatch.from_pylist(rows)

    limit_arrow_batch_size(pages.sparkSession)
    sampled_ids = bounded_sample(pages.select("page_id").dropna(), "page_id", max_pages)
    sampled_pages = pages.join(sampled_ids, "page_id", "left_semi").select(
        sanitize_text("html")
    )
    partial_counts = sampled_pages.mapInArrow(
        count_token_kinds, "kind array<string>, n_seen long, n_content long"
    )
    totals = partial_counts.groupBy("kind").sum("n_seen", "n_content").collect()
    return ContentModel(
        {tuple(kind): (n_seen, n_content) for kind, n_seen, n_content in totals}
    )


def _find_main_landmark(tokens: list[Token]) -> tuple[str, int] | None:
    """Return the landmark with the most words, weighting `article` four times as heavily as `main`."""
    word_counts = Counter()
    for token in tokens:
        if token.n_words and token.landmark and token.role != FURNITURE:
            word_counts[token.landmark] += token.n_words * (
                4 if token.landmark[0] == "article" else 1
            )
    return max(word_counts, key=word_counts.get, default=None)


def _classify_tokens(
    tokens: list[Token], landmark: tuple[str, int] | None
) -> list[TokenKind]:
    if landmark is None:
        return [(UNMARKED, token.role, token.name) for token in tokens]
    return [
        (INSIDE if token.landmark == landmark else OUTSIDE, token.role, token.name)
        for token in tokens
    ]


def _token_weight(token: Token) -> int:
    return 1 if token.name[0] == "<" else token.n_words
