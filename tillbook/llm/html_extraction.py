"""Extract a page's main text by maximum subsequence segmentation (Pasternack and Roth, 2009).

Words score positively and tags negatively, so the highest-scoring contiguous token span is dense in
text and sparse in markup. The weight of each kind of word and tag is learned from labelled pages.
"""

import math
from collections import Counter
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, inline

from tillbook.llm.batches import apply_text_udf
from tillbook.llm.html_tokens import Token, tokenize
from tillbook.llm.rows import sample_by_hash

# Prior probability that a token is content, by page zone.
_ZONE_PRIORS = {"inside": 0.99, "outside": 0.01, "core": 0.8, "rim": 0.25}
# Prose tags do not signal a content boundary unless the markup indicates otherwise.
_PROSE_TAGS = set("b blockquote br code em h1 h2 h3 h4 i p pre strong".split())
_PROSE_PRIOR = 0.97
_PRIOR_PSEUDOCOUNT = 20
# Penalty per halving of a tag's content probability. A word with probability 1 scores 1.
_TAG_COST = 3.25
_TOKEN_COUNTS_SCHEMA = "array<struct<zone: string, kind: string, is_word: boolean, content: long, total: long>>"

Feature = tuple[str, str, bool]


@dataclass(frozen=True)
class TokenWeights:
    """Content probability for each ``(zone, kind, is_word)`` token feature."""

    chances: Mapping[Feature, float] = field(default_factory=dict)

    def extract(self, html: str) -> str:
        """Extract the main text of a single page."""
        tokens = tokenize(html)
        return _join_token_text(tokens[find_max_subarray(map(self._score, tokens))])

    def _score(self, token: Token) -> float:
        if not token.kind:
            return 0.0
        feature = token.marked or token.layout, token.kind, token.words > 0
        probability = self.chances.get(feature) or _get_prior(feature)
        return (
            token.words * probability
            if token.words
            else _TAG_COST * math.log2(probability)
        )


def extract_main_text(html: Column, weights: TokenWeights = TokenWeights()) -> Column:
    """Extract the article from ``html``, removing menus, adverts, comments, scripts and markup.

    Character references are decoded, and words and blocks are joined by single spaces. Null, empty
    and boilerplate-only pages give an empty string. Long and malformed pages are processed in
    full. Ties between regions go to the first.
    """
    return apply_text_udf(
        lambda pages: [weights.extract(page) for page in pages], "string", html
    )


def find_max_subarray(scores: Iterable[float]) -> slice:
    """Return the first contiguous slice with the largest positive sum (Kadane's algorithm)."""
    best_slice = slice(0, 0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for end, score in enumerate(scores, 1):
        running_sum += score
        if running_sum > best_sum:
            best_slice = slice(start, end)
            best_sum = running_sum
        elif running_sum <= 0:
            start, running_sum = end, 0.0
    return best_slice


def fit_token_weights(labelled_pages: DataFrame) -> TokenWeights:
    """Fit token weights on pages with ``html`` and its ground-truth main text, ``content``.

    Tokens are counted under both their marked zone and their layout zone, so that pages with
    article markup also train the weights for pages without it. Rows without content are ignored.
    """

    def count_features(pages: list[str], contents: list[str]) -> list[list[tuple]]:
        return [_count_tokens_by_feature(*page) for page in zip(pages, contents)]

    counts = apply_text_udf(
        count_features, _TOKEN_COUNTS_SCHEMA, col("html"), col("content")
    )
    totals = (
        labelled_pages.filter(col("content") != "")
        .select(inline(counts))
        .groupBy("zone", "kind", "is_word")
        .agg(F.sum("content").alias("content"), F.sum("total").alias("total"))
    )
    probabilities = {}
    for *feature, content_count, total_count in totals.collect():
        prior = _get_prior(tuple(feature))
        probabilities[tuple(feature)] = (content_count + _PRIOR_PSEUDOCOUNT * prior) / (
            total_count + _PRIOR_PSEUDOCOUNT
        )
    return TokenWeights(probabilities)


def sample_self_labelled_pages(pages: DataFrame, max_pages: int = 5000) -> DataFrame:
    """Deterministically sample up to ``max_pages`` pages, labelled with their ``article`` text."""

    def extract_articles(htmls: list[str]) -> list[str]:
        return [
            _join_token_text(t for t in tokenize(html) if t.marked == "inside")
            for html in htmls
        ]

    sampled_ids = broadcast(
        sample_by_hash(pages.select("page_id").distinct(), "page_id", max_pages)
    )
    sample = (
        pages.select("page_id", "html").join(sampled_ids, "page_id").groupBy("page_id")
    )
    content = apply_text_udf(extract_articles, "string", col("html"))
    return sample.agg(F.max("html").alias("html")).withColumn("content", content)


def _count_tokens_by_feature(html: str, content: str) -> list[tuple]:
    """Count a page's words or tags per feature, both within the content region and in total."""
    tokens, content = tokenize(html), " ".join(content.split())
    region = find_max_subarray(
        t.words if " ".join(t.text.split()) in content else -t.words for t in tokens
    )
    start, stop = region.start, region.stop
    while start > 0 and _is_content_boundary_tag(tokens[start - 1]):
        start -= 1
    while stop < len(tokens) and _is_content_boundary_tag(tokens[stop]):
        stop += 1
    content_counts = Counter()
    total_counts = Counter()
    for position, token in enumerate(tokens):
        for zone in {token.marked or token.layout, token.layout}:
            feature = zone, token.kind, token.words > 0
            total_counts[feature] += token.words or 1
            if start <= position < stop:
                content_counts[feature] += token.words or 1
    return [
        (*feature, content_counts[feature], count)
        for feature, count in total_counts.items()
    ]


def _is_content_boundary_tag(token: Token) -> bool:
    """Return whether a tag adjacent to the content region belongs to it, e.g. a headline tag."""
    return not token.words and (
        token.marked == "inside" or token.kind in {"", *_PROSE_TAGS}
    )


def _get_prior(feature: Feature) -> float:
    zone, kind, is_word = feature
    is_prose = kind in _PROSE_TAGS or (zone == "core" and kind in ("a", "span"))
    return (
        _PROSE_PRIOR
        if is_prose and zone in ("core", "rim") and not is_word
        else _ZONE_PRIORS[zone]
    )


def _join_token_text(tokens: Iterable[Token]) -> str:
    return " ".join("".join(token.text for token in tokens).split())
