"""Extract the main text of web pages using maximum subsequence segmentation.

Words get positive scores and tags get negative scores, based on how often tokens with the same
feature occur inside the article on labelled pages. The contiguous span with the highest total is
the article. See Pasternack and Roth, "Extracting Article Text from the Web with Maximum Subsequence
Segmentation" (2009).
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from html import unescape
from itertools import product

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from envspark.llm.batches import (
    Batches,
    map_batches,
    to_python_list,
    make_text_udf,
    text_or_empty,
    chunk_text_batches,
)
from envspark.llm.html_tokens import BLOCK_TAGS, Element, Token, tokenize

# (position relative to the declared article, token kind, tag or block name)
Feature = tuple[str, str, str]
Weights = Mapping[Feature, float]

_ARTICLE_POSITIONS = ("inside", "outside", "undeclared")
_TOKEN_KINDS = ("word", "link word", "tag")
_ELEMENT_NAMES = (*sorted(BLOCK_TAGS), "link", "inline", "furniture")
_PROSE_TAGS = frozenset("blockquote h1 h2 h3 h4 h5 h6 inline li ol p pre ul".split())

# Smoothing: the prior's pseudocount, and a bound that keeps probabilities away from 0 and 1.
_PRIOR_TOKENS = 20
_MIN_PROBABILITY = 0.01


def fit_weights(
    pages: DataFrame,
    html_column: str = "html",
    article_span: tuple[str, str] | None = None,
) -> Weights:
    """Fit feature weights on all labelled pages.

    ``article_span`` names the two columns holding the article's start and end character offsets.
    If omitted, labels are derived from each page's ``article`` element. Every page is also counted
    under the ``undeclared`` position, to train the weights for pages without article markup.

    Unlabelled pages are skipped. If no page is labelled, the result is :func:`default_weights`.
    """

    def count_features(batches: Batches) -> Iterator[pa.RecordBatch]:
        counts: Counter[tuple[Feature, bool]] = Counter()
        for batch in chunk_text_batches(batches, "html", 1 << 20):
            spans = [column.to_pylist() for column in batch.columns[1:]]
            for html, *span in zip(to_python_list(batch["html"]), *spans, strict=True):
                _update_feature_counts(html, span, counts)
        if counts:
            records = [
                (*feature, in_article, count)
                for (feature, in_article), count in counts.items()
            ]
            columns = map(pa.array, zip(*records, strict=True))
            yield pa.record_batch(
                list(columns), ["place", "kind", "name", "inside", "tokens"]
            )

    labelled = pages.select(
        text_or_empty(html_column).alias("html"), *article_span or ()
    ).dropna()
    schema = "place string, kind string, name string, inside boolean, tokens long"
    # Safe to collect: at most one row for each of the few hundred possible features.
    totals = (
        map_batches(labelled, count_features, schema)
        .groupBy("place", "kind", "name")
        .agg(F.sum(col("inside").cast("long") * col("tokens")), F.sum("tokens"))
        .collect()
    )
    weights = dict(default_weights())
    for row in totals:
        feature, fitted_weight = row[:3], _compute_weight(row[:3], *row[3:])
        # Pages with article markup are a biased proxy for those without, so average with the default.
        is_proxy = row.place == "undeclared" and not article_span
        weights[feature] = (
            (weights[feature] + fitted_weight) / 2 if is_proxy else fitted_weight
        )
    return weights


def default_weights() -> Weights:
    """Return the untrained weights, computed from the priors alone."""
    return {
        feature: _compute_weight(feature, 0, 0)
        for feature in product(_ARTICLE_POSITIONS, _TOKEN_KINDS, _ELEMENT_NAMES)
    }


def extract_main_text(html: Column | str, weights: Weights) -> Column:
    """Extract the article from each full page, removing markup and any boilerplate in or around it.

    Character references are decoded, whitespace within a block is collapsed to one space, and
    blocks are separated by a blank line. Two consecutive ``br`` tags also end a block. Null, empty
    and boilerplate-only pages return an empty string.
    """

    def extract(pages: pa.Array) -> pa.Array:
        return pa.array(
            [_extract_article(page, weights) for page in to_python_list(pages)],
            pa.string(),
        )

    return make_text_udf(extract, "string")(text_or_empty(html))


def find_max_subarray(scores: Iterable[float]) -> slice:
    """Return the first maximum-sum slice (Kadane's algorithm); empty if no score is positive."""
    best_span = slice(0, 0)
    best_sum = 0.0
    start = 0
    current_sum = 0.0
    for i, score in enumerate(scores):
        if current_sum <= 0:
            start, current_sum = i, 0.0
        current_sum += score
        if current_sum > best_sum:
            best_span = slice(start, i + 1)
            best_sum = current_sum
    return best_span


def _extract_article(html: str, weights: Weights) -> str:
    page = tokenize(html)
    tokens = _collapse_boilerplate(page.tokens)
    span = find_max_subarray(
        weights[_get_article_position(token, page.article), *_classify_token(token)]
        * _get_token_size(token)
        for token in tokens
    )
    # Expand the span to whole blocks, since it may start or end at a tag inside a block.
    blocks, parts, is_selected, after_break = [], [], False, False
    for i, (_, element, text, word_count) in enumerate(tokens):
        if text is not None:
            parts.append(unescape(text))
            is_selected |= word_count > 0 and span.start <= i < span.stop
            after_break &= not word_count
        elif element.name == "br" and not after_break:
            parts.append(" ")
            after_break = True
        elif element.name == "br" or element.name in BLOCK_TAGS:
            blocks += [parts] * is_selected
            parts, is_selected = [], False
    texts = (
        " ".join("".join(block).split()) for block in blocks + [parts] * is_selected
    )
    return "\n\n".join(filter(None, texts))


def _collapse_boilerplate(tokens: list[Token]) -> list[Token]:
    """Collapse each boilerplate element to its opening tag."""
    return [
        token
        for token in tokens
        if not token.element.is_furniture
        or (
            token.start == token.element.start and not token.element.parent.is_furniture
        )
    ]


def _update_feature_counts(
    html: str, span: list[int], counts: Counter[tuple[Feature, bool]]
) -> None:
    page = tokenize(html)
    if not span and not (page.article and page.article.role == "article"):
        return
    start, end = span or (page.article.start, page.article.end)
    for token in _collapse_boilerplate(page.tokens):
        token_class = _classify_token(token)
        size = _get_token_size(token)
        in_article = start <= token.start < end
        for position in {"undeclared", _get_article_position(token, page.article)}:
            counts[(position, *token_class), in_article] += size


def _get_token_size(token: Token) -> int:
    return 1 if token.text is None else token.words


def _get_article_position(token: Token, article: Element | None) -> str:
    """Return the token's position relative to the declared article.

    A ``main`` element may contain much more than the article, so it only excludes tokens outside it.
    """
    if article and not article.start <= token.start < article.end:
        return "outside"
    return "inside" if article and article.role == "article" else "undeclared"


def _classify_token(token: Token) -> tuple[str, str]:
    element = token.element
    if token.text is not None:
        return "link word" if element.in_link else "word", element.block
    if element.is_furniture:
        return "tag", "furniture"
    if element.name in BLOCK_TAGS:
        return "tag", element.name
    return "tag", "link" if element.name == "a" and element.block != "p" else "inline"


def _compute_weight(feature: Feature, inside_count: int, total_count: int) -> float:
    """Return the smoothed in-article probability for a word, or the log probability for a tag."""
    probability = (inside_count + _PRIOR_TOKENS * _get_prior_probability(*feature)) / (
        total_count + _PRIOR_TOKENS
    )
    probability = min(max(probability, _MIN_PROBABILITY), 1 - _MIN_PROBABILITY)
    return math.log(probability) if feature[1] == "tag" else probability


def _get_prior_probability(position: str, kind: str, name: str) -> float:
    if position != "undeclared":
        return float(position == "inside")
    if kind == "tag":
        return 0.8 if name in _PROSE_TAGS else 0.05
    return 0.9 if kind == "word" or name in ("p", "h1") else 0.1
