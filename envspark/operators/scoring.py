"""Scores and flags for hourly rows. Missing input values must be represented as null."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, try_divide, when

from envspark.functions.expressions import as_flag, built_once
from envspark.functions.scores import DEFAULT_RULES, ScoringRules
from envspark.schemas import BEST_FLAG, FLAGS, SCORES


def add_scores_and_flags(
    hours: DataFrame, rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Add both scores and all eight flags to rows that have both feeds' measures."""
    return add_flags(hours.withColumns(_scores(rules)), FLAGS, rules)


def add_flags(
    hours: DataFrame, flags: Sequence[str], rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Add or replace the named flags: 1 if the condition holds, 0 if not or if an input is null."""
    flag_exprs = {flag: _flag(flag, rules) for flag in flags}
    # The best-hour flag depends on three other flags, so it is added last.
    best_flag_expr = flag_exprs.pop(BEST_FLAG, None)
    flagged = hours.withColumns(flag_exprs)
    return (
        flagged
        if best_flag_expr is None
        else flagged.withColumn(BEST_FLAG, best_flag_expr)
    )


def partial_score_aggregates(weight: Column | int = 1) -> list[Column]:
    """Build each score's weighted sum and count aggregates, for use with :func:`score_means`."""
    sums = [F.sum(col(score) * weight).alias(f"{score}_sum") for score in SCORES]
    counts = [
        F.sum(when(isnotnull(score), weight)).alias(f"{score}_count")
        for score in SCORES
    ]
    return sums + counts


def score_means() -> list[Column]:
    """Build ``avg_<score>`` aggregates over the output of :func:`partial_score_aggregates`.

    Merging sums and counts gives the overall mean rather than a mean of means.
    """
    return [
        try_divide(F.sum(f"{score}_sum"), F.sum(f"{score}_count")).alias(f"avg_{score}")
        for score in SCORES
    ]


@built_once
def _scores(rules: ScoringRules) -> dict[str, Column]:
    return {
        "planting_readiness": rules.planting_readiness(),
        "allergy_risk": rules.allergy_risk(),
    }


@built_once
def _flag(name: str, rules: ScoringRules) -> Column:
    return as_flag(rules.raises(name))
