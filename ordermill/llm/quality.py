"""Quality filtering by hierarchical empirical Bayes over hosts and their paths.

A classifier scores each text independently. Each path's defect rate is then shrunk towards its
host's rate, and each host's towards the corpus rate, with prior strengths estimated from the
between-site variance. The path's rate is the prior for its documents: it decides borderline cases,
and has little effect on confident predictions or on sites with little data.
"""

from __future__ import annotations

import math
import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.llm.classifier import predict_defect_logits, fit_classifier
from ordermill.llm.corpus import join_on_document_key, document_key
from ordermill.operators.keyed import keep_first
from ordermill.operators.skew import salted_join_groups
from ordermill.sources.scratch import materialize

# Lower and upper bounds on prior strength, as a pseudo-count of documents.
_WEAKEST, _STRONGEST = 2.0, 1e9
# Site rates are clipped this far from 0 and 1, so a confident prediction can always override them.
_RATE_MARGIN = 0.01


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Return the host and first path segment of a URL, or nulls if it is malformed."""
    path = F.try_parse_url(url, F.lit("PATH"))
    return F.lower(F.try_parse_url(url, F.lit("HOST"))), F.substring_index(path, "/", 2)


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    max_examples: int = 20_000,
) -> DataFrame:
    """Add ``quality``, the probability of no defect, and ``kept``, true unless a defect is likely.

    ``labels`` has a ``doc_id`` and one boolean column per defect. For each, ``<defect>_evidence``
    is its probability from the text alone, ``<defect>_prior`` its rate among the site's other
    documents, and ``<defect>_risk`` the posterior combining the two. The classifier is fitted on at
    most ``max_examples`` labelled rows; the rates are computed over all rows.

    Null texts are scored as empty, and long texts are not truncated. A null host or path forms its
    own site. Duplicate rows count once and get the same result. A risk of exactly 0.5 keeps the
    row, so all rows are kept when there are no labels. Empty input gives empty output.
    """
    models = fit_classifier(docs, labels, max_examples)
    site_columns = {"host": host, "path": path}
    scored_docs = docs.select(
        document_key(),
        *(
            F.ifnull(level.cast("string"), F.lit("")).alias(name)
            for name, level in site_columns.items()
        ),
        predict_defect_logits(F.col("text"), models).alias("logits"),
    )
    scored_docs = materialize(
        keep_first(scored_docs, ["key"], list(site_columns)), "evidence"
    )
    probs = [
        _sigmoid(F.col("logits")[defect_index]) for defect_index in range(len(models))
    ]
    site_stats = _aggregate_by_site(scored_docs, probs)

    columns, risks = [], []
    for defect_index, (name, prob) in enumerate(zip(models, probs)):
        corpus_rate, strengths = _estimate_priors(site_stats, defect_index)
        prior = F.lit(corpus_rate)
        for level, strength in strengths.items():
            # Use leave-one-out statistics so the document's own evidence is not counted twice.
            other_count = F.col(f"{level}_docs") - 1
            other_sum = F.col(f"{level}_sums")[defect_index] - prob
            prior = (other_sum + strength * prior) / (other_count + strength)
        risks.append(
            _sigmoid(
                F.col("logits")[defect_index]
                + _logit(prior)
                - _logit(F.lit(corpus_rate))
            )
        )
        metrics = {"evidence": prob, "prior": prior, "risk": risks[-1]}
        columns += [
            column.alias(f"{name}_{metric}") for metric, column in metrics.items()
        ]

    quality = math.prod(1 - risk for risk in risks).alias("quality")
    is_kept = reduce(operator.and_, (risk <= 0.5 for risk in risks)).alias("kept")
    docs_with_stats = salted_join_groups(
        scored_docs, site_stats, list(site_columns), "path_docs", "key"
    )
    return join_on_document_key(
        docs, docs_with_stats.select("key", *columns, quality, is_kept)
    )


def _sigmoid(logit: Column) -> Column:
    return 1 / (1 + F.exp(-logit))


def _logit(rate: Column) -> Column:
    clipped = F.least(F.greatest(rate, F.lit(_RATE_MARGIN)), F.lit(1 - _RATE_MARGIN))
    return -F.log(1 / clipped - 1)


def _aggregate_by_site(scored_docs: DataFrame, probs: list[Column]) -> DataFrame:
    """Return document counts and probability sums per host and path, with host-level totals."""
    path_stats = scored_docs.groupBy("host", "path").agg(
        F.count("*").alias("path_docs"),
        F.array(*map(F.sum, probs)).alias("path_sums"),
        F.array(*(F.sum(prob * prob) for prob in probs)).alias("path_squares"),
    )
    path_stats = materialize(path_stats, "paths")
    host_stats = path_stats.groupBy("host").agg(
        F.count("*").alias("paths"),
        F.sum("path_docs").alias("host_docs"),
        F.array(*(F.sum(F.col("path_sums")[i]) for i in range(len(probs)))).alias(
            "host_sums"
        ),
    )
    site_stats = salted_join_groups(
        path_stats, materialize(host_stats, "hosts"), ["host"], "paths", "path"
    )
    return materialize(site_stats, "sites")


def _estimate_priors(
    site_stats: DataFrame, defect_index: int
) -> tuple[float, dict[str, float]]:
    """Estimate a defect's corpus rate and its host and path prior strengths, as pseudo-counts.

    Uses the method of moments for a beta-binomial model: variance of the site means in excess of
    the sampling variance is attributed to true differences between sites.
    """
    path_sum = F.col("path_sums")[defect_index]
    host_sum = F.col("host_sums")[defect_index]
    path_docs = F.col("path_docs")
    host_docs = F.col("host_docs")
    totals = (
        F.sum(path_docs),
        F.sum(path_sum),
        F.sum(F.col("path_squares")[defect_index]),
    )
    num_docs, prob_sum, sum_squares = site_stats.agg(*totals).first()
    if not num_docs:
        return 0.5, {}
    corpus_rate = prob_sum / num_docs
    variance = sum_squares / num_docs - corpus_rate**2

    num_hosts, num_paths, between_host_ss, host_weight, between_path_ss, path_weight = (
        site_stats.agg(
            F.sum(1 / F.col("paths")),
            F.count("*"),
            F.sum(path_docs * (host_sum / host_docs - corpus_rate) ** 2),
            F.sum(path_docs * (1 - host_docs / num_docs)),
            F.sum(path_docs * (path_sum / path_docs - host_sum / host_docs) ** 2),
            F.sum(path_docs * (1 - path_docs / host_docs)),
        ).first()
    )

    def estimate_strength(
        between_ss: float, degrees_of_freedom: float, weight: float
    ) -> float:
        excess = between_ss - degrees_of_freedom * variance
        if excess <= 0 or weight <= 0:
            return _STRONGEST
        return min(max(variance * weight / excess - 1, _WEAKEST), _STRONGEST)

    return corpus_rate, {
        "host": estimate_strength(between_host_ss, num_hosts - 1, host_weight),
        "path": estimate_strength(between_path_ss, num_paths - num_hosts, path_weight),
    }
