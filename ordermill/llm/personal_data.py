"""PII detection by bootstrapping from seed matches, as in Snowball (Agichtein and Gravano, 2000).

Strict rules detect the seeds: email addresses, IP addresses, card numbers and phone numbers. The
words around each candidate identifier are its context patterns. Patterns and identifiers form a
bipartite graph, in which confidence propagates from seeds to patterns and from trusted patterns to
new identifiers, such as a local phone number after "call me at".
"""

from __future__ import annotations

import operator
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.llm.corpus import join_on_document_key, document_key, text_or_empty
from ordermill.llm.expressions import let, prefix_scan
from ordermill.operators.skew import salted_join_groups, salted_join_lookup
from ordermill.sources.scratch import materialize

_SPANS_TYPE = (
    "array<struct<kind:string,start:int,end:int,seed:boolean,confidence:double>>"
)
# Number of characters on each side of an identifier used to extract context patterns.
_CONTEXT_CHARS = 60
# Pattern shapes as (words before, words after) the identifier.
_PATTERN_SHAPES = ((1, 0), (2, 0), (3, 0), (1, 1), (0, 2))
# Weight of an unclassified identifier as negative evidence; one of a different kind has weight 1.
_UNKNOWN_WEIGHT = 0.25
# Negative pseudo-count added to every pattern, so a few chance matches cannot make it trusted.
_CONFIDENCE_SMOOTHING = 2.0


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _is_ip(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.try_cast("long") <= 255)


def _is_card(value: Column) -> Column:
    def luhn_term(digit: Column, position: Column) -> Column:
        weighted = digit.cast("int") * (1 + position % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = F.transform(F.split(F.reverse(_extract_digits(value)), ""), luhn_term)
    passes_luhn = (
        F.aggregate(terms, F.lit(0), lambda total, term: total + term) % 10 == 0
    )
    return F.when(F.length(_extract_digits(value)).between(16, 19), passes_luhn)


def _is_phone(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(8, 15)


@dataclass(frozen=True)
class _DetectionRule:
    """A regex ``pattern`` whose matches must pass ``valid``. Every match contains ``cue``."""

    kind: str | None
    pattern: str
    cue: str = ""
    valid: Callable[[Column], Column] = F.isnotnull


# The possessive quantifiers and lookbehinds do not change what matches. They stop Java's regex
# engine from recursing or restarting within very long runs of letters or digits.
_SEED_RULES = (
    _DetectionRule(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        cue="@",
    ),
    _DetectionRule("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", valid=_is_ip),
    _DetectionRule("card", r"[0-9](?:[ -]?[0-9])++", valid=_is_card),
    _DetectionRule("phone", r"\+[0-9][ ().0-9-]+[0-9]", cue="+", valid=_is_phone),
)
# Candidate identifiers: six or more digits in groups, or a word with a digit or an at sign.
_CANDIDATE_RULE = _DetectionRule(
    None,
    r"(?<![\w@])[+(]?[0-9](?:[ ()./-]{0,2}[0-9]){5,}+(?![\w@])"
    r"|(?<![\w@%+.-])[A-Za-z_%+.-]*+[0-9@](?:[.-]?[\w@%+])*+",
    valid=lambda value: F.length(value) >= 6,
)
PII_KINDS = tuple(rule.kind for rule in _SEED_RULES)


def find_personal_data(
    docs: DataFrame, max_iterations: int = 3, min_confidence: float = 0.8
) -> DataFrame:
    """Add PII ``spans``, each with ``kind``, ``start``, ``end``, ``seed`` flag and ``confidence``.

    Offsets are zero-based, end-exclusive and in code points. Spans are sorted in ``PII_KINDS``
    order, then by start. Seeds are the leftmost non-overlapping matches of each kind that pass
    validation. Discovered spans never overlap a seed. Each iteration may add trusted patterns.

    Null or empty texts have no spans, long texts are not truncated, and document IDs are ignored.
    Patterns are scored on distinct identifiers, so duplicate rows get the same spans and add no
    evidence. Ties between kinds go to the alphabetically last. Empty input gives empty output.
    """
    text = text_or_empty()
    rules = (*_SEED_RULES, _CANDIDATE_RULE)
    mention_array = F.when(
        text.rlike("[0-9@]"),
        F.concat(*(_extract_mentions(text, rule) for rule in rules)),
    )
    keyed_docs = docs.select(document_key(), "text")
    mentions = materialize(
        keyed_docs.select("key", F.inline(mention_array)), "mentions"
    )

    seeds = mentions.filter("kind IS NOT NULL").withColumn("confidence", F.lit(1.0))
    identifiers = _bootstrap_identifiers(
        mentions, seeds, max_iterations, min_confidence
    )
    detections = seeds.withColumn("seed", F.lit(True))
    if not identifiers.isEmpty():
        candidates = mentions.filter("kind IS NULL").drop("kind")
        discovered = salted_join_lookup(
            candidates, identifiers, ["value"], spread_by="key"
        )
        detections = _drop_overlapping_spans(
            detections.unionByName(discovered.withColumn("seed", F.lit(False)))
        )

    span = F.struct("kind", "start", "end", "seed", "confidence")
    kind_order = F.array_position(F.lit(list(PII_KINDS)), F.col("kind")).alias("order")
    spans = (
        detections.groupBy("key")
        .agg(
            F.sort_array(F.collect_set(F.struct(kind_order, span.alias("span")))).alias(
                "spans"
            )
        )
        .select("key", F.col("spans.span").alias("spans"))
    )
    return join_on_document_key(docs, spans).withColumn(
        "spans", F.coalesce("spans", F.array().cast(_SPANS_TYPE))
    )


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span with a placeholder for its kind, such as ``<email>``. Spans may overlap."""

    def build_redacted_text(
        sorted_spans: Column, max_ends: Column, characters: Column
    ) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.array_join(
                F.transform(F.sequence(start, end - 1), lambda i: characters[i]), ""
            )

        def text_after(i: Column, end: Column) -> Column:
            start = F.coalesce(F.get(max_ends, i), F.lit(0))
            return F.when(start < end, slice_text(start, end)).otherwise("")

        def build_segment(span: Column, i: Column) -> Column:
            return F.concat(
                text_after(i - 1, span.start), F.lit("<"), span.kind, F.lit(">")
            )

        trailing_text = text_after(F.size(sorted_spans) - 1, F.size(characters))
        return F.concat(
            F.array_join(F.transform(sorted_spans, build_segment), ""), trailing_text
        )

    def redact_sorted(sorted_spans: Column) -> Column:
        return let(
            prefix_scan(sorted_spans.end, F.greatest),
            lambda max_ends: let(
                F.split(text, ""),
                lambda chars: build_redacted_text(sorted_spans, max_ends, chars),
            ),
        )

    fields = ("start", "end", "kind")
    sortable_spans = F.transform(
        spans, lambda span: F.struct(*(span[f].alias(f) for f in fields))
    )
    return F.when(
        F.size(spans) > 0, let(F.sort_array(sortable_spans), redact_sorted)
    ).otherwise(text)


def _extract_mentions(text: Column, rule: _DetectionRule) -> Column:
    """Extract a rule's valid matches, deriving offsets and context from the gaps between matches."""

    def build_valid_mentions(values: Column, gaps: Column) -> Column:
        def build_mention(value: Column, i: Column, ends: Column) -> Column:
            return F.struct(
                F.lit(rule.kind).cast("string").alias("kind"),
                (ends[i] - F.length(value)).alias("start"),
                ends[i].alias("end"),
                value.alias("value"),
                F.right(gaps[i], F.lit(_CONTEXT_CHARS)).alias("before"),
                F.left(gaps[i + 1], F.lit(_CONTEXT_CHARS)).alias("after"),
            )

        segment_lengths = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        mentions = let(
            prefix_scan(segment_lengths, operator.add),
            lambda ends: F.transform(
                values, lambda value, i: build_mention(value, i, ends)
            ),
        )
        return F.filter(mentions, lambda mention: rule.valid(mention.value))

    def locate_matches(values: Column) -> Column:
        mentions = let(
            F.split(text, rule.pattern), lambda gaps: build_valid_mentions(values, gaps)
        )
        return F.when(F.exists(values, rule.valid), mentions)

    matches = F.regexp_extract_all(text, F.lit(rule.pattern), 0)
    return F.coalesce(
        F.when(text.contains(rule.cue), let(matches, locate_matches)), F.array()
    )


def _build_pattern_graph(mentions: DataFrame) -> DataFrame:
    """Return the distinct edges from each context ``pattern`` to the identifier ``value`` in it."""
    token_regex = F.lit(r"\p{L}+|[^\s\p{L}\p{N}]")
    context_tokens = {
        side: F.regexp_extract_all(F.lower(side), token_regex, 0)
        for side in ("before", "after")
    }
    patterns = [
        F.when(
            (F.size("before") >= left) & (F.size("after") >= right),
            F.concat_ws(
                " ",
                F.slice("before", -max(left, 1), left),
                F.lit("<>"),
                F.slice("after", 1, right),
            ),
        )
        for left, right in _PATTERN_SHAPES
    ]
    return (
        mentions.withColumns(context_tokens)
        .select(F.explode(F.array(*patterns)).alias("pattern"), "value")
        .filter(F.col("pattern").rlike(r"\p{L}"))
        .distinct()
    )


def _bootstrap_identifiers(
    mentions: DataFrame, seeds: DataFrame, max_iterations: int, min_confidence: float
) -> DataFrame:
    """Return the ``kind`` and ``confidence`` of each new ``value`` matched by a trusted pattern."""
    edges = _filter_candidate_patterns(
        materialize(_build_pattern_graph(mentions), "pattern-graph"), min_confidence
    )
    seed_identifiers = materialize(_select_best_kind(seeds), "seeds")
    discovered, count = seed_identifiers.limit(0), 0
    for _ in range(max_iterations):
        scored = _score_patterns(edges, seed_identifiers.unionByName(discovered))
        trusted = materialize(
            scored.filter(F.col("confidence") >= min_confidence), "patterns"
        )
        if trusted.isEmpty():
            break
        votes = salted_join_groups(
            edges.drop("fillers"), trusted, ["pattern"], "fillers", "value"
        )
        new_identifiers = _select_best_kind(votes).join(
            seed_identifiers, "value", "left_anti"
        )
        discovered = materialize(new_identifiers, "identifiers")
        previous_count, count = count, discovered.count()
        if count == previous_count:
            break
    return discovered


def _filter_candidate_patterns(edges: DataFrame, min_confidence: float) -> DataFrame:
    """Keep edges whose pattern would reach ``min_confidence`` if all its values were seeds."""
    value_count = F.col("fillers")
    patterns = edges.groupBy("pattern").agg(F.count("*").alias("fillers"))
    candidates = materialize(
        patterns.filter(
            value_count / (value_count + _CONFIDENCE_SMOOTHING) >= min_confidence
        ),
        "patterns",
    )
    return materialize(
        salted_join_groups(edges, candidates, ["pattern"], "fillers", "value"),
        "pattern-graph",
    )


def _select_best_kind(votes: DataFrame) -> DataFrame:
    best = F.max(F.struct("confidence", "kind")).alias("best")
    return (
        votes.groupBy("value").agg(best).select("value", "best.kind", "best.confidence")
    )


def _score_patterns(edges: DataFrame, identifiers: DataFrame) -> DataFrame:
    """Return each pattern's best-supported kind, with its share of the evidence as confidence."""
    support = [
        F.struct(
            F.sum(
                F.when(F.col("kind") == kind, F.col("confidence")).otherwise(0)
            ).alias("support"),
            F.lit(kind).alias("kind"),
        )
        for kind in PII_KINDS
    ]
    evidence = (
        F.sum("confidence")
        + (F.col("fillers") - F.count("*")) * _UNKNOWN_WEIGHT
        + _CONFIDENCE_SMOOTHING
    )
    return (
        salted_join_lookup(edges, identifiers, ["value"], spread_by="pattern")
        .groupBy("pattern", "fillers")
        .agg(F.greatest(*support).alias("best"), evidence.alias("evidence"))
        .selectExpr(
            "pattern", "fillers", "best.kind", "best.support / evidence AS confidence"
        )
    )


def _drop_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Drop discovered spans that overlap a seed span in the same document."""
    running_window = Window.partitionBy("key").rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    max_seed_end = F.max(F.when(F.col("seed"), F.col("end"))).over(
        running_window.orderBy("start")
    )
    next_seed_start = F.min(F.when(F.col("seed"), F.col("start"))).over(
        running_window.orderBy(F.desc("start"))
    )
    overlaps = (max_seed_end > F.col("start")) | (next_seed_start < F.col("end"))
    return spans.withColumn("overlaps", overlaps).filter(
        "seed OR `overlaps` IS NOT TRUE"
    )
