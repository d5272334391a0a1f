"""The not-null, length and range constraints of the warehouse table.

Parquet does not enforce constraints, so every load validates them. They apply to cleaned rows,
whether the amounts are still doubles or already cast to decimals.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordermill.schema import AMOUNT_FIELDS, FIELDS, Field


def _build_check(field: Field) -> tuple[str, str]:
    """Return a field's rule name and a SQL predicate that is true when the rule is violated.

    The predicate is null if a required value is null in a length or range check. Spark re-evaluates
    a cleaned column for every reference in a filter, so each field gets a single check.
    """
    if field.max_length:
        rule = "max_length"
        violation_sql = f"length({field.name}) > {field.max_length}"
    elif field in AMOUNT_FIELDS:
        # Spark orders NaN above infinity, so this comparison also rejects both.
        limit = 10 ** (field.dtype.precision - field.dtype.scale)
        rule = "range"
        violation_sql = f"abs({field.name}) >= {limit}"
    else:
        rule = "not_null"
        violation_sql = f"{field.name} IS NULL"
    return rule, f"({violation_sql}) IS TRUE" if field.optional else violation_sql


_CHECKS = {field.name: _build_check(field) for field in FIELDS}
# Every constraint as ``(field, rule)``.
CONSTRAINTS = sorted(
    {(name, rule) for name, (rule, _) in _CHECKS.items()}
    | {(field.name, "not_null") for field in FIELDS if not field.optional}
)


def fits() -> Column:
    """Return true if the row satisfies all constraints; never null."""
    return F.expr(
        " AND ".join(
            f"({violation_sql}) IS FALSE" for _, violation_sql in _CHECKS.values()
        )
    )


def violated_constraints() -> Column:
    """Return the row's constraint violations as an array of ``(field, rule)`` in schema order."""
    checks = ", ".join(
        f"struct('{name}' AS field, '{rule}' AS rule, {violation_sql} AS broken)"
        for name, (rule, violation_sql) in _CHECKS.items()
    )
    failed_checks = f"filter(array({checks}), one -> one.broken IS NOT FALSE)"
    return F.expr(
        f"transform({failed_checks}, one -> "
        "struct(one.field AS field, if(one.broken, one.rule, 'not_null') AS rule))"
    )
