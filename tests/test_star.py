"""Tests that the star schema has null-safe surrogate keys and joins back without data loss."""

from __future__ import annotations

import pytest

from ordermill.plans.star import DIMENSIONS, build_star_schema, check_star_schema
from ordermill.schema import ORDERS
from ordermill.sources.datasets import RAW_ORDERS
from tests.support import assert_same_rows, order, create_orders_df, values


def test_joining_facts_to_dimensions_reconstructs_order_lines(
    spark, awkward_data, tmp_path
):
    orders_df = RAW_ORDERS.read(spark, awkward_data)
    tables = build_star_schema(orders_df, str(tmp_path))
    joined_df = tables["facts"]
    for name in DIMENSIONS:
        joined_df = joined_df.join(tables[name], f"{name}_key")
    assert_same_rows(joined_df.select(*ORDERS.names).toArrow(), orders_df.toArrow())


def test_surrogate_keys_are_unique_per_member_and_deterministic(spark, tmp_path):
    codes = [None, None, "", " ", "01234"]
    orders_df = create_orders_df(
        spark, *(order(i, postal_code=code) for i, code in enumerate(codes))
    )
    tables = build_star_schema(orders_df, f"{tmp_path}/one")
    keys = [key for _, key in values(tables["facts"], "row_id", "place_key")]
    assert keys[0] == keys[1] and len(set(keys)) == 4
    rerun_tables = build_star_schema(orders_df.repartition(3), f"{tmp_path}/two")
    assert_same_rows(rerun_tables["facts"].toArrow(), tables["facts"].toArrow())

    for invalid_dim_df in (
        tables["place"].limit(1),
        tables["place"].union(rerun_tables["place"]),
    ):
        with pytest.raises(ValueError, match="place key"):
            check_star_schema(tables | {"place": invalid_dim_df})
