"""Generate small synthetic datasets with edge cases, corrupt values and many ties."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Mapping, Sequence
from pathlib import Path
from random import Random
from typing import Any

from ordermill.schema import FIELDS, HEADER_LINE
from tests.support import (
    Record,
    make_csv_line,
    make_landing_lines,
    landed,
    nightly_run_timestamp,
    order,
    staged,
    write_data,
)

_CUSTOMER_NAMES = ["Ann Lee", " Ann Lee", "ann  LEE\u00a0", "\u200bAnn Lee"]
_CUSTOMER_NAMES += ["Ünal, Bo", "ÜNAL, BO", "\t", ""]
_LABELS = {
    "ship_mode": ["Same Day", "same day", ""],
    "segment": ["Consumer", "Consumer ", "Corporate"],
    "city": ["Oakton", "Oakton", "Elm, Upper"],
    "state": ["Northshire", "Southshire"],
    "region": ["West", "West", "west", ""],
    "category": ["Technology", "Technology", "Furniture"],
    "sub_category": ["Phones", "Chairs", "Lamps", "\uffff", "📦", ""],
    "product_name": [
        "Phone",
        'Desk, 24" "wide"',
        "a\\",
        "two\nlines",
        "a\r\n\nb",
        "📦" * 255,
    ],
}
_AMOUNTS = [
    "0",
    "0.005",
    "-0.005",
    "0.0049",
    "12.345",
    "-12.345",
    "100",
    "99999999.9999",
]
_DISCOUNTS = [None, "0", "-0.05", "0.01", "0.2", "0.21", "0.4", "0.41", "1", "99.99"]
_KEYS = [-(2**63), -1, 0, 2**63 - 1, *range(1, 400)]

_REPAIRABLE_VALUES = {
    "order_date": [
        "1/2/2024",
        "13/1/2024",
        "2024-02-29",
        "2/3/24",
        "02/03/2024 9:05",
        "1/1/1500",
    ],
    "ship_date": ["12/31/2024 23:59:59", "2/29/00"],
    "customer_name": _CUSTOMER_NAMES[:-1] + [" " + "n" * 100],
    "postal_code": [None, "", " ", "NA", "na", "UNKNOWN", "00501"],
    "discount": [
        None,
        "",
        "20%",
        " 0.125 ",
        ".2",
        "5.",
        "2e-1",
        "1d",
        "NaN",
        "-0",
        "99.994",
    ],
    "sales": [0.0, -0.0, 0.00004, 100.00005, 2.67505, -7.5, 99999999.99994],
    "profit": [0.0, 0.0, -0.00005, 1.00015],
}
_SCHEMA_VIOLATING_VALUES = {
    "order_id": [None, "N/A", "x" * 21],
    "order_date": [None, "null"],
    "postal_code": ["1" * 11],
    "discount": ["inf", "-Infinity", "99.996"],
    "sales": [None, math.nan, math.inf, 99999999.99996],
    "profit": [None, -math.inf],
}
_UNPARSEABLE_VALUES = {
    "row_id": [None],
    "quantity": [None],
    "order_date": [
        "2023-02-30",
        "2/30/2024",
        "13/13/2024",
        "13/1/24",
        " 1/2/2024",
        "2024-1-2",
    ],
    "ship_date": ["1/2/2024 24:00", "soon", "1/2/2024\n"],
}


def write_edge_case_data(data_dir: Path) -> str:
    """Write all four datasets. In each feed, early batches are valid and later ones fail to load."""
    rng = Random(1)
    return write_data(
        data_dir,
        raw_orders=[
            order(row_id, **_generate_order_line(rng)) for row_id in _KEYS[:300]
        ],
        staged_orders=_generate_staged_rows(rng),
        landing_rows=_generate_landed_records(rng),
        landing_lines=_generate_landing_lines(rng),
    )


def _sample_field_values(
    rng: Random, choices: Mapping[str, Sequence[Any]], chance: float = 1
) -> Record:
    return {
        name: rng.choice(values)
        for name, values in choices.items()
        if rng.random() < chance
    }


def _generate_order_line(rng: Random) -> Record:
    order_date = dt.date(2023, 10, 1) + dt.timedelta(7 * rng.randrange(80))
    return _sample_field_values(
        rng,
        {
            **_LABELS,
            "order_id": ["big", "", *(f"O-{rng.randrange(70)}" for _ in range(4))],
            "customer_id": ["big", *(f"C-{rng.randrange(40)}" for _ in range(2))],
            "product_id": [f"P-{number}" for number in range(14)],
            "customer_name": _CUSTOMER_NAMES,
            "postal_code": [None, "", " ", f"0{rng.randrange(12)}"],
            "order_date": [order_date],
            "ship_date": [order_date + dt.timedelta(rng.randint(-2, 9))],
            "quantity": [-1, 0, 1, 1, 3, 2**31 - 1],
            "sales": _AMOUNTS,
            "profit": _AMOUNTS,
            "discount": _DISCOUNTS,
            "loaded_at": [
                None,
                nightly_run_timestamp(9),
                dt.datetime.combine(order_date + dt.timedelta(14), dt.time.max),
                dt.datetime.combine(order_date + dt.timedelta(15), dt.time.min),
            ],
        },
    )


def _generate_staged_rows(rng: Random) -> list[Record]:
    rows = []
    for day in range(2, 8):
        for row_id in rng.sample(_KEYS[:20] + _KEYS[290:320], 25):
            overrides = _generate_order_line(rng) if rng.random() < 0.6 else {}
            overrides |= _sample_field_values(
                rng, {"discount": ["0", "0.2"], "postal_code": ["UNKNOWN", "unknown"]}
            )
            if day == 5:
                invalid_values = {
                    "order_date": [None],
                    "order_id": [None],
                    "sales": [None],
                }
                overrides |= _sample_field_values(
                    rng, {**invalid_values, "city": ["é" * 101]}, chance=0.1
                )
            rows.append(staged(row_id, day, **overrides))
    return rows


def _generate_landed_record(rng: Random, record_no: int, day: int) -> Record:
    sampled_values = _sample_field_values(
        rng, _REPAIRABLE_VALUES, 0.6
    ) | _sample_field_values(rng, _LABELS)
    overrides = {
        name: value
        for name, value in sampled_values.items()
        if value != "" or name not in _LABELS
    }
    return landed(record_no, day, rng.choice(_KEYS[:15] + _KEYS[295:310]), **overrides)


def _generate_landed_records(rng: Random) -> list[Record]:
    records = []
    for record_no in rng.sample(range(360), 360):
        day = rng.randint(2, 7)
        record = _generate_landed_record(rng, record_no, day)
        record |= _sample_field_values(
            rng, _SCHEMA_VIOLATING_VALUES, 0.1 if day >= 4 else 0
        )
        records.append(
            record
            | _sample_field_values(rng, _UNPARSEABLE_VALUES, 0.15 if day == 6 else 0)
        )
    return records + [
        {**record, "record_no": -record["record_no"] - 1} for record in records[:40]
    ]


def _format_csv_field(rng: Random, value: Any) -> str:
    text = "" if value is None else str(value)
    if rng.random() < 0.1 or any(char in text for char in ',"\n'):
        return '"' + text.replace('"', '""') + '"'
    return text


def _generate_landing_lines(rng: Random) -> list[Record]:
    lines = []
    for day in range(2, 7):
        for file_name in ("b.csv", "A.csv", "_hidden", "50% [é]+*/x=1.csv"):
            fields = rng.sample(FIELDS, len(FIELDS))
            rows = [["note\non two lines", *(field.header for field in fields)]]
            for record_no in range(12):
                record = _generate_landed_record(rng, record_no, day)
                rows.append(["", *(record[field.name] for field in fields)])
            line_suffix = rng.choice(["", "\r", "\n"])
            csv_lines = [
                ",".join(_format_csv_field(rng, value) for value in row) + line_suffix
                for row in rows
            ]
            lines += make_landing_lines(
                day, file_name, rng.choice(["", "\ufeff"]) + "\n".join(csv_lines)
            )
    for day, file_name, *content in (
        (2, "no_records.csv", HEADER_LINE),
        (5, "unfit.csv", HEADER_LINE, make_csv_line(900, city="")),
        (6, "blank.csv", "", ""),
        (
            6,
            "open_quote.csv",
            HEADER_LINE,
            make_csv_line(901, city='"Oakton'),
            make_csv_line(902),
        ),
        (6, "short.csv", HEADER_LINE, make_csv_line(903), "904,O-1"),
        (7, "bad_key.csv", HEADER_LINE, make_csv_line(2**63)),
    ):
        lines += make_landing_lines(day, file_name, *content)
    return rng.sample(lines, len(lines))
