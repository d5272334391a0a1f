"""Ledger of the drops and batches loaded into the orders table.

Each entry is keyed by date or timestamp, stores a fingerprint of the input, and is committed
atomically with its rows. A load is pending, regardless of age, if it has no entry or its
fingerprint has changed. Late-arriving rows never overwrite rows from loads with a later timestamp.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.sources.table import Segment, StoredTable, Version

# Table metadata key for the ledger, which maps each load timestamp to its fingerprint and versions.
_LOADS_KEY = "loads"


def timestamp_ntz_literal(value: dt.date) -> Column:
    """Return a ``timestamp_ntz`` literal, independent of the session and system time zones."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def content_fingerprint(df: DataFrame) -> Column:
    """Return an aggregate hash that detects inserts, updates and deletes. Assumes distinct rows."""
    return F.bit_xor(F.xxhash64(*df.columns))


def get_load_timestamps(version: Version) -> set[str]:
    """Return the drop dates and batch timestamps loaded as of ``version``, as ISO strings."""
    return set(version.marks.get(_LOADS_KEY, {}))


def get_load_watermark(version: Version) -> dt.datetime | None:
    """Return the latest load timestamp in ``version``, or None if it has no loads."""
    return max(
        map(dt.datetime.fromisoformat, get_load_timestamps(version)), default=None
    )


def find_pending_loads(
    table: StoredTable, fingerprints: Mapping[dt.date, int]
) -> list[dt.date]:
    """Return the dates or timestamps of new or changed drops or batches, oldest first.

    A full reload loses track of which rows came from which drop. Drops from a full reload are
    therefore replayed after any earlier pending load, so that their rows still take precedence.
    """
    loads, pending = table.mark(_LOADS_KEY) or {}, []
    for load_ts, fingerprint in sorted(fingerprints.items()):
        load = loads.get(load_ts.isoformat())
        if (
            not load
            or load["fingerprint"] != fingerprint
            or (pending and not load["versions"])
        ):
            pending.append(load_ts)
    return pending


def drop_superseded_rows(
    table: StoredTable, df: DataFrame, pending: Sequence[dt.date]
) -> DataFrame:
    """Filter out pending rows whose key was already written by a load with a later timestamp."""
    pending_timestamps, ts_by_version = {load_ts.isoformat() for load_ts in pending}, {}
    for load_ts, load in (table.mark(_LOADS_KEY) or {}).items():
        if load_ts > min(pending_timestamps):
            if not load["versions"] and load_ts not in pending_timestamps:
                raise ValueError(
                    f"To load {min(pending_timestamps)}, the rebuilt drop {load_ts} must land again."
                )
            ts_by_version |= dict.fromkeys(load["versions"], load_ts)
    if not ts_by_version:
        return df
    load_ts_col = F.element_at(F.lit(list(ts_by_version.values())), F.col("step")).cast(
        "timestamp_ntz"
    )
    newer_keys_df = table.stack(
        [table.version(number).segments[-1] for number in ts_by_version]
    ).select(F.col("row_id").alias("brought_id"), load_ts_col.alias("brought_at"))
    return df.join(
        newer_keys_df, F.expr("brought_id = row_id AND brought_at > loaded_at"), "anti"
    )


def publish_load(
    table: StoredTable,
    segment: Segment,
    load_ts: dt.date,
    fingerprint: int,
    note: Mapping[str, Any] | None = None,
) -> Version:
    """Commit a staged drop or batch atomically with its ledger entry."""
    loads = table.mark(_LOADS_KEY) or {}
    load_key = load_ts.isoformat()
    versions = [
        *loads.get(load_key, {}).get("versions", []),
        table.current().number + 1,
    ]
    entry = {"fingerprint": fingerprint, "versions": versions}
    return table.publish(segment, {_LOADS_KEY: {**loads, load_key: entry}}, note)


def build_reload_metadata(fingerprints: Mapping[dt.date, int]) -> dict[str, Any]:
    """Build the ledger metadata for a full reload from the given drops."""
    entries = (
        {"fingerprint": fingerprint, "versions": []}
        for fingerprint in fingerprints.values()
    )
    return {_LOADS_KEY: dict(zip(map(dt.date.isoformat, fingerprints), entries))}
