"""Streaming tests with synthetic data, covering out-of-order rows and mid-batch failure recovery."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from ordermill.plans.quarantine import quarantine_table
from ordermill.plans.recovery import roll_back
from ordermill.schema import HEADER_LINE, LANDED_LINES
from ordermill.session import session_settings
from ordermill.sources import files
from ordermill.sources.datasets import RAW_ORDERS
from ordermill.sources.landing import write_landing_files
from ordermill.sources.literals import create_small_dataframe
from ordermill.sources.scratch import store
from ordermill.sources.table import StoredTable
from ordermill.streaming import customers, figures, upserts
from ordermill.streaming.customers import StreamingCustomerValue
from ordermill.streaming.ingest import FileIngest
from ordermill.streaming.runner import start_aggregate_upsert, replay
from ordermill.streaming.upserts import StreamingMonthlyRevenue, start_landing_upsert
from tests.support import (
    make_csv_line,
    make_landing_lines,
    landed,
    create_landed_df,
    order,
    create_orders_df,
    get_physical_plan,
    staged,
    create_staged_df,
    inject_failure,
    write_landing_file,
    values,
)


@pytest.fixture
def arrive(spark, tmp_path):
    """Append a DataFrame to a source directory and return a streaming DataFrame that reads it."""

    def append_batch(df):
        df.coalesce(1).write.mode("append").parquet(f"{tmp_path}/feed")
        return spark.readStream.schema(df.schema).parquet(f"{tmp_path}/feed")

    return append_batch


@pytest.fixture
def kill_and_resume(monkeypatch):
    """Fail a streaming query just before it publishes a table version, then restart it."""

    def fail_and_restart(start_query, publication):
        inject_failure(monkeypatch, files, "publish_text", publication)
        with pytest.raises(StreamingQueryException, match="Stopped"):
            start_query().awaitTermination()
        start_query().awaitTermination()

    return fail_and_restart


@pytest.mark.parametrize("publication", [1, 2])
def test_ingests_each_file_exactly_once(
    spark, landing, tmp_path, kill_and_resume, publication
):
    ingest = FileIngest(spark, f"{tmp_path}/ingest")
    write_landing_file(
        landing, 3, "a b.csv", HEADER_LINE, make_csv_line(1), make_csv_line(1)
    )
    write_landing_file(
        landing, 3, "broken.csv", HEADER_LINE, make_csv_line(2), "nonsense"
    )
    kill_and_resume(
        lambda: FileIngest(spark, ingest.path).start(str(landing)), publication
    )
    write_landing_file(landing, 2, "a b.csv", HEADER_LINE, make_csv_line(3))
    ingest.start(str(landing)).awaitTermination()

    assert values(ingest.records.read(), "row_id") == [1, 1, 3]
    assert values(ingest.files.read(), "status") == ["malformed", "ok", "ok"]


def test_ingest_tolerates_malformed_files_and_reports_every_file(
    spark, landing, tmp_path
):
    ingest = FileIngest(spark, f"{tmp_path}/ingest")
    long_name = "売" * 66 + ".c"
    lines_df = create_small_dataframe(
        spark,
        make_landing_lines(2, long_name, HEADER_LINE, make_csv_line(1)),
        LANDED_LINES,
    )
    write_landing_files(lines_df, str(landing))
    latin1_file = write_landing_file(
        landing, 3, "latin.csv", HEADER_LINE, make_csv_line(2, city="Köln")
    )
    latin1_file.write_bytes(latin1_file.read_text().encode("latin-1"))
    (landing / "README.txt").write_text("not a drop")
    ingest.start(str(landing)).awaitTermination()
    write_landing_file(landing, 3, "nothing.csv")
    ingest.start(str(landing)).awaitTermination()

    assert values(ingest.records.read(), "file_name", "row_id") == [(long_name, 1)]
    assert values(ingest.files.read(), "status", "file_name") == [
        ("malformed", f"file:{landing}/README.txt"),
        ("malformed", "latin.csv"),
        ("malformed", "nothing.csv"),
        ("ok", long_name),
    ]


@pytest.mark.parametrize("publication", [2, 3])
def test_older_record_does_not_overwrite_newer_record(
    spark, table, arrive, kill_and_resume, publication
):
    stream_df = arrive(
        create_landed_df(
            spark, landed(5, 3, 1, quantity=5), landed(6, 3, 2, quantity=6)
        )
    )
    start_landing_upsert(stream_df, table).awaitTermination()
    stale_rows = [landed(9, 2, 1, quantity=9), landed(4, 3, 1, quantity=4)]
    arrive(
        create_landed_df(
            spark, *stale_rows, landed(7, 3, 2, quantity=7), landed(8, 3, 2, city=None)
        )
    )
    kill_and_resume(lambda: start_landing_upsert(stream_df, table), publication)

    assert values(table.read(), "row_id", "quantity") == [(1, 5), (2, 7)]
    assert values(quarantine_table(table).read(), "record_no") == [8]
    with pytest.raises(ValueError, match="from a stream"):
        roll_back(table, dt.datetime(2025, 7, 1))


@pytest.mark.parametrize("publication", [1, 2])
def test_streaming_revenue_retracts_replaced_lines_exactly_once(
    spark, tmp_path, arrive, kill_and_resume, publication
):
    job = StreamingMonthlyRevenue(
        create_orders_df(spark, order(1), order(2)), f"{tmp_path}/live"
    )
    changes_df = arrive(
        create_staged_df(spark, staged(1, 5, order_date="2024-04-01", sales=5))
    )
    job.start(changes_df).awaitTermination()
    stale_row = staged(1, 4, sales=4)
    updated_row = staged(2, 3, order_date="2024-04-02", sales=3)
    arrive(create_staged_df(spark, stale_row, updated_row))
    kill_and_resume(lambda: job.start(changes_df), publication)

    totals = values(job.read(), "month", "line_count", "total_revenue")
    assert totals == [(dt.date(2024, 4, 1), 2, Decimal(8))]


@pytest.mark.parametrize("publication", [1, 2])
def test_order_split_across_micro_batches_is_counted_once(
    spark, tmp_path, arrive, kill_and_resume, publication
):
    latest_line = order(5, order_date="2024-05-01", customer_name="Ann Ray")
    job = StreamingCustomerValue(spark, f"{tmp_path}/value")
    stream_df = arrive(create_orders_df(spark, latest_line, order(1)))
    kill_and_resume(lambda: job.start(stream_df), publication)
    arrive(create_orders_df(spark, order(9), order(2, order_id="O-2")))
    job.start(stream_df).awaitTermination()

    assert values(job.read(), "customer_name", "order_count", "total_sales") == [
        ("Ann Ray", 2, Decimal(400))
    ]


def test_stream_state_advances_when_written_micro_batch_is_retried(
    spark, tmp_path, arrive, monkeypatch
):
    agg_df = figures.aggregate_weekly_region_sales(
        arrive(create_orders_df(spark, order(1), order(2)))
    )
    sink_table = StoredTable(
        spark, f"{tmp_path}/weeks", agg_df.schema, ["week_start", "region"]
    )

    # Fail after the micro-batch is written to the table but before Spark commits it.
    inject_failure(monkeypatch, StoredTable, "compact_if_due")
    with pytest.raises(StreamingQueryException, match="Stopped"):
        start_aggregate_upsert(agg_df, sink_table).awaitTermination()
    arrive(create_orders_df(spark, order(3)))
    start_aggregate_upsert(agg_df, sink_table).awaitTermination()

    assert values(sink_table.read(), "late_lines") == [3]


def test_micro_batch_shuffles_only_incoming_rows(spark, tmp_path, arrive, monkeypatch):
    plans = {}

    def store_and_capture_plan(df, path):
        plans[path.rpartition("/")[2]] = get_physical_plan(df)
        return store(df, path)

    for module in (customers, upserts):
        monkeypatch.setattr(module, "store", store_and_capture_plan)
    jobs = (
        StreamingMonthlyRevenue(
            create_orders_df(spark, order(1)), f"{tmp_path}/revenue"
        ),
        StreamingCustomerValue(spark, f"{tmp_path}/value"),
    )
    parallelism = str(spark.sparkContext.defaultParallelism)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": parallelism,
    }
    with session_settings(spark, settings):
        for day in range(2, 6):
            stream_df = arrive(
                create_staged_df(spark, staged(day, day, order_id=f"O-{day}"))
            )
            for job in jobs:
                job.start(stream_df).awaitTermination()
    shuffle_counts = {name: plan.count(") Exchange") for name, plan in plans.items()}
    assert shuffle_counts == {"swaps": 1, "orders": 1}


def test_lines_are_late_at_or_after_weekly_cutoff(spark, table, arrive):
    cutoff = dt.datetime(2024, 3, 18)
    before_cutoff = cutoff - dt.timedelta(microseconds=1)
    lines = (
        order(i, loaded_at=ts) for i, ts in enumerate([None, before_cutoff, cutoff])
    )
    figures.start_late_line_sink(
        arrive(create_orders_df(spark, *lines)), table
    ).awaitTermination()
    assert values(table.read(), "row_id") == [2]


def test_replay_processes_all_rows_across_multiple_micro_batches(
    spark, awkward_data, tmp_path
):
    agg_df = replay(spark, RAW_ORDERS, awkward_data).groupBy("country").count()
    sink_table = StoredTable(spark, f"{tmp_path}/counts", agg_df.schema, ["country"])
    start_aggregate_upsert(agg_df, sink_table).awaitTermination()
    counts = [
        values(sink_table.read(sink_table.version(number)), "count")
        for number in (1, 2, 3)
    ]
    assert counts == [[100], [200], [300]]
