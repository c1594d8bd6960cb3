"""Tests for incremental tables under replays, late-arriving changes and interrupted runs."""

import pyarrow.parquet as pq
import pytest
from tallystar.incremental import erasure
from tallystar.incremental.late_customers import late_customer_repair
from tallystar.incremental.live_summary import summary_region_incremental
from tallystar.sinks.tables import write_table
from tallystar.sources.schemas import CUSTOMER_FEED, CUSTOMERS, SALES, SALES_FEED
from tests.comparison import assert_same_rows
from tests.tables import change, customer, product, sale, values, write_inputs


def test_pending_sales_are_repaired_by_a_later_run(spark, tmp_path):
    feed = [change(1, "insert", "2026-01-05", customer())]
    sales = [sale(), sale(customer_id="C2")]
    data_dir = write_inputs(tmp_path, raw_sales=sales, customer_feed=feed)
    statuses = values(
        late_customer_repair(spark, data_dir, data_dir), "customer_id", "status"
    )
    assert_same_rows(statuses, [("C1", "repaired"), ("C2", "pending")])

    later_feed = [change(2, "insert", "2026-02-05", customer(customer_id="C2"))]
    write_inputs(tmp_path, customer_feed=later_feed)
    statuses = values(
        late_customer_repair(spark, data_dir, data_dir), "customer_id", "status"
    )
    assert_same_rows(statuses, [("C1", "repaired"), ("C2", "repaired")])


def test_rerun_of_interrupted_erasure_removes_contact_details_from_all_files(
    spark, tmp_path, monkeypatch
):
    def write_with_interrupt(df, folder, name):
        if name == "fact_orders" and (tmp_path / "out" / name).exists():
            (tmp_path / "out" / name / "_SUCCESS").unlink()
            raise KeyboardInterrupt
        return write_table(df, folder, name)

    deleted = customer(customer_name="Leaving", email="leaving@example.com")
    reinserted = customer(customer_id="C2")
    feed = [
        change(n, "delete", "2026-01-05", row)
        for n, row in enumerate([deleted, reinserted])
    ]
    data_dir = write_inputs(
        tmp_path,
        raw_sales=[sale(), sale(), sale(customer_id="C2")],
        raw_customers=[deleted, reinserted],
        customer_feed=[*feed, change(2, "insert", "2026-01-06", reinserted)],
    )
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(erasure, "write_table", write_with_interrupt)
        erasure.customer_contact_erasure(spark, data_dir, f"{tmp_path}/out")
    for _ in range(2):
        audit_df = erasure.customer_contact_erasure(spark, data_dir, f"{tmp_path}/out")
        expected = [("C1", True, 2, 1, 6, 0, 200.0), ("C2", False, 1, 1, 0, 2, 100.0)]
        assert_same_rows(values(audit_df), expected)
    stored_text = str(
        [pq.read_table(file).to_pylist() for file in tmp_path.glob("out/**/*.parquet")]
    )
    assert "First Firm" in stored_text and "leaving" not in stored_text.lower()
