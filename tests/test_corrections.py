"""Corrections of published revenue, and screening of transactions without an account.  Transactions here are made up."""

import datetime as dt

from tests.compare import normalise
from tidemark.plans import payments, transactions
from tidemark.sinks.search_index import read_bulk_documents


def test_published_plus_corrected_equals_the_backfill(spark, tables, tmp_path):
    corrections = payments.province_revenue_correction(spark, tables)
    late = payments.payment_late_audit(spark, tables)
    assert sum(r.late_payments for r in corrections.collect()) == late.count() > 0
    on_time = payments.judged_payments(spark, tables, 2000, 5000).where("not _late")
    published = payments.province_revenue(on_time)
    index = str(tmp_path / "index")
    payments.overwrite_documents(published, index, 0)
    documents = lambda: {r.doc_id: r.doc for r in read_bulk_documents(spark, index).collect()}
    live = documents()
    payments.overwrite_documents(corrections, index, 1)
    corrected = documents()
    payments.overwrite_documents(corrections, index, 1)
    assert documents() == corrected != live
    keys = {(r.province, r.rowtime) for r in corrections.collect()}
    want = payments.province_revenue_backfill(spark, tables)
    got = [r for r in published.collect() if (r.province, r.rowtime) not in keys]
    got += corrections.select("province", "pay_amount", "rowtime").collect()
    assert [tuple(r) for r in normalise(got)] == [tuple(r) for r in normalise(want.collect())]
    assert corrected.keys() == {r.doc_id for r in payments.index_documents(want).collect()}


def test_large_transactions_without_an_account_are_screened(spark, tmp_path):
    at = lambda s: dt.datetime(2026, 3, 2, 10, 0, s)
    rows = [(1, None, at(0), 0.5, "m", at(1)), (2, None, at(9), 900.0, "m", at(9)), (3, 7, at(9), 900.0, "m", at(9))]
    spark.createDataFrame(rows, "txn_id long, account_id long, txn_time timestamp, amount double, merchant_id string, ingested_at timestamp") \
        .write.parquet(str(tmp_path / "transactions.parquet"))
    got = transactions.large_transaction_screening(spark, str(tmp_path)).collect()
    assert sorted((r.txn_id, r.alert) for r in got) == [(2, True), (3, False)]
