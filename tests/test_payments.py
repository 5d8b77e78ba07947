"""Payment decoding and payment jobs checked against a plain-Python model of the rules."""

import datetime as dt
import json
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tidemark.functions.labels import PROVINCES
from tidemark.plans import payments
from tests.payment_model import FIELDS, distinct_log, parse_object, to_float, to_int, valid_records

EPOCH = dt.datetime(1970, 1, 1)


def micros(t: dt.datetime) -> int:
    return (t - EPOCH) // dt.timedelta(microseconds=1)


def window_start(t: dt.datetime, size_us: int) -> int:
    us = micros(t)
    return us - us % size_us


def test_backfill_matches_model(spark, tables):
    want = defaultdict(float)
    for r in valid_records(tables):
        want[(PROVINCES[r["province_id"]], window_start(r["event_time"], 5_000_000))] += r["pay_amount"]
    got = {(row.province, micros(row.rowtime)): row.pay_amount
           for row in payments.province_revenue_backfill(spark, tables).collect()}
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert got[k] == pytest.approx(v, rel=1e-9)


def test_late_audit_matches_model(spark, tables):
    recs = sorted(valid_records(tables), key=lambda r: (r["broker_ts"], r["partition"], r["offset"]))
    want, best = set(), None
    for r in recs:
        us = micros(r["event_time"])
        if best is not None:
            wm = best - 2_000_000
            start = us - us % 5_000_000
            if start + 5_000_000 - 1000 <= wm:
                want.add((r["partition"], r["offset"], start, wm))
        best = us if best is None else max(best, us)
    got = {(row.partition, row.offset, micros(row.window_start), micros(row.watermark))
           for row in payments.payment_late_audit(spark, tables).collect()}
    assert got == want


def test_log_to_table_matches_model(spark, tables):
    want = {}
    for r in distinct_log(tables).itertuples(index=False):
        obj = parse_object(r.value)
        if obj is None:
            continue
        conv = {"orderId": to_int(obj.get("orderId")), "payAmount": to_float(obj.get("payAmount")),
                "payPlatform": to_int(obj.get("payPlatform"), 32), "provinceId": to_int(obj.get("provinceId"), 32)}
        if any(obj.get(k) is not None and conv[k] is None for k in conv):
            continue
        want[(r.partition, r.offset)] = (obj.get("createTime"), conv["orderId"], conv["payAmount"],
                                         conv["payPlatform"], conv["provinceId"])
    got = {(row.partition, row.offset): (row.create_time, row.order_id, row.pay_amount, row.pay_platform,
                                         row.province_id)
           for row in payments.payment_log_to_table(spark, tables).collect()}
    assert got == want


def test_strict_decode_matches_model(spark, tables):
    want = {}
    for r in distinct_log(tables).itertuples(index=False):
        obj = parse_object(r.value)
        if obj is None:
            want[(r.partition, r.offset)] = ("malformed", None)
            continue
        missing = [f for f in FIELDS if obj.get(f) is None]
        if missing:
            want[(r.partition, r.offset)] = ("missing_field", missing[0])
            continue
        checks = {"createTime": isinstance(obj["createTime"], str), "orderId": to_int(obj["orderId"]) is not None,
                  "payAmount": to_float(obj["payAmount"]) is not None,
                  "payPlatform": to_int(obj["payPlatform"], 32) is not None,
                  "provinceId": to_int(obj["provinceId"], 32) is not None}
        bad = [f for f in FIELDS if not checks[f]]
        if bad:
            want[(r.partition, r.offset)] = ("bad_type", bad[0])
    got = {(row.partition, row.offset): (row.reason, row.field)
           for row in payments.payment_strict_decode(spark, tables).collect()}
    assert got == want


def test_strict_decode_can_fail_fast(spark, odd):
    from tidemark.sources.payments import strict_failures
    with pytest.raises(Exception, match="bad payment record"):
        strict_failures(payments.payment_log(spark, odd), fail_fast=True).collect()


def test_republish_numbers_and_round_trips(spark, tables):
    recs = sorted(valid_records(tables), key=lambda r: (r["partition"], r["offset"]))
    rows = sorted(payments.payment_republish(spark, tables).collect(), key=lambda r: r.r)
    assert [r.r for r in rows] == list(range(1, len(recs) + 1))
    for rec, row in zip(recs, rows):
        msg = json.loads(row.value)
        assert set(msg) == {"createTime", "orderId", "payAmount", "payPlatform", "provinceId"}
        assert row.key == str(rec["order_id"]) and msg["orderId"] == rec["order_id"]
        assert msg["payAmount"] == pytest.approx(rec["pay_amount"]) and msg["createTime"] == rec["create_time"]
        assert row.out_partition == (0 if row.r % 21 == 0 else 1)


def test_offset_replay_modes(spark, odd):
    log = payments.payment_log(spark, odd)
    everything = payments.payment_offset_replay(spark, odd, mode="earliest")
    assert everything.count() == log.select("partition", "offset").distinct().count()
    assert payments.payment_offset_replay(spark, odd, mode="latest").count() == 0
    starts = {0: 10, 3: 50}
    got = payments.payment_offset_replay(spark, odd, starts)
    assert got.filter((F.col("partition") == 0) & (F.col("offset") < 10)).count() == 0
    assert got.filter((F.col("partition") == 3) & (F.col("offset") < 50)).count() == 0
    assert got.filter(F.col("partition") == 1).count() == everything.filter(F.col("partition") == 1).count()


def test_reconcile_statuses(spark, tables):
    rows = {r.order_id: r for r in payments.order_payment_reconcile(spark, tables).collect()}
    paid = defaultdict(lambda: [0, 0.0])
    for r in valid_records(tables):
        paid[r["order_id"]][0] += 1
        paid[r["order_id"]][1] += r["pay_amount"]
    import pandas as pd
    orders = pd.read_parquet(f"{tables}/order_msgs.parquet").drop_duplicates("order_id").set_index("order_id")
    assert set(rows) == set(paid) | set(orders.index)
    for oid, row in rows.items():
        n, amount = paid.get(oid, (0, 0.0))
        assert row.payments == n and row.paid_amount == pytest.approx(amount)
        if oid not in orders.index:
            assert row.status == "orphan"
        elif pd.isna(orders.loc[oid, "total_price"]):
            assert row.status == "no_price"
        elif n == 0:
            assert row.status == "unpaid"
        else:
            diff = amount - orders.loc[oid, "total_price"]
            assert row.status == ("paid" if abs(diff) <= 0.01 else "overpaid" if diff > 0 else "underpaid")


def test_index_documents_are_keyed_and_complete(spark, small):
    docs = payments.payment_index_documents(spark, small).collect()
    assert len({d.doc_id for d in docs}) == len(docs)
    for d in docs[:50]:
        body = json.loads(d.doc)
        assert set(body) == {"province", "pay_amount", "rowtime"}
        assert d.doc_id == f"{body['province']}${body['rowtime']}"


def test_province_label_strict_fails_on_unknown_id(spark, odd):
    with pytest.raises(Exception, match="unknown code"):
        payments.province_label(spark, odd, strict=True).collect()
    lenient = payments.province_label(spark, odd).filter(~F.col("province_id").between(0, 6))
    assert lenient.filter(F.col("province").isNotNull()).count() == 0


def test_redeliveries_match_model(spark, tables):
    groups = defaultdict(list)
    for r in valid_records(tables):
        groups[(r["order_id"], r["create_time"], r["pay_amount"], r["province_id"], r["pay_platform"])].append(
            (r["partition"], r["offset"]))
    want = {(k[0], k[1], len(v), min(v), max(v)) for k, v in groups.items() if len(v) > 1}
    got = {(r.order_id, r.create_time, r.deliveries, (r.first_partition, r.first_offset),
            (r.last_partition, r.last_offset)) for r in payments.payment_redeliveries(spark, tables).collect()}
    assert got == want


def test_arrival_lag_counts_match_model(spark, tables):
    want = defaultdict(lambda: [0, 0, None])
    for r in valid_records(tables):
        lag = (r["broker_ts"].tz_convert("UTC").tz_localize(None).to_pydatetime() - r["event_time"]) / dt.timedelta(milliseconds=1)
        key = (PROVINCES[r["province_id"]], window_start(r["event_time"], 3_600_000_000))
        w = want[key]
        w[0] += 1
        w[1] += lag > 2000
        w[2] = lag if w[2] is None else max(w[2], lag)
    got = {(r.province, micros(r.hour_start)): [r.records, r.later_than_delay, r.lag_max_ms]
           for r in payments.payment_arrival_lag(spark, tables).collect()}
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert got[k][:2] == v[:2] and got[k][2] == pytest.approx(v[2], abs=1e-3)


def test_bulk_requests_round_trip(spark, small, tmp_path):
    from tidemark.sinks.search_index import bulk_requests, read_bulk_documents, write_bulk_files
    docs = payments.payment_index_documents(spark, small)
    req = bulk_requests(docs, "province_revenue")
    stats = req.select("actions", "bytes").collect()
    assert all(r.actions <= 32 for r in stats) and sum(r.actions for r in stats) == docs.count()
    path = str(tmp_path / "bulk")
    write_bulk_files(req, path)
    write_bulk_files(bulk_requests(docs, "province_revenue"), path)
    back = {(r.doc_id, r.doc) for r in read_bulk_documents(spark, path).collect()}
    assert back == {(r.doc_id, r.doc) for r in docs.collect()}


def test_broker_shaped_records_decode_the_same(spark, small):
    from tidemark.sources.payments import from_broker, to_broker, valid_payments
    log = payments.payment_log(spark, small)
    broker = log.select("topic", "partition", "offset", F.col("msg_key").cast("binary").alias("key"),
                        F.col("value").cast("binary").alias("value"), F.col("broker_ts").alias("timestamp"))
    back = from_broker(broker)
    assert sorted(map(tuple, valid_payments(back).collect())) == sorted(map(tuple, valid_payments(log).collect()))
    out = to_broker(payments.payment_republish(spark, small), "payments_out")
    assert out.columns == ["topic", "key", "value", "partition"]
    decoded = valid_payments(out.select(F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"),
                                        F.col("value").cast("string").alias("value")))
    assert decoded.count() == out.count()


def test_product_revenue_matches_model(spark, tables):
    import pandas as pd
    orders = pd.read_parquet(f"{tables}/order_msgs.parquet").drop_duplicates("order_id").set_index("order_id")
    want = defaultdict(lambda: [0, set(), 0.0])
    for r in valid_records(tables):
        if r["order_id"] not in orders.index:
            continue
        pid = orders.loc[r["order_id"], "product_id"].strip().lower()
        day = window_start(r["event_time"], 86_400_000_000)
        w = want[(pid, day)]
        w[0] += 1
        w[1].add(r["order_id"])
        w[2] += r["pay_amount"]
    got = {(r.product_id, micros(r.day_start)): r for r in payments.product_revenue_daily(spark, tables).collect()}
    assert got.keys() == want.keys()
    for k, (n, ids, amt) in want.items():
        assert got[k].payments == n and got[k].orders == len(ids) and got[k].revenue == pytest.approx(amt)
