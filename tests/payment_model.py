"""A plain-Python model of the payment message rules, used to check the Spark decoders."""

from __future__ import annotations

import datetime as dt
import json
import math
import re

import pandas as pd

TIME = re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?$")
INT = re.compile(r"^[+-]?\d+$")
FIELDS = ("createTime", "orderId", "payAmount", "payPlatform", "provinceId")


def parse_object(value):
    try:
        obj = json.loads(value)
    except (ValueError, TypeError):
        return None
    return obj if isinstance(obj, dict) else None


def to_int(v, bits=64):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, int):
        x = v
    elif isinstance(v, str) and INT.match(v.strip()):
        x = int(v.strip())
    else:
        return None
    return x if -(2 ** (bits - 1)) <= x < 2 ** (bits - 1) else None


def to_float(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        x = float(v)
    elif isinstance(v, str):
        try:
            x = float(v.strip())
        except ValueError:
            return None
    else:
        return None
    return x if math.isfinite(x) else None


def to_time(v):
    if not isinstance(v, str) or not TIME.match(v):
        return None
    day, clock = v.split(" ")
    frac = 0
    if "." in clock:
        clock, f = clock.split(".")
        frac = int((f + "000000")[:6])
    try:
        t = dt.datetime.strptime(f"{day} {clock}", "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    return t.replace(microsecond=frac)


def distinct_log(base: str) -> pd.DataFrame:
    log = pd.read_parquet(f"{base}/payment_msgs.parquet")
    return log.drop_duplicates(["partition", "offset"]).reset_index(drop=True)


def valid_records(base: str) -> list[dict]:
    out = []
    for r in distinct_log(base).itertuples(index=False):
        obj = parse_object(r.value)
        if obj is None:
            continue
        t, oid, amt, prov = (to_time(obj.get("createTime")), to_int(obj.get("orderId")),
                             to_float(obj.get("payAmount")), to_int(obj.get("provinceId"), 32))
        if t is None or oid is None or amt is None or prov is None or not 0 <= prov <= 6:
            continue
        out.append({"partition": r.partition, "offset": r.offset, "broker_ts": r.broker_ts, "event_time": t,
                    "order_id": oid, "pay_amount": amt, "province_id": prov,
                    "pay_platform": to_int(obj.get("payPlatform"), 32), "create_time": obj.get("createTime")})
    return out
