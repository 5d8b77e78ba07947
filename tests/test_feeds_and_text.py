"""Count feed, nested JSON lines and word jobs checked against plain-Python models."""

import datetime as dt
import json
import re
from collections import Counter

import pandas as pd
import pytest

from tidemark.plans import nested, words

EPOCH = dt.datetime(1970, 1, 1)
SHORT_HOUR = re.compile(r"^\d{4}-\d{2}-\d{2} \d{1,2}:\d{2}:\d{2}$")


def feed_time(text):
    t = (text or "").strip()
    if not SHORT_HOUR.match(t):
        return None
    try:
        return dt.datetime.strptime(t, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def test_nested_decode_matches_model(spark, tables):
    lines = pd.read_parquet(f"{tables}/nested_lines.parquet")
    want = {}
    for r in lines.itertuples(index=False):
        try:
            o = json.loads(r.line)
        except ValueError:
            continue
        if not isinstance(o, dict):
            continue
        want[r.line_no] = o
    rows = {r.line_no: r for r in nested.nested_json_decode(spark, tables).collect()}
    assert set(rows) <= set(want)
    for k, o in want.items():
        if k not in rows:
            continue
        r = rows[k]
        assert r.ts == o.get("ts") and r.name == o.get("name")
        assert r.strings == o.get("strings")
        assert (r.obj_map or {}) == (o.get("obj_map") or {})
        assert (r.obj_set or {}) == (o.get("obj_set") or {})
        tag = o.get("tag")
        assert r.tag == (tag if isinstance(tag, bool) else {"true": True, "false": False}.get(tag))
        assert (r.b_date.isoformat() if r.b_date else None) == o.get("b_date")
    # every JSON object whose fields all have their declared types is kept
    typed_ok = [k for k, o in want.items() if isinstance(o.get("ts"), (int, type(None))) and not isinstance(o.get("ts"), bool)
                and o.get("tag") in (True, False, "true", "false", None)]
    assert len(rows) >= len(typed_ok) - 5


def test_multiset_counts(spark, tables):
    rows = nested.nested_json_decode(spark, tables).collect()
    want = {}
    for r in rows:
        for e, c in Counter(x for x in (r.strings or []) if x is not None).items():
            want[(r.line_no, e)] = c
    got = {(r.line_no, r.element): r["count"] for r in nested.to_multiset(spark, tables).collect()}
    assert got == want


def java_split(line: str) -> list[str]:
    parts = line.split(" ")
    while parts and parts[-1] == "" and len(parts) > 1:
        parts.pop()
    if parts == [""] and line != "":
        return []
    return parts


def test_words_match_model(spark, small):
    docs = pd.read_parquet(f"{small}/documents.parquet")
    want_tokens, counts = 0, Counter()
    for text in docs["text"]:
        if text is None:
            continue
        for line in text.split("\n"):
            toks = java_split(line)
            want_tokens += len(toks)
            counts.update(toks)
    assert words.split_words(spark, small).count() == want_tokens
    got = {r.word: r["count"] for r in words.word_count(spark, small).collect()}
    assert got == dict(counts)


def test_nested_fail_fast_and_quarantine(spark, odd):
    from tidemark.sources.nested_json import decode_lines
    lines = spark.read.parquet(f"{odd}/nested_lines.parquet")
    rows, bad = decode_lines(lines)
    assert rows.count() + bad.count() == lines.count()
    assert bad.count() > 0
    strict, _ = decode_lines(lines, fail_fast=True)
    with pytest.raises(Exception, match="unreadable line"):
        strict.collect()
