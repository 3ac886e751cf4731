import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from taplist.functions.redact import redact, redact_text
from taplist.plans import requests as rq
from tests.oracle import assert_matches, sql_rows


def test_redact_nested_example():
    out = redact_text('{"a":[{"Token":{"x":1}}],"tokens":2}')
    assert json.loads(out) == {"a": [{"Token": "[REDACTED]"}], "tokens": 2}


@pytest.mark.parametrize(
    "text",
    [None, "", "plain password text", "password=hunter2", "[1, 2]", '{"a": "token"}', "{bad json token"],
)
def test_redact_passes_other_text(text):
    assert redact_text(text) == text


def test_redact_keys_any_depth_and_case():
    # made-up secrets for the test
    body = {"Password": "p", "x": {"refreshToken": [1, 2], "y": [{"COOKIE": None}]}, "tokenish": 1, "Authorization": {"a": 1}}
    out = json.loads(redact_text(json.dumps(body)))
    assert out == {
        "Password": "[REDACTED]",
        "x": {"refreshToken": "[REDACTED]", "y": [{"COOKIE": "[REDACTED]"}]},
        "tokenish": 1,
        "Authorization": "[REDACTED]",
    }
    assert redact_text(json.dumps(out)) == json.dumps(out)


SECRET = {"password", "confirmpassword", "token", "accesstoken", "refreshtoken", "authorization", "cookie"}


def _brute_force_redact(text):
    try:
        value = json.loads(text)
    except (TypeError, ValueError):
        return text

    def walk(v):
        if isinstance(v, dict):
            return {k: ("[REDACTED]" if k.lower() in SECRET else walk(x)) for k, x in v.items()}
        if isinstance(v, list):
            return [walk(x) for x in v]
        return v

    return walk(value)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_redact_log_against_brute_force(spark, request, folder):
    path = request.getfixturevalue(folder)
    got = {r.request_id: r for r in rq.redact_request_log(spark, path).collect()}
    raw = sql_rows(path, "SELECT DISTINCT ON (request_id) request_id, request_body, response_body FROM api_requests")
    assert len(got) == len(raw)
    for rid, req, resp in raw:
        for original, mine in ((req, got[rid].request_body), (resp, got[rid].response_body)):
            expected = _brute_force_redact(original)
            if isinstance(expected, (dict, list)):
                assert json.loads(mine) == expected
            else:
                assert mine == original


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_quota_windows_match_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_matches(rq.request_quota_windows(spark, path), path, rq.REQUEST_QUOTA_WINDOWS_SQL)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_log_lines_match_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    df = rq.request_log_lines(spark, path).select("request_id", "started_at", "method", "url", "status", "duration", "ip")
    assert_matches(df, path, rq.REQUEST_LOG_DURATION_SQL)


def _requests(spark, rows):
    return spark.createDataFrame(
        [(rid, ip, dt.datetime(2026, 6, 1) + dt.timedelta(seconds=s)) for rid, ip, s in rows],
        "request_id string, ip string, started_at timestamp",
    )


def test_anchored_versus_aligned_example(spark):
    reqs = _requests(spark, [("a", "1.1.1.1", 50), ("b", "1.1.1.1", 55), ("c", "1.1.1.1", 65)])
    aligned = {r.request_id: r.blocked for r in rq.quota_windows(reqs, 2, 60).collect()}
    anchored = {r.request_id: r.blocked for r in rq.anchored_quota(reqs, 2, 60).collect()}
    assert aligned == {"a": False, "b": False, "c": False}
    assert anchored == {"a": False, "b": False, "c": True}


def _brute_anchored(rows, limit, window):
    out = {}
    by_ip = {}
    for rid, ip, s in rows:
        by_ip.setdefault(ip, []).append((s, rid))
    for ip, items in by_ip.items():
        start, pos = None, 0
        for s, rid in sorted(items):
            if start is None or s >= start + window:
                start, pos = s, 0
            pos += 1
            out[rid] = (start, pos, pos > limit)
    return out


def test_anchored_against_brute_force(spark):
    import random

    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        ip = rnd.choice(["h", "h", "h", "a", "b", "::ffff:10.0.0.1"])
        base = rnd.choice([0, 4000, 9000, 20000])
        rows.append((f"r{i:05d}", ip, base + rnd.randint(0, 3700)))
    rows.append(("same-time-1", "a", 100))
    rows.append(("same-time-0", "a", 100))
    got = {
        r.request_id: (int(r.window_start.replace(tzinfo=dt.timezone.utc).timestamp() - dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc).timestamp()), r.window_position, r.blocked)
        for r in rq.anchored_quota(_requests(spark, rows), 5, 60).collect()
    }
    assert got == _brute_anchored(rows, 5, 60)


def test_offenders_cover_exact_counts(spark, sf01):
    exact = rq.request_quota_windows(spark, sf01, limit=3).groupBy("ip", "window_start").agg(F.max("window_position").alias("n"))
    want = {(r.ip, r.window_start): r.n for r in exact.filter("n > 3").collect()}
    reqs = rq.model.read_table(spark, sf01, "api_requests")
    got = {(r.ip, r.window_start): r.est_requests for r in rq.quota_offenders(reqs, 3).collect()}
    assert got == want


def test_log_lines_written_by_date(spark, sf001, scratch):
    import os

    target = os.path.join(scratch, "kept")
    lines = rq.request_log_lines(spark, sf001, target)
    back = spark.read.parquet(target)
    assert back.count() == lines.count()
    days = {r.log_date for r in back.select("log_date").distinct().collect()}
    assert days == {r.d for r in lines.select(F.to_date("started_at").alias("d")).distinct().collect()}
    assert any(name.startswith("log_date=") for name in os.listdir(target))


@pytest.mark.parametrize("folder", ["sf001", "sf01"])
def test_offenders_match_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_matches(rq.quota_offenders_approx(spark, path, limit=200), path, rq.QUOTA_OFFENDERS_SQL)
    low = rq.QUOTA_OFFENDERS_SQL.replace("> 200", "> 2")
    assert_matches(rq.quota_offenders_approx(spark, path, limit=2), path, low)


def test_redaction_leaves_no_secret_however_it_is_written():
    # Bodies made up for the test: an escaped key, a repeated key, deep nesting, a lone surrogate and a huge number.
    for body in (r'{"\u0070assword":"hidden"}', '{"password":"hidden","password":"[REDACTED]"}', "[" * 3000 + '{"token":"hidden"}' + "]" * 3000,
                 r'{"a":"\ud800","cookie":"hidden","n":1e400}', '{"Token":{"x":[{"password":"hidden"}]},"b":[]}'):
        out = redact_text(body)
        assert "hidden" not in out and "[REDACTED]" in out
        assert redact_text(out) == out
    assert redact_text(r'{"cookie":1,"n":1e400,"s":"\ud800"}') == r'{"cookie":"[REDACTED]","n":1e400,"s":"\ud800"}'
    for text in ('{"password":"x"', '{"password":"x"}}', '{"password" "x"}', '{"password":NaN}', '[{"token":1},]'):
        assert redact_text(text) == text


def test_a_client_that_never_pauses_is_counted_without_python(spark):
    rows = [(f"r{i:05d}", "busy", i * 7 % 20011) for i in range(5000)] + [(f"s{i}", "busy", 30) for i in range(9)]
    df = rq.anchored_quota(_requests(spark, rows), 5, 60)
    zero = dt.datetime(2026, 6, 1)
    assert {r.request_id: (int((r.window_start - zero).total_seconds()), r.window_position, r.blocked) for r in df.collect()} == _brute_anchored(rows, 5, 60)
    assert "Pandas" not in df._jdf.queryExecution().toString() and "Python" not in df._jdf.queryExecution().toString()
