import datetime as dt
import ipaddress
import random

import numpy as np
from pyspark.sql import functions as F

from taplist.functions.expressions import client_of
from taplist.streaming import throttling
from tests.builders import T0


def test_clients_match_the_standard_library(spark):
    ips = ["10.0.0.1", "::ffff:10.0.0.1", "::FFFF:1.2.3.4", "2001:DB8::1", "2001:db8:0:12ff::9", "1:2:3:4:5:6:7:8", "::1", "::", "1::", "fe80::1.2.3.4", "1:2:3:4:5:6:1.2.3.4",
           "1:2:3", "::ffff:1.2.3.999", "host", "", "1::2::3", "12345::", "1:2:3:4:5:6:7:8:9", "::ffff:a00:1", ":1::2", "1:2:3:4:5:6:7:"]

    def plain(ip):
        if ip.lower().startswith("::ffff:") and "." in ip:
            tail = ip[7:]
            return tail if all(p.isdigit() and int(p) < 256 for p in tail.split(".")) else ip
        try:
            address = ipaddress.ip_address(ip)
        except ValueError:
            return ip
        return ip if address.version == 4 else address.packed[:7].hex()

    rows = spark.createDataFrame([(ip,) for ip in ips], "ip string").select("ip", client_of("ip").alias("client")).collect()
    assert {r.ip: r.client for r in rows} == {ip: plain(ip) for ip in ips}


def test_live_windows_equal_a_replay_whatever_the_order_of_arrival(spark, scratch):
    """Requests made up for the test: four deliveries, the later ones with late and repeated rows, and a restart before each."""
    rng = random.Random(9)
    seconds = {f"r{i}": (rng.choice(["busy", "busy", "calm", "::ffff:10.0.0.1", "10.0.0.1"]), i * 11 + rng.randint(0, 40)) for i in range(2500)}
    names = sorted(seconds, key=lambda r: seconds[r][1] + rng.randint(0, 7000))  # up to two hours late
    for n in range(4):
        part = names[n * 625 : (n + 1) * 625] + rng.sample(names[: (n + 1) * 625], 60)
        rows = [(r, "GET", "/", 200, T0 + dt.timedelta(seconds=seconds[r][1]), seconds[r][0]) for r in part]
        df = spark.createDataFrame(rows, "request_id string, method string, url string, status int, started_at timestamp, ip string")
        for name in ("finished_at timestamp", "request_body string", "response_body string"):
            df = df.withColumn(name.split()[0], F.lit(None).cast(name.split()[1]))
        df.coalesce(1).write.parquet(f"{scratch}/api_requests-{n}.parquet")
        throttling.start_throttling(spark, scratch, f"{scratch}/out", f"{scratch}/checkpoint")
    want, open_ = {}, {}
    for client, second in sorted((ip.removeprefix("::ffff:"), s) for ip, s in seconds.values()):
        if client not in open_ or second >= open_[client] + 60:
            open_[client] = second
        want[client, open_[client]] = want.get((client, open_[client]), 0) + 1
    got = throttling.read_throttling(spark, f"{scratch}/out", 3).collect()
    assert {(r.client, int((r.window_start - T0).total_seconds())): r.requests for r in got} == want and len(got) == len(want)
    assert all(r.blocked == max(r.requests - 3, 0) for r in got)


def test_windows_of_many_clients_are_found_at_once():
    rng = random.Random(4)
    rows = sorted((client, rng.randint(0, 900)) for client in range(40) for _ in range(rng.randint(1, 60)))
    want, open_ = {}, {}
    for client, second in rows:
        if client not in open_ or second >= open_[client] + 60:
            open_[client] = second
        want[client, open_[client]] = want.get((client, open_[client]), 0) + 1
    clients, times = np.array(rows).T
    starts, sizes = throttling.next_windows(clients, times, np.ones(len(rows), np.int64), 60)
    assert dict(zip(zip(clients[starts].tolist(), times[starts].tolist()), sizes.tolist())) == want and len(starts) == len(want)
