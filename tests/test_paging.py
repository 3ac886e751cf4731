import datetime as dt

import pytest
from pyspark.sql import functions as F

from taplist.operators.paging import after_cursor, offset_page, page_bounds, rank_rows, top_k_per_key, top_page


def _rows(spark, n=25):
    base = dt.datetime(2024, 1, 1)
    rows = [(f"id{i:03d}", base + dt.timedelta(hours=i % 7), f"k{i % 3}") for i in range(n)]
    rows.append(("idnull", None, "k0"))
    return spark.createDataFrame(rows, "id string, ts timestamp, k string")


def _order():
    return [F.col("ts").desc_nulls_first(), F.col("id").desc()]


def test_rank_matches_a_local_sort(spark):
    df = _rows(spark).repartition(5)
    ranked = {r.id: (r.rank, r.total) for r in rank_rows(df, _order()).collect()}
    local = sorted(_rows(spark).collect(), key=lambda r: r.id, reverse=True)
    local = sorted(local, key=lambda r: r.ts or dt.datetime.max, reverse=True)
    want = {r.id: (i + 1, 26) for i, r in enumerate(local)}
    assert ranked == want


def test_pages_tile_the_ranking(spark):
    ranked = rank_rows(_rows(spark), _order())
    seen = []
    for offset in range(0, 30, 10):
        seen += [r.id for r in offset_page(ranked, 10, offset).orderBy("rank").collect()]
    assert seen == [r.id for r in ranked.orderBy("rank").collect()]
    assert [r.id for r in top_page(_rows(spark), _order(), 10, 10).collect()] == seen[10:20]


def test_page_bounds():
    assert page_bounds(None, None) == (10, 0)
    assert page_bounds(0, "3") == (10, 3)
    for bad in ((101, 0), (-1, 0), (5, -1)):
        with pytest.raises(ValueError):
            page_bounds(*bad)


def test_keyset_walk_visits_every_row_once(spark):
    df = _rows(spark).filter(F.col("ts").isNotNull())
    seen, cursor = [], None
    while True:
        rest = df if cursor is None else after_cursor(df, "ts", "id", *cursor)
        page = rest.orderBy(F.col("ts").desc(), F.col("id").desc()).limit(4).collect()
        if not page:
            break
        seen += [r.id for r in page]
        cursor = (page[-1].ts, page[-1].id)
    assert sorted(seen) == sorted(r.id for r in df.collect()) and len(seen) == len(set(seen))


def test_top_k_per_key_against_brute_force(spark):
    df = _rows(spark, 40)
    got = {(r.k, r.rank): (r.id, r.total) for r in top_k_per_key(df, "k", _order(), 3, 2).collect()}
    want = {}
    for k in {"k0", "k1", "k2"}:
        rows = sorted([r for r in df.collect() if r.k == k], key=lambda r: r.id, reverse=True)
        rows = sorted(rows, key=lambda r: r.ts or dt.datetime.max, reverse=True)
        for i, r in enumerate(rows):
            if 2 < i + 1 <= 5:
                want[(k, i + 1)] = (r.id, len(rows))
    assert got == want
