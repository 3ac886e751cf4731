import datetime as dt

import pytest
from pyspark.sql import functions as F

from taplist import model
from taplist.plans import quality
from taplist.sources.catalog import read_published
from tests.oracle import assert_matches, sql_rows


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_screen_uploads_match_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_matches(quality.screen_uploads(spark, path), path, quality.SCREEN_UPLOADS_SQL)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_foreign_keys_match_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    got = quality.check_constraints(spark, path).filter(F.col("rule").startswith("fk_"))
    assert_matches(got, path, quality.CHECK_FOREIGN_KEYS_SQL)


def test_constraints_on_odd_rows(spark, odd):
    rules = {r.rule for r in quality.check_constraints(spark, odd).collect()}
    assert "fk_beer_id" in rules


def _change(spark, rows):
    schema = model.schema_of("change_requests")
    return spark.createDataFrame(rows, schema)


def _row(seq, op, entity, **kw):
    base = dict(seq=seq, actor_id="a", op=op, entity=entity, target_id=None,
                submitted_at=dt.datetime(2026, 6, 1), beer=None, brewery=None, review=None, signup=None,
                favorite=None, role=None, uploads=None)
    base.update(kw)
    return base


UUID = "3f3446cd-dc1d-4229-aa56-55558c66c185"


def test_validation_rules(spark):
    beer = dict(name=" IPA ", brewery_id=UUID, description="d", style="x", ibu=" 10 ", abv="4.5", color="c",
                deleteCoverImage=None)
    rows = [
        _row(1, "insert", "beers", beer=beer),
        _row(2, "insert", "beers", beer=dict(beer, name="　", ibu="", abv="-1")),
        _row(3, "update", "beers", target_id=UUID, beer=dict(beer, deleteCoverImage="yes")),
        _row(4, "insert", "beer_reviews", review=dict(beer_id=UUID, review="long enough text", rating="4.5", deleted=None)),
        _row(5, "insert", "beer_reviews", review=dict(beer_id=UUID, review="long enough text", rating="10", deleted=None)),
        _row(6, "insert", "beer_reviews", review=dict(beer_id=UUID, review="long enough text", rating="", deleted=None)),
        _row(7, "update", "beer_reviews", target_id=UUID,
             review=dict(beer_id=None, review="  short  ", rating=" 5 ", deleted="{bad")),
        _row(8, "insert", "users", signup=dict(email="a@b.co", display_name="abcd")),
        _row(9, "insert", "users"),
        _row(10, "soft_delete", "beers", target_id="not-a-uuid"),
        _row(11, "insert", "beers_favorites", favorite={"table": "wines", "target_id": UUID}),
        _row(12, "update", "users", target_id=UUID, role="owner"),
        _row(13, "insert", "breweries", brewery=dict(name="x", location=" y ", date_of_founding=" 190 ", deleteCoverImage=None)),
        _row(14, "update", "beer_reviews", target_id=UUID,
             review=dict(beer_id=None, review="long enough text", rating="5.0", deleted='["a","b"]')),
    ]
    got = {r.seq: r.errors for r in quality.validation(_change(spark, rows)).collect()}
    assert got == {
        1: [], 2: ["abv", "ibu", "name"], 3: ["deleteCoverImage"], 4: ["rating"], 5: ["rating"], 6: ["rating"],
        7: ["deleted", "review"], 8: ["display_name"], 9: ["signup"], 10: ["target_id"], 11: ["table"],
        12: ["role"], 13: ["date_of_founding"], 14: [],
    }


def test_validation_runs_on_tables(spark, sf01):
    df = quality.validate_change_requests(spark, sf01)
    n = sql_rows(sf01, "SELECT count(DISTINCT seq) FROM change_requests")[0][0]
    assert df.count() == n
    assert df.filter(~F.col("valid")).count() > 0


def test_authorization_policies(spark, sf001):
    cat = model.load(spark, sf001, ["users", "beers", "breweries", "beer_reviews", "review_photos",
                                    "beers_favorites", "breweries_favorites"])
    beer = cat["beers"].filter(F.col("author_id").isNotNull()).first()
    admin = cat["users"].filter(F.col("role") == "admin").first()
    other = cat["users"].filter((F.col("role") == "basic") & (F.col("id") != beer.author_id)).first()
    rows = [
        _row(1, "update", "beers", actor_id=beer.author_id, target_id=beer.id),
        _row(2, "update", "beers", actor_id=admin.id, target_id=beer.id),
        _row(3, "soft_delete", "beers", actor_id=admin.id, target_id=beer.id),
        _row(4, "purge", "beers", actor_id=other.id, target_id=beer.id),
        _row(5, "soft_delete", "beers", actor_id=other.id, target_id=UUID),
        _row(6, "insert", "beers", actor_id="nobody"),
        _row(7, "insert", "beers", actor_id=other.id),
        _row(8, "delete", "users", actor_id=other.id, target_id=other.id),
        _row(9, "update", "users", actor_id=other.id, target_id=other.id, role="admin"),
    ]
    got = {r.seq: (r.known, r.allowed) for r in quality.authorization(cat, _change(spark, rows)).collect()}
    assert got == {1: (True, True), 2: (True, False), 3: (True, True), 4: (True, False), 5: (True, None),
                   6: (False, False), 7: (True, True), 8: (True, True), 9: (True, False)}


def test_constraints_against_brute_force(spark):
    from tests.builders import catalog, uid, T0, BEER, ALICE

    # made-up rows that break each rule once
    c = catalog(spark)
    users = c["users"].unionByName(spark.createDataFrame(
        [(uid(5), "alice@x.io", "chief", "a" * 17, None, None, None),
         (uid(5), "alice@x.io", "chief", "a" * 17, None, None, None),
         (None, "n@x.io", "basic", "nullid", None, None, None)], c["users"].schema))
    reviews = c["beer_reviews"].unionByName(spark.createDataFrame(
        [(uid(32), ALICE, BEER, "again", 9, T0, T0, None),
         (uid(32), ALICE, BEER, "different copy", 9, T0, T0, None),
         (uid(33), uid(99), uid(98), "orphan", 3, T0, T0, None)], c["beer_reviews"].schema))
    got = {(r.table_name, r.rule, r.row_id) for r in quality.constraint_violations(c.replace(users=users, beer_reviews=reviews)).collect()}
    want = {
        ("users", "unique_email", uid(5)), ("users", "unique_email", uid(2)), ("users", "role", uid(5)),
        ("users", "length_display_name", uid(5)), ("users", "primary_key", None),
        ("beer_reviews", "primary_key", uid(32)), ("beer_reviews", "rating", uid(32)),
        ("beer_reviews", "unique_pair", uid(32)), ("beer_reviews", "unique_pair", "00000000-0000-4000-8000-000000000030"),
        ("beer_reviews", "fk_author_id", uid(33)), ("beer_reviews", "fk_beer_id", uid(33)),
    }
    assert got == want


def test_invalid_changes_go_to_quarantine(spark, sf001, scratch):
    import os

    target = os.path.join(scratch, "quarantine")
    result = quality.validate_change_requests(spark, sf001, target)
    invalid = {r.seq for r in result.filter(~F.col("valid")).collect()}
    kept = read_published(spark, target, "quarantine")
    assert {r.seq for r in kept.collect()} == invalid
    accepted = {r.seq for r in read_published(spark, target, "accepted_changes").collect()}
    assert accepted == {r.seq for r in result.filter("valid").collect()}
    assert kept.filter(F.size("errors") == 0).count() == 0
    valid, _ = quality.split_valid(model.read_table(spark, sf001, "change_requests"))
    assert valid.count() == result.filter(F.col("valid")).count()
    assert valid.filter(F.col("beer.name").isNotNull() & (F.col("beer.name") != F.trim(F.col("beer.name")))).count() == 0


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_lookup_targets_match_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_matches(quality.lookup_targets(spark, path), path, quality.LOOKUP_TARGETS_SQL)
