import datetime as dt

import pytest

from taplist import model
from taplist.plans import accounts
from tests.builders import ADMIN, ALICE, BEER, BEER2, BOB, REVIEW, T0, catalog, review, uid
from tests.oracle import assert_matches, normalise, sql_rows


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_retention_matches_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_matches(accounts.contributor_retention(spark, path), path, accounts.CONTRIBUTOR_RETENTION_SQL)


def test_retention_counts_in_utc_and_fills_quiet_months(spark):
    made = [("a", "2024-01-31 23:59:59.999999"), ("a", "2024-04-01 00:00:00"), ("b", "2024-02-01 00:00:00"), ("b", "2024-02-02 00:00:00"), (None, "2023-01-01 00:00:00")]
    rows = spark.createDataFrame(made, "author_id string, at string").selectExpr("author_id", "timestamp(at) as date_created").checkpoint()
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        got = [tuple(r) for r in accounts.retention(rows).orderBy("cohort", "month_number").collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    january, february = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    assert got == [(january, 0, 1, 1, 1), (january, 1, 1, 0, 0), (january, 2, 1, 0, 0), (january, 3, 1, 1, 1),
                   (february, 0, 1, 1, 2), (february, 1, 1, 0, 0), (february, 2, 1, 0, 0)]
    assert accounts.retention(rows.limit(0)).isEmpty()


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_merge_matches_sql_and_settles(spark, request, folder):
    path = request.getfixturevalue(folder)
    result = accounts.merge_accounts(model.load(spark, path, model.CATALOG_TABLES))
    assert normalise(result.outcomes.collect()) == normalise(sql_rows(path, accounts.MERGE_DUPLICATE_ACCOUNTS_SQL))
    assert accounts.merge_accounts(model.Catalog(result.tables)).outcomes.isEmpty()


def test_merged_person_keeps_one_review_per_beer(spark):
    twin, later = uid(9), dt.datetime(2025, 1, 1)
    users = [dict(id=i, email=e, role="basic", display_name=e) for i, e in ((ADMIN, None), (ALICE, "ann@x.io"), (BOB, "bob@x.io"), (twin, "Ann@X.io"))]
    c = catalog(spark, users=users, beer_reviews=[
        review(30, ALICE, BEER, 4), review(31, twin, BEER, 2, deleted=later, created=later),  # the live one stays, though it is older
        review(32, twin, BEER2, 3), review(32, twin, BEER2, 3), review(33, twin, None, 3), review(34, ALICE, None, 3), review(35, BOB, BEER, 1)],
        review_photos=[dict(id=uid(40), user_id=twin, review_id=uid(31)), dict(id=uid(41), user_id=BOB, review_id=uid(31)), dict(id=uid(42), user_id=twin, review_id=REVIEW)],
        beers_favorites=[dict(id=uid(50), user_id=ALICE, beer_id=BEER, date_created=T0), dict(id=uid(51), user_id=twin, beer_id=BEER, date_created=later)],
        breweries_favorites=[], activity_log=[dict(id=uid(60), user_id=twin, action="beer_created", created_at=T0)])
    result = accounts.merge_accounts(c)
    assert sorted((r.table_name, int(r.id[-2:]), r.action) for r in result.outcomes.collect()) == [
        ("activity_log", 60, "moved"), ("beer_reviews", 31, "removed"), ("beer_reviews", 32, "moved"), ("beer_reviews", 33, "moved"),
        ("beers_favorites", 50, "removed"), ("beers_favorites", 51, "moved"), ("review_photos", 40, "removed"), ("review_photos", 41, "removed"),
        ("review_photos", 42, "moved"), ("users", 9, "removed")]
    assert {r.user_id for r in result.tables["beers_favorites"].collect()} == {ALICE}
    assert result.tables["beer_reviews"].where(f"author_id = '{twin}'").isEmpty()
