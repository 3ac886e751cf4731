"""Hand-built catalogues for the odd cases of the listings (all rows made up for the tests)."""

import datetime as dt
import decimal

from taplist.plans import beers, reviews
from tests.builders import (
    ALICE, BEER, BEER2, BEER_DEAD, BOB, CAROL, T0, catalog, review, uid, write_folder,
)


def _folder(spark, scratch, **tables):
    return write_folder(catalog(spark, **tables), scratch)


def test_ratings_count_deleted_only_in_the_listing(spark, scratch):
    rows = [review(70, ALICE, BEER, 5), review(71, BOB, BEER, 4), review(72, CAROL, BEER, 1, deleted=T0)]
    folder = _folder(spark, scratch, beer_reviews=rows + [rows[0]])
    listing = {r.id: (r.avg_rating, r.review_count) for r in beers.beer_catalog(spark, folder).collect()}
    detail = {r.id: (r.avg_rating, r.review_count) for r in beers.beer_detail(spark, folder).collect()}
    assert listing[BEER] == (decimal.Decimal("3.33"), 3)
    assert detail[BEER] == (decimal.Decimal("4.50"), 2)
    assert listing[BEER2] == (decimal.Decimal("0.00"), 0)


def test_mean_rounds_half_up(spark, scratch):
    rows = [review(100 + i, uid(200 + i), BEER, 1) for i in range(39)] + [review(99, ALICE, BEER, 2)]
    folder = _folder(spark, scratch, beer_reviews=rows)
    summary = {r.beer_id: r.avg_all for r in beers.rating_summary(spark, folder).collect()}
    assert summary[BEER] == decimal.Decimal("1.03")


def test_review_without_live_photo_and_without_beer(spark, scratch):
    rows = [review(70, ALICE, BEER, 5), review(71, BOB, None, 4)]
    photos = [dict(id=uid(80), user_id=ALICE, review_id=uid(70), position=0, deleted_at=T0, date_created=T0)]
    folder = _folder(spark, scratch, beer_reviews=rows, review_photos=photos)
    got = {r.id: r for r in reviews.review_list(spark, folder).collect()}
    assert got[uid(70)].photos == []
    assert got[uid(71)].beer_name is None and got[uid(71)].brewery_name is None
    assert got[uid(71)].total == 2


def test_page_bounds(spark, scratch):
    folder = _folder(spark, scratch, beer_reviews=[review(70 + i, uid(300 + i), BEER, 5) for i in range(12)])
    page = reviews.beer_review_pages(spark, folder, limit=5, offset=10).collect()
    assert sorted(r.rank for r in page) == [11, 12] and {r.total for r in page} == {12}
    assert {r.beer_id for r in page} == {BEER}
    assert BEER_DEAD not in {r.beer_id for r in page}
