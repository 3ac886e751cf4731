import pytest

from taplist.plans import reviews
from tests.oracle import assert_matches

CASES = [
    (reviews.review_detail, reviews.REVIEW_DETAIL_SQL),
    (reviews.review_list, reviews.REVIEW_LIST_SQL),
    (reviews.beer_review_pages, reviews.BEER_REVIEW_PAGES_SQL),
    (reviews.own_review, reviews.OWN_REVIEW_SQL),
    (reviews.deleted_reviews, reviews.DELETED_REVIEWS_SQL),
    (reviews.deleted_photos, reviews.DELETED_PHOTOS_SQL),
    (reviews.admin_reviews, reviews.ADMIN_REVIEWS_LIVE_SQL),
    (reviews.deleted_beer_detail, reviews.DELETED_BEER_DETAIL_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, job, sql):
    path = request.getfixturevalue(folder)
    assert_matches(job(spark, path), path, sql)


def test_lookup_keeps_every_row(spark, sf001):
    from taplist import model
    from taplist.operators.relational import lookup

    r = model.read_table(spark, sf001, "beer_reviews")
    named = lookup(r, model.read_table(spark, sf001, "users"), "author_id", {"author_name": "display_name"})
    assert named.count() == r.count()
    assert named.filter("author_id is null and author_name is not null").count() == 0
    assert named.drop("author_name").exceptAll(r).count() == 0
