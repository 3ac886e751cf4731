import pytest

from taplist.plans import beers
from tests.oracle import assert_matches

CASES = [
    (beers.beer_catalog, beers.BEER_CATALOG_SQL),
    (beers.beer_detail, beers.BEER_DETAIL_SQL),
    (beers.rating_summary, beers.RATING_SUMMARY_SQL),
    (beers.deleted_beers, beers.DELETED_BEERS_SQL),
    (beers.admin_beers, beers.ADMIN_BEERS_LIVE_SQL),
    (beers.live_ids, beers.LIVE_IDS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, job, sql):
    path = request.getfixturevalue(folder)
    assert_matches(job(spark, path), path, sql)


def test_admin_modes_partition_all(spark, sf001):
    live = beers.admin_beers(spark, sf001, "false").count()
    dead = beers.admin_beers(spark, sf001, "true").count()
    assert live + dead == beers.admin_beers(spark, sf001, "all").count()
