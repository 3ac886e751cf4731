import datetime as dt

import pytest

from taplist.plans import reconciliation
from tests.builders import BEER, BEER2, BEER_DEAD, BREWERY2, REVIEW, REVIEW2, catalog, uid
from tests.oracle import assert_matches


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_reconciliation_matches_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_matches(reconciliation.audit_reconciliation(spark, path), path, reconciliation.AUDIT_RECONCILIATION_SQL)


def test_deletions_from_above_are_explained(spark):
    def event(n, action, entity, day=1):
        return dict(id=uid(60 + n), action=action, entity_id=entity, created_at=dt.datetime(2025, 1, day))

    c = catalog(spark, activity_log=[
        event(1, "beer_created", BEER_DEAD),  # deleted with its brewery
        event(2, "review_created", REVIEW2),  # deleted on its own
        event(3, "beer_soft_deleted", BEER2), event(4, "beer_soft_deleted_undo", BEER2, 2),  # live again
        event(5, "review_soft_delete", REVIEW), event(6, "beer_created", uid(99)), event(7, "brewery_hard_deleted", BREWERY2), event(8, "beer_edited", BEER),
    ])
    got = {(r.table_name, r.entity_id, r.expected_state, r.actual_state) for r in reconciliation.reconcile(c).collect()}
    assert got == {("beer_reviews", REVIEW2, "live", "deleted"), ("beer_reviews", REVIEW, "deleted", "live"), ("beers", uid(99), "live", "purged"),
                   ("breweries", BREWERY2, "purged", "deleted")}
