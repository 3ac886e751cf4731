import os

from taplist.plans import audit, lifecycle
from taplist.plans.batch import CHECKED, named_rows, with_checked_changes
from taplist.plans.layers import change_layers
from taplist.plans.reach import reachable
from taplist.sources.catalog import read_published
from taplist.streaming import change_queue
from tests.builders import (
    ADMIN, ALICE, BEER, BEER2, BOB, BREWERY, BREWERY2, CAROL, NOW, REVIEW, REVIEW2, catalog, change, uid, upload, write_folder,
)
from tests.oracle import normalise


def _arrive(cat, scratch, source, n):
    """Drop one batch of queued changes into the queue folder as change_requests-{n}.parquet."""
    staged = os.path.join(scratch, f"stage-{n}")
    cat["change_requests"].coalesce(1).write.parquet(staged)
    part = [f for f in os.listdir(staged) if f.endswith(".parquet")][0]
    os.link(os.path.join(staged, part), os.path.join(source, f"change_requests-{n}.parquet"))


def test_queue_applies_each_change_once_across_restarts(spark, scratch):
    form = dict(name="Fresh", brewery_id=BREWERY, description="d", style="Lager", ibu="30", abv="4.5", color="gold",
                deleteCoverImage=None)
    initial = write_folder(catalog(spark), os.path.join(scratch, "initial"))
    source = os.path.join(scratch, "queue")
    target = os.path.join(scratch, "target")
    ck = os.path.join(scratch, "ck")
    first = catalog(spark, [change(1, "insert", "beers", beer=form),
                            change(2, "insert", "beers_favorites", actor=CAROL, favorite={"table": "beers", "target_id": BEER})])
    os.makedirs(source)
    _arrive(first, scratch, source, 1)
    change_queue.start_change_queue(spark, initial, source, target, ck, NOW)
    second = catalog(spark, [change(3, "soft_delete", "beers", actor=ADMIN, target_id=BEER),
                             change(1, "insert", "beers", beer=form),
                             change(4, "delete", "beers_favorites", actor=CAROL, target_id=uid(50)),
                             change(5, "purge", "review_photos", actor=ADMIN, target_id=uid(41))])
    _arrive(second, scratch, source, 2)
    change_queue.start_change_queue(spark, initial, source, target, ck, NOW)
    outcomes = {(r.seq, r.status) for r in change_queue.read_outcomes(spark, target).collect()}
    assert outcomes == {(1, "applied"), (2, "noop"), (3, "applied"), (4, "applied"), (5, "applied")}
    tables = os.path.join(target, "tables")
    assert read_published(spark, tables, "beers_favorites").count() == 0
    assert {r.id for r in read_published(spark, tables, "review_photos").collect()} == {uid(40)}
    beers = read_published(spark, os.path.join(target, "tables"), "beers")
    assert beers.filter("name = 'Fresh'").count() == 1
    assert beers.filter(f"id = '{BEER}'").first().deleted_at == NOW
    audit = read_published(spark, os.path.join(target, "tables"), "activity_log")
    assert {r.action for r in audit.filter(f"user_id = '{ALICE}' or user_id = '{ADMIN}'").collect()} >= {
        "beer_created", "beer_soft_deleted"}


FORM = dict(name="Fresh", brewery_id=BREWERY, description="d", style="Lager", ibu="30", abv="4.5", color="gold", deleteCoverImage="false")


def one_by_one(c):
    """The tables after each change is applied on its own, in seq order."""
    for row in c["change_requests"].orderBy("seq").collect():
        single = c.replace(change_requests=c["change_requests"].where(f"seq = {row.seq}"))
        [(_, _, fn)] = [kind for kind in audit.KINDS if kind[0] == row.op and (kind[1] == row.entity or kind[1] == "favorites" and "favorites" in row.entity)]
        result = fn(single, NOW)
        new = {name: table.checkpoint() for name, table in result.tables.items() if not name.startswith("_")}
        events = audit.audit_rows(result.outcomes, single["change_requests"], NOW)
        c = c.replace(**new, activity_log=c["activity_log"].unionByName(events).checkpoint())
    return c


def assert_same_tables(c):
    result, expected = audit.apply_all(c, NOW), one_by_one(c)
    for name in ("users", "breweries", "beers", "beer_reviews", "review_photos", "beers_favorites", "breweries_favorites", "activity_log"):
        got = result.tables.get(name, c[name])
        assert normalise(got.collect()) == normalise(expected[name].select(*got.columns).collect()), name
    return result


def test_delete_restore_delete_ends_deleted(spark):
    ops = ["soft_delete", "restore", "soft_delete"]
    c = catalog(spark, [change(i, op, "beers", target_id=BEER) for i, op in enumerate(ops)])
    layers = {r.seq: r.layer for r in change_layers(with_checked_changes(c)).collect()}
    assert layers == {0: 0, 1: 1, 2: 2}
    result = audit.apply_all(c, NOW)
    assert result.tables["beers"].where(f"id = '{BEER}'").first().deleted_at == NOW
    assert {r.status for r in result.outcomes.collect()} == {"applied"}


def test_mixed_queue_equals_changes_applied_one_by_one(spark):
    edit = dict(beer_id=None, review="an edited review text", rating="4", deleted=f'["{uid(40)}"]')
    assert_same_tables(catalog(spark, [
        change(1, "insert", "beers", beer=FORM),
        change(2, "update", "beers", target_id=BEER, beer=dict(FORM, name="Renamed"), uploads=[upload()]),
        change(3, "update", "beers", target_id=BEER, beer=dict(FORM, name="Again")),  # keeps the cover that the edit before it set
        change(4, "update", "beer_reviews", target_id=REVIEW, review=edit, uploads=[upload()]),
        change(5, "restore", "beer_reviews", actor=BOB, target_id=REVIEW2),
        change(6, "soft_delete", "breweries", actor=ADMIN, target_id=BREWERY),  # also stamps the new beer and the restored review
        change(7, "insert", "beers_favorites", actor=BOB, favorite=dict(table="beers", target_id=BEER)),  # too late
        change(8, "restore", "breweries", actor=ADMIN, target_id=BREWERY),
        change(9, "update", "beers", actor=BOB, target_id=BEER2, beer=dict(FORM, brewery_id=BREWERY2)),
        change(10, "purge", "breweries", actor=ADMIN, target_id=BREWERY2),  # takes the beer that has just moved there, and its review
        change(11, "insert", "beer_reviews", actor=CAROL, review=dict(beer_id=BEER2, review="much too late for this", rating="3")),
        change(12, "delete", "beers_favorites", actor=CAROL, target_id=uid(50)),
    ]))


def test_users_in_seq_order(spark):
    sign_up = dict(email="carol@x.io", display_name="newcomer")
    c = catalog(spark, [
        change(1, "insert", "users", signup=sign_up),  # taken
        change(2, "delete", "users", actor=CAROL, target_id=CAROL),
        change(3, "insert", "users", signup=sign_up),  # free again
        change(4, "update", "users", actor=ADMIN, target_id=ALICE, role="admin"),
        change(5, "purge", "beers", actor=ALICE, target_id=BEER2),  # allowed to the new admin
        change(6, "update", "users", actor=ADMIN, target_id=ALICE, role="basic"),
        change(7, "purge", "beers", actor=ALICE, target_id=BEER),
    ])
    result = assert_same_tables(c)
    assert {r.seq: r.status for r in result.outcomes.collect()} == {1: "conflict", 2: "applied", 3: "applied", 4: "applied", 5: "applied", 6: "applied", 7: "forbidden"}


def test_settled_changes_meet_tables_without_shuffling_them(spark, capsys):
    c = catalog(spark, [change(1, "soft_delete", "beers", target_id=BEER)])
    touched = lifecycle.soft_delete_beers_result(c, NOW).tables["_touched_beers"]
    named_rows(c["beer_reviews"], touched, "beer_id").explain()
    assert "SortMergeJoin" not in capsys.readouterr().out


def test_reachable_rows_follow_beers_to_a_purged_brewery(spark):
    c = with_checked_changes(catalog(spark, [
        change(1, "update", "beers", actor=BOB, target_id=BEER2, beer=dict(FORM, brewery_id=BREWERY2)),
        change(2, "purge", "breweries", actor=ADMIN, target_id=BREWERY2),
    ]))
    seen = reachable(c, c[CHECKED])
    assert {r.id for r in seen["beers"].collect()} == {r.id for r in c["beers"].where(f"id = '{BEER2}' or brewery_id = '{BREWERY2}'").collect()}
    assert {r.id for r in seen["beer_reviews"].collect()} == {r.id for r in c["beer_reviews"].where(f"beer_id = '{BEER2}'").collect()}
    assert {r.id for r in seen["users"].collect()} == {ADMIN, BOB}
