from pyspark.sql import functions as F
from taplist.plans import lifecycle as L
from tests.builders import (
    ADMIN, ALICE, BEER, BEER2, BEER_DEAD, BOB, BREWERY, BREWERY2, CAROL, NOW, REVIEW, REVIEW2, catalog, change,
)


def statuses(result):
    return {r.seq: r.status for r in result.outcomes.collect()}


BEER_FORM = dict(name=" New ", brewery_id=BREWERY2, description="d", style="Lager", ibu="30", abv="4.5", color="gold",
                 deleteCoverImage=None)


def test_soft_delete_then_restore_brewery_round_trip(spark):
    c = catalog(spark, [change(1, "soft_delete", "beers", actor=BOB, target_id=BEER2)])
    c = c.replace(**L.soft_delete_beers_result(c, NOW).tables)
    stamp2 = NOW.replace(hour=13)
    c = c.replace(change_requests=catalog(spark, [change(2, "soft_delete", "breweries", actor=ADMIN, target_id=BREWERY)])["change_requests"])
    r = L.soft_delete_breweries_result(c, stamp2)
    got = {x.seq: (x.status, x.beers_stamped, x.reviews_stamped) for x in r.outcomes.collect()}
    assert got == {2: ("applied", 1, 1)}
    c = c.replace(**r.tables)
    c = c.replace(change_requests=catalog(spark, [change(3, "restore", "breweries", actor=ALICE, target_id=BREWERY)])["change_requests"])
    r = L.restore_breweries_result(c, stamp2.replace(hour=14))
    got = {x.seq: (x.status, x.beers_restored, x.reviews_restored) for x in r.outcomes.collect()}
    assert got == {3: ("applied", 1, 1)}
    beers = {b.id: b.deleted_at for b in r.tables["beers"].collect()}
    assert beers[BEER] is None and beers[BEER2] == NOW


def test_restore_review_revives_all_photos(spark):
    c = catalog(spark, [change(1, "soft_delete", "beer_reviews", actor=ALICE, target_id=REVIEW)])
    r = L.soft_delete_reviews_result(c, NOW)
    assert {x.seq: x.photos_stamped for x in r.outcomes.collect()} == {1: 1}
    c = c.replace(**r.tables)
    c = c.replace(change_requests=catalog(spark, [change(2, "restore", "beer_reviews", actor=ALICE, target_id=REVIEW),
                                                  change(3, "restore", "beer_reviews", actor=ALICE, target_id=REVIEW2)])["change_requests"])
    r = L.restore_reviews_result(c, NOW)
    assert {x.seq: (x.status, x.photos_restored) for x in r.outcomes.collect()} == {2: ("applied", 2), 3: ("forbidden", 0)}
    assert r.tables["review_photos"].filter(F.col("deleted_at").isNotNull()).count() == 0


def test_purges_and_manifest(spark):
    c = catalog(spark, [
        change(1, "purge", "breweries", actor=ADMIN, target_id=BREWERY),
        change(2, "purge", "beers", actor=ALICE, target_id=BEER_DEAD),
    ])
    r = L.purge_breweries_result(c)
    got = {x.seq: (x.status, x.beers_removed, x.reviews_removed, x.photos_removed, x.favorites_removed) for x in r.outcomes.collect()}
    assert got == {1: ("applied", 2, 2, 2, 2)}
    assert r.tables["beers"].count() == 1 and r.tables["review_photos"].count() == 0
    assert statuses(L.purge_beers_result(c)) == {2: "forbidden"}
    paths = {(m.kind, m.path) for m in L.purge_file_manifest_frame(c).collect()}
    assert paths == {("photo", "/uploads/r-0.webp"), ("photo", "/uploads/r-2.webp"), ("beer_cover", "/uploads/b.webp"),
                     ("brewery_cover", "/uploads/n.webp")}


def test_delete_users(spark):
    c = catalog(spark, [
        change(1, "delete", "users", actor=ALICE, target_id=ALICE),
        change(2, "delete", "users", actor=CAROL, target_id=CAROL),
        change(3, "delete", "users", actor=BOB, target_id=CAROL),
    ])
    r = L.delete_users_result(c)
    got = {x.seq: (x.status, x.favorites_removed) for x in r.outcomes.collect()}
    assert got == {1: ("conflict", 0), 2: ("applied", 2), 3: ("forbidden", 0)}
    assert r.tables["beers_favorites"].count() == 0 and r.tables["users"].count() == 3


def test_hard_deletes_publish_all_changed_tables(spark, scratch):
    from taplist.sources.catalog import read_published
    from tests.builders import write_folder

    folder = write_folder(catalog(spark, [change(1, "purge", "breweries", actor=ADMIN, target_id=BREWERY)]), f"{scratch}/in")
    (row,) = L.purge_breweries(spark, folder, NOW, target=f"{scratch}/out").collect()
    assert row.status == "applied"
    left = {t: read_published(spark, f"{scratch}/out", t).count() for t in ("breweries", "beers", "beer_reviews", "review_photos", "beers_favorites")}
    assert left == {"breweries": 1, "beers": 1, "beer_reviews": 0, "review_photos": 0, "beers_favorites": 0}
