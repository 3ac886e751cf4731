import json
import os

from pyspark.sql import functions as F

from taplist import model
from taplist.plans import audit
from taplist.plans.quality import constraint_violations
from taplist.sources import export
from tests.builders import ALICE, BEER, BREWERY, CAROL, NOW, catalog, change
from tests.oracle import sql_rows


def test_documents_hold_every_live_review_once(spark, odd, scratch):
    docs = export.export_beer_documents(spark, odd)
    live_beers = sql_rows(odd, "SELECT count(*) FROM beers WHERE deleted_at IS NULL")[0][0]
    assert docs.select("id").distinct().count() == live_beers
    got = docs.select(F.explode("reviews").alias("r")).select("r.id")
    want = sql_rows(odd, """
        SELECT count(DISTINCT r.id) FROM beer_reviews r JOIN beers b ON b.id = r.beer_id AND b.deleted_at IS NULL
        WHERE r.deleted_at IS NULL""")[0][0]
    assert got.count() == want and got.distinct().count() == want
    export.write_documents(docs, os.path.join(scratch, "docs"))
    line = spark.read.text(os.path.join(scratch, "docs")).first().value
    assert "cover_image" in json.loads(line)


def test_documents_split_large_beers(spark, odd):
    c = model.load(spark, odd, ["beers", "breweries", "users", "beer_reviews", "review_photos"])
    small = export.beer_documents(c, per_document=5)
    sizes = small.select(F.size("reviews").alias("n"), "live_reviews").collect()
    assert max(r.n for r in sizes) <= 25
    total = small.groupBy("id").agg(F.sum(F.size("reviews")).alias("n"), F.first("live_reviews").alias("m"))
    assert total.filter(F.col("n") != F.col("m")).count() == 0


def test_audit_rows_for_applied_changes(spark):
    c = catalog(spark, [
        change(1, "soft_delete", "beers", actor=ALICE, target_id=BEER),
        change(2, "insert", "beers_favorites", actor=CAROL, favorite={"table": "beers", "target_id": BEER}),
        change(3, "soft_delete", "breweries", actor=CAROL, target_id=BREWERY),
    ])
    rows = {r.action: r for r in audit.audit_events_frame(c, NOW).collect()}
    assert set(rows) == {"beer_soft_deleted", "favorite_created"}
    assert rows["beer_soft_deleted"].user_id == ALICE and rows["beer_soft_deleted"].entity_id == BEER
    assert len(audit.ACTIONS) == 21 and len(set(audit.ACTIONS.values())) == 19


def test_texts_of_reviews_are_shuffled_only_to_drop_copies_and_to_nest(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = spark._jvm.PythonSQLUtils.explainString(export.beer_documents(catalog(spark))._jdf.queryExecution(), "formatted")
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    shuffled = [part for part in plan.split("\n\n") if ") Exchange" in part]
    assert len(shuffled) > 5 and not any(" review#" in part for part in shuffled)  # both steps shuffle partial results
