import os

import pytest
from pyspark.sql import functions as F

from taplist import model
from taplist.sources import catalog
from tests.oracle import sql_rows


def test_load_catalog_counts(spark, odd):
    got = {r.table_name: (r.row_count, r.distinct_ids) for r in catalog.load_catalog(spark, odd).collect()}
    for name in model.CATALOG_TABLES:
        want = sql_rows(odd, f"SELECT count(*), count(DISTINCT id) FROM {name}")[0]
        assert got[name] == tuple(want)


def test_schema_mismatch_fails(spark, scratch):
    spark.range(3).withColumnRenamed("id", "seq").write.parquet(os.path.join(scratch, "users.parquet"))
    with pytest.raises(ValueError):
        model.read_table(spark, scratch, "users")


def test_bulk_load_round_trip(spark, odd, scratch):
    out = {r.table_name: r.rows_written for r in catalog.bulk_load_catalog(spark, odd, scratch).collect()}
    for name in model.CATALOG_TABLES:
        src = model.read_table(spark, odd, name)
        back = catalog.read_published(spark, scratch, name)
        assert out[name] == src.distinct().count()
        assert back.exceptAll(src.distinct()).count() == 0 and src.distinct().exceptAll(back).count() == 0
    again = {r.table_name: r.rows_written for r in catalog.bulk_load_catalog(spark, odd, scratch).collect()}
    assert again == out
    reviews = catalog.read_published(spark, scratch, "beer_reviews")
    assert reviews.count() == reviews.select("id").distinct().count() or reviews.count() == reviews.distinct().count()


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_load_catalog_matches_sql(spark, request, folder):
    from tests.oracle import assert_matches

    path = request.getfixturevalue(folder)
    assert_matches(catalog.load_catalog(spark, path), path, catalog.LOAD_CATALOG_SQL)


def test_failed_publish_leaves_the_previous_version(spark, odd, scratch):
    from pyspark.sql import functions as F

    users = model.read_table(spark, odd, "users")
    first = catalog.publish(spark, {"users": users}, scratch)
    # made-up failing input: the second table raises while it is written
    broken = users.withColumn("id", F.raise_error(F.lit("write failed on purpose")))
    with pytest.raises(Exception):
        catalog.publish(spark, {"users": users.limit(1), "beers": broken}, scratch)
    paths = catalog.committed_paths(spark, scratch)
    assert paths["users"].endswith(f"v-{first}") and "beers" not in paths
    assert catalog.read_published(spark, scratch, "users").count() == users.count()


def test_one_differing_part_file_fails_the_load(spark, sf001, scratch):
    for name in model.CATALOG_TABLES:
        spark.read.parquet(f"{sf001}/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    assert catalog.load_catalog(spark, scratch).count() == len(model.CATALOG_TABLES)
    spark.range(3).selectExpr("cast(id as string) id", "cast(id as int) email").write.mode("append").parquet(f"{scratch}/users.parquet")
    with pytest.raises(ValueError):
        catalog.load_catalog(spark, scratch)
