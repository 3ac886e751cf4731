"""Batch soft delete, restore, purge and user deletion, with cascades down the hierarchy.

The hierarchy is brewery -> beer -> review -> photo.  Every cascade is a chain
of semi joins from the applied changes' keys down to the child tables, so
only the rows under the touched parents are rewritten.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taplist import model
from taplist.plans.batch import (
    publish_result,
    APPLIED, ChangeResult, applied, changes_of, first_status, named_rows, run_time, settle, with_actor, with_target,
)
from taplist.session import stored


def _ts(now):
    return F.lit(now).cast("timestamp")


def _owner_or_admin(owner_col: str = "t_owner"):
    return F.coalesce(F.col(owner_col) == F.col("actor_id"), F.lit(False)) | F.col("is_admin")


def _stamp(table: DataFrame, keys: DataFrame, key_col: str, now, only_live: bool = True, key_name: str = "_k") -> DataFrame:
    """Set deleted_at = date_updated = now on rows whose ``key_col`` is in ``keys`` (live rows only by default)."""
    k = keys.select(F.col(keys.columns[0]).alias(key_name)).distinct()
    joined = table.join(k, F.col(key_col) == F.col(key_name), "left")
    hit = F.col(key_name).isNotNull()
    if only_live:
        hit = hit & F.col("deleted_at").isNull()
    cols = []
    for c in table.columns:
        if c == "deleted_at":
            cols.append(F.when(hit, _ts(now)).otherwise(F.col(c)).alias(c))
        elif c == "date_updated":
            cols.append(F.when(hit, _ts(now)).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return joined.select(*cols)


def _count_per(changes: DataFrame, rows: DataFrame, change_key: str, row_key: str, name: str) -> DataFrame:
    """Per applied change, the number of distinct row ids under its key."""
    counted = changes.select("seq", F.col(change_key).alias("_ck")).join(
        rows.select(F.col(row_key).alias("_rk"), F.col("id").alias("_rid")), F.col("_ck") == F.col("_rk")
    ).groupBy("seq").agg(F.countDistinct("_rid").alias(name))
    return counted


def _attach_counts(outcomes: DataFrame, counts: list[DataFrame], names: list[str]) -> DataFrame:
    out = outcomes
    for cnt, name in zip(counts, names):
        out = out.join(cnt.withColumnRenamed("seq", "_cs"), F.col("seq") == F.col("_cs"), "left").drop("_cs")
        out = out.withColumn(
            name, F.when(F.col("status") == APPLIED, F.coalesce(F.col(name), F.lit(0))).otherwise(F.lit(0)).cast("long")
        )
    return out


# ------------------------------------------------------------------ soft delete


def soft_delete_beers_result(c: model.Catalog, now=None) -> ChangeResult:
    now = run_time(now)
    ch = with_actor(changes_of(c, "soft_delete", "beers"), c["users"])
    ch = with_target(ch, c["beers"].filter(F.col("deleted_at").isNull()), {"t_owner": "author_id"})
    ch = ch.withColumn("status", first_status(
        (~F.col("valid"), "invalid"), (~F.col("t_found"), "not_found"), (~_owner_or_admin(), "forbidden")))
    ch = settle(ch, "target_id")
    beers = _stamp(c["beers"], applied(ch).select("target_id"), "id", now)
    return ChangeResult(ch.select("seq", "status"), {"beers": beers, "_touched_beers": applied(ch).select("target_id")})


def soft_delete_photos_result(c: model.Catalog, now=None) -> ChangeResult:
    now = run_time(now)
    ch = with_actor(changes_of(c, "soft_delete", "review_photos"), c["users"])
    ch = with_target(ch, c["review_photos"], {"t_owner": "user_id", "t_deleted": "deleted_at"})
    ch = ch.withColumn("status", first_status(
        (~F.col("valid"), "invalid"), (~F.col("t_found"), "not_found"), (~_owner_or_admin(), "forbidden")))
    ch = settle(ch, "target_id")
    keys = applied(ch).select(F.col("target_id").alias("_k")).distinct()
    photos = c["review_photos"].join(keys, F.col("id") == F.col("_k"), "left")
    hit = F.col("_k").isNotNull()
    photos = photos.select(*[
        F.when(hit & F.col("deleted_at").isNull(), _ts(now)).otherwise(F.col(col)).alias(col) if col == "deleted_at"
        else F.when(hit, _ts(now)).otherwise(F.col(col)).alias(col) if col == "date_updated"
        else F.col(col)
        for col in c["review_photos"].columns
    ])
    out = ch.select("seq", "status", F.when(F.col("status") == APPLIED, F.coalesce(F.col("t_deleted"), _ts(now))).alias("deleted_at"))
    return ChangeResult(out, {"review_photos": photos, "_touched_review_photos": keys})


def soft_delete_reviews_result(c: model.Catalog, now=None) -> ChangeResult:
    now = run_time(now)
    ch = with_actor(changes_of(c, "soft_delete", "beer_reviews"), c["users"])
    ch = with_target(ch, c["beer_reviews"].filter(F.col("deleted_at").isNull()), {"t_owner": "author_id"})
    ch = ch.withColumn("status", first_status(
        (~F.col("valid"), "invalid"), (~F.col("t_found"), "not_found"), (~_owner_or_admin(), "forbidden")))
    ch = settle(ch, "target_id")
    ok = applied(ch)
    reviews = _stamp(c["beer_reviews"], ok.select("target_id"), "id", now)
    photos = _stamp(c["review_photos"], ok.select("target_id"), "review_id", now)
    live_photos = c["review_photos"].filter(F.col("deleted_at").isNull())
    out = _attach_counts(ch.select("seq", "status"), [_count_per(ok, live_photos, "target_id", "review_id", "photos_stamped")], ["photos_stamped"])
    return ChangeResult(out, {
        "beer_reviews": reviews, "review_photos": photos, "_touched_beer_reviews": ok.select("target_id"),
        "_touched_review_photos": named_rows(c["review_photos"], ok.select("target_id"), "review_id").select("id"),
    })


def soft_delete_breweries_result(c: model.Catalog, now=None) -> ChangeResult:
    now = run_time(now)
    ch = with_actor(changes_of(c, "soft_delete", "breweries"), c["users"])
    ch = with_target(ch, c["breweries"].filter(F.col("deleted_at").isNull()), {"t_owner": "author_id"})
    ch = ch.withColumn("status", first_status(
        (~F.col("valid"), "invalid"), (~F.col("t_found"), "not_found"), (~_owner_or_admin(), "forbidden")))
    ch = settle(ch, "target_id")
    ok = applied(ch)
    breweries = _stamp(c["breweries"], ok.select("target_id"), "id", now)
    under = c["beers"].join(ok.select(F.col("target_id").alias("_b")), F.col("brewery_id") == F.col("_b"), "left_semi")
    under = under.select("id", "brewery_id").transform(stored, "changes")
    beers = _stamp(c["beers"], ok.select("target_id"), "brewery_id", now)
    reviews = _stamp(c["beer_reviews"], under.select("id"), "beer_id", now)
    beer_of = under.select(F.col("id").alias("beer_key"), "brewery_id")
    live_beers = c["beers"].filter(F.col("deleted_at").isNull())
    live_reviews = c["beer_reviews"].filter(F.col("deleted_at").isNull()).join(
        beer_of, F.col("beer_id") == F.col("beer_key")).select("id", "brewery_id")
    out = _attach_counts(
        ch.select("seq", "status"),
        [_count_per(ok, live_beers, "target_id", "brewery_id", "beers_stamped"),
         _count_per(ok, live_reviews, "target_id", "brewery_id", "reviews_stamped")],
        ["beers_stamped", "reviews_stamped"],
    )
    return ChangeResult(out, {
        "breweries": breweries, "beers": beers, "beer_reviews": reviews,
        "_touched_breweries": ok.select("target_id"), "_touched_beers": under.select("id"),
        "_touched_beer_reviews": named_rows(c["beer_reviews"], under.select("id"), "beer_id").select("id"),
    })


# ------------------------------------------------------------------ restore


def _clear(table: DataFrame, keys: DataFrame, key_col: str, now, stamp_col: str | None = None) -> DataFrame:
    """Clear deleted_at (and set date_updated) on deleted rows under ``keys``.

    With ``stamp_col``, ``keys`` carries a second column: only rows whose
    deleted_at equals it are cleared.
    """
    k = keys.select(F.col(keys.columns[0]).alias("_k"), *([F.col(keys.columns[1]).alias("_s")] if stamp_col else [])).distinct()
    joined = table.join(k, F.col(key_col) == F.col("_k"), "left")
    hit = F.col("_k").isNotNull() & F.col("deleted_at").isNotNull()
    if stamp_col:
        hit = hit & (F.col("deleted_at") == F.col("_s"))
    cols = []
    for c in table.columns:
        if c == "deleted_at":
            cols.append(F.when(hit, F.lit(None).cast("timestamp")).otherwise(F.col(c)).alias(c))
        elif c == "date_updated":
            cols.append(F.when(hit, _ts(now)).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return joined.select(*cols)


def _restore_checks(c: model.Catalog, entity: str):
    ch = with_actor(changes_of(c, "restore", entity), c["users"])
    ch = with_target(ch, c[entity], {"t_owner": "author_id", "t_deleted": "deleted_at"})
    ch = ch.withColumn("status", first_status(
        (~F.col("valid"), "invalid"), (~F.col("t_found"), "not_found"), (~_owner_or_admin(), "forbidden"),
        (F.col("t_deleted").isNull(), "noop")))
    return settle(ch, "target_id")


def restore_beers_result(c: model.Catalog, now=None) -> ChangeResult:
    now = run_time(now)
    ch = _restore_checks(c, "beers")
    beers = _clear(c["beers"], applied(ch).select("target_id"), "id", now)
    return ChangeResult(ch.select("seq", "status"), {"beers": beers, "_touched_beers": applied(ch).select("target_id")})


def restore_reviews_result(c: model.Catalog, now=None) -> ChangeResult:
    now = run_time(now)
    ch = _restore_checks(c, "beer_reviews")
    ok = applied(ch)
    reviews = _clear(c["beer_reviews"], ok.select("target_id"), "id", now)
    photos = _clear(c["review_photos"], ok.select("target_id"), "review_id", now)
    dead_photos = c["review_photos"].filter(F.col("deleted_at").isNotNull())
    out = _attach_counts(ch.select("seq", "status"), [_count_per(ok, dead_photos, "target_id", "review_id", "photos_restored")], ["photos_restored"])
    return ChangeResult(out, {
        "beer_reviews": reviews, "review_photos": photos, "_touched_beer_reviews": ok.select("target_id"),
        "_touched_review_photos": named_rows(c["review_photos"], ok.select("target_id"), "review_id").select("id"),
    })


def restore_breweries_result(c: model.Catalog, now=None) -> ChangeResult:
    """Clear a brewery's stamp and the equal stamps of its beers and of reviews of its beers."""
    now = run_time(now)
    ch = _restore_checks(c, "breweries")
    ok = applied(ch).select("seq", "target_id", F.col("t_deleted").alias("stamp"))
    breweries = _clear(c["breweries"], ok.select("target_id"), "id", now)
    beers = _clear(c["beers"], ok.select("target_id", "stamp"), "brewery_id", now, stamp_col="stamp")
    under = c["beers"].join(ok, F.col("brewery_id") == F.col("target_id")).select(F.col("id").alias("beer_key"), "stamp", "seq")
    reviews = _clear(c["beer_reviews"], under.select("beer_key", "stamp"), "beer_id", now, stamp_col="stamp")
    beer_hits = c["beers"].join(ok, (F.col("brewery_id") == F.col("target_id")) & (F.col("deleted_at") == F.col("stamp")))
    beer_counts = beer_hits.groupBy("seq").agg(F.countDistinct("id").alias("beers_restored"))
    review_hits = c["beer_reviews"].join(under, (F.col("beer_id") == F.col("beer_key")) & (F.col("deleted_at") == F.col("stamp")))
    review_counts = review_hits.groupBy("seq").agg(F.countDistinct("id").alias("reviews_restored"))
    out = _attach_counts(ch.select("seq", "status"), [beer_counts, review_counts], ["beers_restored", "reviews_restored"])
    return ChangeResult(out, {
        "breweries": breweries, "beers": beers, "beer_reviews": reviews, "_touched_breweries": ok.select("target_id"),
        "_touched_beers": under.select("beer_key"),
        "_touched_beer_reviews": named_rows(c["beer_reviews"], under.select("beer_key"), "beer_id").select("id"),
    })


# ------------------------------------------------------------------ purge


def _purge_checks(c: model.Catalog, entity: str, extra: dict | None = None):
    cols = {"t_dummy": "id"}
    cols.update(extra or {})
    ch = with_actor(changes_of(c, "purge", entity), c["users"])
    ch = with_target(ch, c[entity], cols)
    ch = ch.withColumn("status", first_status(
        (~F.col("valid"), "invalid"), (~F.col("t_found"), "not_found"), (~F.col("is_admin"), "forbidden")))
    return settle(ch, "target_id")


def _without(c: model.Catalog, tables: dict, table: str, ids: DataFrame) -> None:
    """Set ``table`` without the rows whose id is in ``ids``, and record those ids as ``_removed_{table}``."""
    gone = ids.select(F.col(ids.columns[0]).alias("_g"))
    tables[table] = c[table].join(gone, F.col("id") == F.col("_g"), "left_anti")
    tables[f"_removed_{table}"] = gone


def _under(child: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    """``seq, id`` and stored file path of child rows whose ``key`` is one of the parent ids, with the purging change's seq.

    They are found once: removals, counts, file lists and the next level read them again.
    """
    p = parents.select(F.col("seq"), F.col("id").alias("_pk"))
    files = [name for name in ("cover_image", "photo_url") if name in child.columns]
    return child.join(p, F.col(key) == F.col("_pk")).select("seq", "id", *files).transform(stored, "changes")


def purge_photos_result(c: model.Catalog, now=None) -> ChangeResult:
    ch = _purge_checks(c, "review_photos", {"t_path": "photo_url"})
    ok = applied(ch)
    tables = {}
    _without(c, tables, "review_photos", ok.select("target_id"))
    out = ch.select("seq", "status", F.when(F.col("status") == APPLIED, F.col("t_path")).alias("freed_path"))
    tables["_manifest"] = ok.filter(F.col("t_path").isNotNull()).select("seq", F.lit("photo").alias("kind"), F.col("t_path").alias("path"))
    return ChangeResult(out, tables)


def purge_reviews_result(c: model.Catalog, now=None) -> ChangeResult:
    ch = _purge_checks(c, "beer_reviews")
    ok = applied(ch)
    gone_reviews = ok.select("seq", F.col("target_id").alias("id"))
    gone_photos = _under(c["review_photos"], gone_reviews, "review_id")
    tables = {}
    _without(c, tables, "beer_reviews", gone_reviews.select("id"))
    _without(c, tables, "review_photos", gone_photos.select("id"))
    counts = gone_photos.groupBy("seq").agg(F.countDistinct("id").alias("photos_removed"))
    out = _attach_counts(ch.select("seq", "status"), [counts], ["photos_removed"])
    tables["_manifest"] = gone_photos.filter(F.col("photo_url").isNotNull()).select(
        "seq", F.lit("photo").alias("kind"), F.col("photo_url").alias("path"))
    return ChangeResult(out, tables)


def purge_beers_result(c: model.Catalog, now=None) -> ChangeResult:
    ch = _purge_checks(c, "beers", {"t_cover": "cover_image"})
    ok = applied(ch)
    gone_beers = ok.select("seq", F.col("target_id").alias("id"), F.col("t_cover").alias("cover_image"))
    gone_reviews = _under(c["beer_reviews"], gone_beers, "beer_id")
    gone_photos = _under(c["review_photos"], gone_reviews.select("seq", "id"), "review_id")
    gone_favs = _under(c["beers_favorites"], gone_beers, "beer_id")
    tables = {}
    _without(c, tables, "beers", gone_beers.select("id"))
    _without(c, tables, "beer_reviews", gone_reviews.select("id"))
    _without(c, tables, "review_photos", gone_photos.select("id"))
    _without(c, tables, "beers_favorites", gone_favs.select("id"))
    counts = [
        gone_reviews.groupBy("seq").agg(F.countDistinct("id").alias("reviews_removed")),
        gone_photos.groupBy("seq").agg(F.countDistinct("id").alias("photos_removed")),
        gone_favs.groupBy("seq").agg(F.countDistinct("id").alias("favorites_removed")),
    ]
    out = _attach_counts(ch.select("seq", "status"), counts, ["reviews_removed", "photos_removed", "favorites_removed"])
    manifest = gone_photos.filter(F.col("photo_url").isNotNull()).select("seq", F.lit("photo").alias("kind"), F.col("photo_url").alias("path")).unionByName(
        gone_beers.filter(F.col("cover_image").isNotNull()).select("seq", F.lit("beer_cover").alias("kind"), F.col("cover_image").alias("path"))
    )
    tables["_manifest"] = manifest
    return ChangeResult(out, tables)


def purge_breweries_result(c: model.Catalog, now=None) -> ChangeResult:
    ch = _purge_checks(c, "breweries", {"t_cover": "cover_image"})
    ok = applied(ch)
    gone_breweries = ok.select("seq", F.col("target_id").alias("id"), F.col("t_cover").alias("cover_image"))
    gone_beers = _under(c["beers"], gone_breweries.select("seq", "id"), "brewery_id")
    gone_reviews = _under(c["beer_reviews"], gone_beers.select("seq", "id"), "beer_id")
    gone_photos = _under(c["review_photos"], gone_reviews.select("seq", "id"), "review_id")
    gone_beer_favs = _under(c["beers_favorites"], gone_beers.select("seq", "id"), "beer_id")
    gone_brewery_favs = _under(c["breweries_favorites"], gone_breweries.select("seq", "id"), "brewery_id")

    tables = {}
    for table, gone in (
        ("breweries", gone_breweries), ("beers", gone_beers), ("beer_reviews", gone_reviews),
        ("review_photos", gone_photos), ("beers_favorites", gone_beer_favs), ("breweries_favorites", gone_brewery_favs),
    ):
        _without(c, tables, table, gone.select("id"))
    favs = gone_beer_favs.select("seq", "id").unionByName(gone_brewery_favs.select("seq", "id"))
    counts = [
        gone_beers.groupBy("seq").agg(F.countDistinct("id").alias("beers_removed")),
        gone_reviews.groupBy("seq").agg(F.countDistinct("id").alias("reviews_removed")),
        gone_photos.groupBy("seq").agg(F.countDistinct("id").alias("photos_removed")),
        favs.groupBy("seq").agg(F.countDistinct("id").alias("favorites_removed")),
    ]
    out = _attach_counts(ch.select("seq", "status"), counts, ["beers_removed", "reviews_removed", "photos_removed", "favorites_removed"])
    manifest = reduce(DataFrame.unionByName, [
        gone_photos.filter(F.col("photo_url").isNotNull()).select("seq", F.lit("photo").alias("kind"), F.col("photo_url").alias("path")),
        gone_beers.filter(F.col("cover_image").isNotNull()).select("seq", F.lit("beer_cover").alias("kind"), F.col("cover_image").alias("path")),
        gone_breweries.filter(F.col("cover_image").isNotNull()).select("seq", F.lit("brewery_cover").alias("kind"), F.col("cover_image").alias("path")),
    ])
    tables["_manifest"] = manifest
    return ChangeResult(out, tables)


def purge_file_manifest_frame(c: model.Catalog) -> DataFrame:
    parts = [fn(c).tables["_manifest"] for fn in (purge_photos_result, purge_reviews_result, purge_beers_result, purge_breweries_result)]
    return reduce(DataFrame.unionByName, parts).dropDuplicates(["seq", "path"])


# ------------------------------------------------------------------ users


def delete_users_result(c: model.Catalog, now=None) -> ChangeResult:
    ch = with_actor(changes_of(c, "delete", "users"), c["users"])
    ch = with_target(ch, c["users"], {"t_owner": "id"})
    referrers = reduce(DataFrame.unionByName, [
        c["breweries"].select(F.col("author_id").alias("_ref")),
        c["beers"].select(F.col("author_id").alias("_ref")),
        c["beer_reviews"].select(F.col("author_id").alias("_ref")),
        c["review_photos"].select(F.col("user_id").alias("_ref")),
        c["activity_log"].select(F.col("user_id").alias("_ref")),
    ])
    wanted = ch.select(F.col("target_id").alias("_w")).distinct()
    referenced = referrers.join(wanted, F.col("_ref") == F.col("_w"), "left_semi").distinct()
    ch = ch.join(referenced, F.col("target_id") == F.col("_ref"), "left")
    ch = ch.withColumn("status", first_status(
        (~F.col("valid"), "invalid"), (~F.col("t_found"), "not_found"), (~_owner_or_admin(), "forbidden"),
        (F.col("_ref").isNotNull(), "conflict")))
    ch = settle(ch, "target_id", winner="lowest")
    ok = applied(ch).select("seq", F.col("target_id").alias("id"))
    gone_beer_favs = _under(c["beers_favorites"], ok, "user_id")
    gone_brewery_favs = _under(c["breweries_favorites"], ok, "user_id")
    favs = gone_beer_favs.select("seq", "id").unionByName(gone_brewery_favs.select("seq", "id"))
    tables = {}
    _without(c, tables, "users", ok.select("id"))
    _without(c, tables, "beers_favorites", gone_beer_favs.select("id"))
    _without(c, tables, "breweries_favorites", gone_brewery_favs.select("id"))
    out = _attach_counts(ch.select("seq", "status"), [favs.groupBy("seq").agg(F.countDistinct("id").alias("favorites_removed"))], ["favorites_removed"])
    return ChangeResult(out, tables)


# ------------------------------------------------------------------ registered jobs


def soft_delete_beers(spark: SparkSession, folder: str, now=None, target=None) -> DataFrame:
    """Outcome of each queued beer soft delete (no cascade)."""
    return publish_result(spark, soft_delete_beers_result(model.load(spark, folder), now), target)


def soft_delete_photos(spark: SparkSession, folder: str, now=None, target=None) -> DataFrame:
    """Outcome of each queued photo soft delete, with the photo's stamp afterwards."""
    return publish_result(spark, soft_delete_photos_result(model.load(spark, folder), now), target)


def soft_delete_reviews(spark: SparkSession, folder: str, now=None, target=None) -> DataFrame:
    """Outcome of each queued review soft delete, with the number of photos stamped."""
    return publish_result(spark, soft_delete_reviews_result(model.load(spark, folder), now), target)


def soft_delete_breweries(spark: SparkSession, folder: str, now=None, target=None) -> DataFrame:
    """Outcome of each queued brewery soft delete, with beers and reviews stamped."""
    return publish_result(spark, soft_delete_breweries_result(model.load(spark, folder), now), target)


def restore_beers(spark: SparkSession, folder: str, now=None, target=None) -> DataFrame:
    """Outcome of each queued beer restore."""
    return publish_result(spark, restore_beers_result(model.load(spark, folder), now), target)


def restore_reviews(spark: SparkSession, folder: str, now=None, target=None) -> DataFrame:
    """Outcome of each queued review restore, with photos restored."""
    return publish_result(spark, restore_reviews_result(model.load(spark, folder), now), target)


def restore_breweries(spark: SparkSession, folder: str, now=None, target=None) -> DataFrame:
    """Outcome of each queued brewery restore, with beers and reviews revived."""
    return publish_result(spark, restore_breweries_result(model.load(spark, folder), now), target)


def purge_photos(spark: SparkSession, folder: str, now=None, target=None) -> DataFrame:
    """Outcome of each queued photo hard delete, with the freed file path."""
    return publish_result(spark, purge_photos_result(model.load(spark, folder), now), target)


def purge_reviews(spark: SparkSession, folder: str, now=None, target=None) -> DataFrame:
    """Outcome of each queued review hard delete, with photos removed."""
    return publish_result(spark, purge_reviews_result(model.load(spark, folder), now), target)


def purge_beers(spark: SparkSession, folder: str, now=None, target=None) -> DataFrame:
    """Outcome of each queued beer hard delete, with reviews, photos and favourites removed."""
    return publish_result(spark, purge_beers_result(model.load(spark, folder), now), target)


def purge_breweries(spark: SparkSession, folder: str, now=None, target=None) -> DataFrame:
    """Outcome of each queued brewery hard delete, with the whole subtree removed."""
    return publish_result(spark, purge_breweries_result(model.load(spark, folder), now), target)


def purge_file_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Stored file paths freed by the applied purges of the queue; no file is deleted."""
    return purge_file_manifest_frame(model.load(spark, folder))


def delete_users(spark: SparkSession, folder: str, now=None, target=None) -> DataFrame:
    """Outcome of each queued user deletion, with favourites removed."""
    return publish_result(spark, delete_users_result(model.load(spark, folder), now), target)
