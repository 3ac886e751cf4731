"""The part of the catalogue that a batch of changes can read or write.

A queue is applied in many steps.  Each step would scan, and at some size
shuffle, whole tables to find the few rows its changes name.  So the tables are cut
down to the reachable rows first, and again whenever a part of the queue is done.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taplist import model
from taplist.functions.expressions import utrim
from taplist.plans.batch import named_rows
from taplist.session import stored


def _distinct(*keys: DataFrame) -> DataFrame:
    return reduce(DataFrame.union, keys).toDF("key").dropna().distinct()


def _rows_with(table: DataFrame, wanted: dict[str, DataFrame]) -> DataFrame:
    """The rows that have a wanted key in one of the columns, each once; rows without an id count too."""
    found = table
    for column, keys in wanted.items():
        found = found.join(keys.toDF(f"_{column}"), F.col(column) == F.col(f"_{column}"), "left")
    hit = reduce(lambda a, b: a | b, (F.col(f"_{column}").isNotNull() for column in wanted))
    return found.where(hit).select(*table.columns).transform(stored, "reachable")


def _beers_below(c: model.Catalog, changes: DataFrame) -> DataFrame:
    """``id, purged`` of beers whose reviews a change of a brewery or a purge can reach.

    A beer that a queued edit moves to such a brewery is one of them.
    """
    purged = (F.col("op") == "purge").alias("purged")
    heads = changes.where("op in ('soft_delete', 'restore', 'purge') and entity = 'breweries'").select(F.col("target_id").alias("head"), purged)
    heads = heads.groupBy("head").agg(F.max("purged").alias("purged"))
    moved = changes.where("op = 'update' and entity = 'beers'").select(F.col("target_id").alias("id"), utrim(F.col("beer.brewery_id")).alias("head"))
    under = c["beers"].select("id", F.col("brewery_id").alias("head")).unionByName(moved).join(heads, "head").select("id", "purged")
    own = changes.where("op = 'purge' and entity = 'beers'").select(F.col("target_id").alias("id"), purged)
    return under.unionByName(own).dropna().groupBy("id").agg(F.max("purged").alias("purged")).transform(stored, "reachable")


def reachable(c: model.Catalog, changes: DataFrame, run=map) -> model.Catalog:
    """The catalogue with only the rows that ``changes`` can read or write, in whatever order they are applied.

    ``run`` maps a function over the independent tables, such as a thread pool's ``map``.
    """
    def named(condition: str, column) -> DataFrame:
        return changes.where(condition).select(column)

    def target(entity: str) -> DataFrame:
        return named(f"entity = '{entity}'", "target_id")

    leaving = _distinct(named("op = 'delete' and entity = 'users'", "target_id"))
    liked, liking = named("op = 'insert'", utrim(F.col("favorite.target_id"))), named("op = 'insert' and entity like '%favorites'", "actor_id")
    reviewers = named("op in ('insert', 'update') and entity = 'beer_reviews'", "actor_id")
    listed = _distinct(named("op = 'update' and entity = 'beer_reviews'", F.explode(F.from_json("review.deleted", "array<string>"))))
    below = _beers_below(c, changes)
    emptied = below.where("purged").select("id")
    purged_breweries = _distinct(named("op = 'purge' and entity = 'breweries'", "target_id"))
    pictured = named_rows(c["review_photos"], listed).select("review_id")
    doomed = named_rows(c["beer_reviews"], emptied, "beer_id").select("id")
    headed = _distinct(named("op in ('soft_delete', 'restore', 'purge') and entity = 'breweries'", "target_id"))
    wanted = {
        "users": {"id": _distinct(changes.select("actor_id"), target("users")), "email": _distinct(changes.select(utrim(F.col("signup.email")))),
                  "display_name": _distinct(changes.select(utrim(F.col("signup.display_name"))))},
        "breweries": {"id": _distinct(target("breweries"), changes.select(utrim(F.col("beer.brewery_id"))), liked), "author_id": leaving},
        "beers": {"id": _distinct(target("beers"), changes.select(utrim(F.col("review.beer_id"))), liked), "brewery_id": headed, "author_id": leaving},
        "beer_reviews": {"id": _distinct(target("beer_reviews"), pictured), "author_id": _distinct(reviewers, leaving), "beer_id": below.select("id")},
        "review_photos": {"id": _distinct(target("review_photos"), listed), "review_id": _distinct(target("beer_reviews"), doomed), "user_id": leaving},
        "beers_favorites": {"id": _distinct(target("beers_favorites")), "user_id": _distinct(liking, leaving), "beer_id": emptied},
        "breweries_favorites": {"id": _distinct(target("breweries_favorites")), "user_id": _distinct(liking, leaving), "brewery_id": purged_breweries},
        "activity_log": {"user_id": leaving},
    }
    return c.replace(**dict(zip(wanted, run(lambda name: _rows_with(c[name], wanted[name]), wanted))))
