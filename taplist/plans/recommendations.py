"""Fair ranking of beers, and beers that each user may like next."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taplist import model
from taplist.operators.paging import rank_rows
from taplist.operators.relational import once_per_key
from taplist.session import checkpointed

# ---------------------------------------------------------------- fair scores

WEIGHT = 10.0  # how many ratings it takes before a beer's or an author's own mean counts half
PRECISION = 1e-6


def fair_scores(ratings: DataFrame, weight: float = WEIGHT, precision: float = PRECISION) -> DataFrame:
    """``beer_id, reviews, score`` from ``beer_id, author_id, rating``: beers' qualities freed from their authors' generosity.

    A rating is taken as overall mean + quality of the beer + generosity of the author, and both are
    drawn towards zero by ``weight``.  With the authors eliminated, this leaves one linear
    equation per beer, solved by conjugate gradients.  Each step sends values from beers to authors and back in two
    aggregations.  It ends when the remainder proves every score to be within ``precision``.
    """
    if weight <= 0:
        raise ValueError(f"weight must be positive, not {weight}")
    ratings = ratings.transform(checkpointed)
    mean = ratings.agg(F.avg("rating")).first()[0] or 0.0
    own = F.col("reviews") + weight

    def through_authors(values: DataFrame, value: str) -> DataFrame:
        """Per beer, what its authors pass on of the values of all beers that they rated."""
        authors = values.groupBy("author_id").agg((F.sum(value) / (F.count("*") + weight)).alias("passed"))
        return ratings.join(authors, "author_id").groupBy("beer_id").agg(F.sum("passed").alias("passed"))

    centred = ratings.withColumn("above", F.col("rating") - mean)
    beers = centred.groupBy("beer_id").agg(F.count("*").alias("reviews"), F.sum("above").alias("above"))
    state = beers.join(through_authors(centred, "above"), "beer_id").select("beer_id", "reviews", F.lit(0.0).alias("quality"), (F.col("above") - F.col("passed")).alias("rest"))
    state = state.withColumn("step", F.col("rest") / own).transform(checkpointed)
    sums = lambda df: df.agg(F.sum(F.col("rest") ** 2 / own), F.sum(F.col("rest") ** 2)).first()
    scaled, rest = sums(state)
    while rest and rest ** 0.5 > precision * weight:
        passed = through_authors(ratings.join(state.select("beer_id", "step"), "beer_id"), "step")
        state = state.join(passed, "beer_id").withColumn("image", own * F.col("step") - F.col("passed")).drop("passed").transform(checkpointed)
        length = scaled / state.agg(F.sum(F.col("step") * F.col("image"))).first()[0]
        state = state.withColumns({"quality": F.col("quality") + length * F.col("step"), "rest": F.col("rest") - length * F.col("image")}).drop("image")
        before, (scaled, rest) = scaled, sums(state)
        state = state.withColumn("step", F.col("rest") / own + scaled / before * F.col("step"))
    return state.select("beer_id", "reviews", F.round(F.col("quality") + mean, 6).alias("score"))


def best_beers(spark: SparkSession, folder: str, weight: float = WEIGHT) -> DataFrame:
    """All live beers with live reviews, best first, by ratings corrected for generous authors and for small numbers."""
    c = model.load(spark, folder, ["beers", "beer_reviews"])
    live = c["beers"].where("deleted_at is null").select(F.col("id").alias("beer_id")).distinct()
    reviews = once_per_key(c["beer_reviews"].where("deleted_at is null and author_id is not null").select("id", "beer_id", "author_id", "rating"))
    scores = fair_scores(reviews.join(live, "beer_id", "left_semi").select("beer_id", "author_id", "rating"), weight)
    return rank_rows(scores, [F.desc("score"), F.col("beer_id")], total_col=None)


# ---------------------------------------------------------------- recommendations

RECOMMENDED = 10
DOUBT = 5.0  # preferences by which a taste or an appeal is drawn towards neutral


def preferences(reviews: DataFrame, favorites: DataFrame) -> DataFrame:
    """``user_id, beer_id, liking`` from -1 to 1: ratings around their middle; a favourite is liked fully, whatever its rating."""
    rated = reviews.where("deleted_at is null").select(F.col("author_id").alias("user_id"), "beer_id", ((F.col("rating") - 3) / 2).alias("liking"))
    liked = favorites.select("user_id", "beer_id", F.lit(1.0).alias("liking"))
    return rated.unionByName(liked).dropna().groupBy("user_id", "beer_id").agg(F.max("liking").alias("liking"))


def _shelves(beers: DataFrame) -> DataFrame:
    """``beer_id, shelf``: every live beer on the shelf of its brewery, of its style, and on the one of all beers."""
    style = F.lower(F.trim("style"))
    shelves = F.array(F.lit("all"), F.concat(F.lit("brewery "), F.col("brewery_id")), F.when(style != "", F.concat(F.lit("style "), style)))
    return once_per_key(beers.where("deleted_at is null")).select(F.col("id").alias("beer_id"), F.explode(F.array_compact(shelves)).alias("shelf"))


def recommend(users: DataFrame, beers: DataFrame, reviews: DataFrame, favorites: DataFrame, most: int = RECOMMENDED) -> DataFrame:
    """The ``most`` beers per user with the highest score among live beers that the user neither rated, favoured nor entered.

    A beer's score is its appeal to everyone plus the user's taste for its brewery or its style, whichever is
    stronger.  ``because`` names that shelf (``all``: appeal alone).  Taste is how much more than others the user likes
    what stands there, and never counts against a beer.  So the best unknown beers of a shelf come from its top:
    a user looks at ``most`` places of each liked shelf, plus one for each beer there that they know.
    The work grows with the number of preferences, also for users who know nearly everything.
    """
    known = preferences(reviews, favorites).transform(checkpointed)
    appeal = known.groupBy("beer_id").agg((F.sum("liking") / (F.count("*") + DOUBT)).alias("appeal"))
    shelves = _shelves(beers).transform(checkpointed)
    standing = shelves.join(appeal, "beer_id", "left").withColumn("appeal", F.round(F.coalesce("appeal", F.lit(0.0)), 9))
    placed = rank_rows(standing, [F.col("shelf"), F.desc("appeal"), F.col("beer_id")], "place", None)
    first = placed.groupBy("shelf").agg(F.min("place").alias("first"))
    placed = placed.join(first, "shelf").withColumn("place", F.col("place") - F.col("first") + 1).drop("first")

    seen = reduce(DataFrame.unionByName, [
        known.select("user_id", "beer_id"), favorites.select("user_id", "beer_id"), reviews.select(F.col("author_id").alias("user_id"), "beer_id"),
        beers.select(F.col("author_id").alias("user_id"), F.col("id").alias("beer_id")),
    ]).dropna().distinct().transform(checkpointed)
    judged = seen.join(known, ["user_id", "beer_id"], "left").join(standing, "beer_id")
    surplus = F.coalesce(F.sum(F.col("liking") - F.col("appeal")), F.lit(0.0)) / (F.count("liking") + DOUBT)
    tastes = judged.groupBy("user_id", "shelf").agg(F.count("*").alias("seen"), surplus.alias("taste"))
    everyone = users.select(F.col("id").alias("user_id")).distinct()
    general = everyone.join(tastes.where("shelf = 'all'"), "user_id", "left").select(
        "user_id", F.lit("all").alias("shelf"), F.coalesce("seen", F.lit(0)).alias("seen"), F.lit(0.0).alias("taste"))
    liked = tastes.where("shelf <> 'all' and taste > 0").join(everyone, "user_id", "left_semi").unionByName(general)

    looked = liked.select("user_id", "shelf", "taste", F.explode(F.sequence(F.lit(1).cast("long"), F.col("seen") + most)).alias("place"))
    found = looked.join(placed, ["shelf", "place"]).join(seen, ["user_id", "beer_id"], "left_anti")
    reason = F.struct(F.round(F.col("appeal") + F.col("taste"), 6).alias("score"), F.col("shelf").alias("because"))
    scored = found.groupBy("user_id", "beer_id").agg(F.max(reason).alias("r")).select("user_id", "beer_id", "r.*")
    order = Window.partitionBy("user_id").orderBy(F.desc("score"), "beer_id")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most).select(
        "user_id", F.col("rank").cast("long").alias("rank"), "beer_id", "score", "because")


def recommend_beers(spark: SparkSession, folder: str, most: int = RECOMMENDED) -> DataFrame:
    """For every user, live beers that they don't know yet, learned from all ratings and favourites."""
    c = model.load(spark, folder, ["users", "beers", "beer_reviews", "beers_favorites"])
    reviews = c["beer_reviews"].select("author_id", "beer_id", "rating", "deleted_at")
    return recommend(c["users"], c["beers"], reviews, c["beers_favorites"], most)
