"""Contributors: how many of them stay, and accounts that belong to one person."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taplist import model
from taplist.operators.relational import once_per_key
from taplist.plans.batch import ChangeResult, named_rows, publish_result
from taplist.session import checkpointed

# ---------------------------------------------------------------- retention

_DAY = 86_400_000_000  # microseconds


def retention(contributions: DataFrame) -> DataFrame:
    """Activity per cohort and month since its start, from one row per contribution (``author_id, date_created``).

    A cohort is everyone whose first contribution fell into one month (UTC).
    Months without activity are listed with zeros, up to the month of the latest contribution.
    A busy contributor is one row per month before anything is compared.
    """
    day = F.date_from_unix_date(F.floor(F.unix_micros("date_created") / _DAY).cast("int"))
    known = contributions.where("author_id is not null and date_created is not null")
    months = known.groupBy("author_id", F.trunc(day, "month").alias("month")).agg(F.count("*").alias("contributions"))
    months = months.withColumn("cohort", F.min("month").over(Window.partitionBy("author_id")))
    since = lambda later: ((F.year(later) - F.year("cohort")) * 12 + F.month(later) - F.month("cohort")).cast("int")
    cells = months.groupBy("cohort", "month").agg(F.count("*").alias("active"), F.sum("contributions").alias("contributions"))
    cell = F.struct(since("month").alias("month_number"), F.struct("active", "contributions").alias("cell"))
    cohorts = cells.groupBy("cohort").agg(F.map_from_entries(F.collect_list(cell)).alias("cells"), F.max("month").alias("latest"))
    cohorts = cohorts.withColumn("latest", F.max("latest").over(Window.partitionBy()))  # one row per month by now
    grid = cohorts.select("cohort", "cells", F.explode(F.sequence(F.lit(0), since("latest"))).alias("month_number"))
    count = lambda number, name: F.coalesce(F.try_element_at("cells", number)[name], F.lit(0)).cast("long")
    return grid.select("cohort", "month_number", count(F.lit(0), "active").alias("contributors"),
                       count(F.col("month_number"), "active").alias("active"), count(F.col("month_number"), "contributions").alias("contributions"))


def contributor_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many contributors of each starting month still add breweries, beers or reviews later; deleted entries count too."""
    c = model.load(spark, folder, ["breweries", "beers", "beer_reviews"])
    return retention(reduce(DataFrame.unionByName, [once_per_key(df.select("id", "author_id", "date_created")) for df in c.tables.values()]))


CONTRIBUTOR_RETENTION_SQL = """
WITH made AS (
  SELECT author_id, date_trunc('month', date_created) AS month
  FROM (SELECT 1, id, author_id, date_created FROM breweries UNION SELECT 2, id, author_id, date_created FROM beers
        UNION SELECT 3, id, author_id, date_created FROM beer_reviews)
  WHERE author_id IS NOT NULL AND date_created IS NOT NULL),
joined AS (SELECT author_id, min(month) AS cohort FROM made GROUP BY 1),
sizes AS (SELECT cohort, count(*) AS contributors FROM joined GROUP BY 1),
grid AS (SELECT cohort, contributors, unnest(range(date_diff('month', cohort, (SELECT max(month) FROM made)) + 1)) AS month_number FROM sizes),
done AS (SELECT cohort, date_diff('month', cohort, month) AS month_number, count(DISTINCT author_id) AS active, count(*) AS contributions
         FROM made JOIN joined USING (author_id) GROUP BY 1, 2)
SELECT cohort::DATE, month_number, contributors, coalesce(active, 0), coalesce(contributions, 0) FROM grid LEFT JOIN done USING (cohort, month_number)
"""

# ---------------------------------------------------------------- merging

OWNER = {"breweries": "author_id", "beers": "author_id", "beer_reviews": "author_id", "review_photos": "user_id",
         "beers_favorites": "user_id", "breweries_favorites": "user_id", "activity_log": "user_id"}
ONE_PER_TARGET = {"beer_reviews": "beer_id", "beers_favorites": "beer_id", "breweries_favorites": "brewery_id"}


def accounts_of_one_person(users: DataFrame) -> DataFrame:
    """``account, kept`` for every account whose email differs from another one's only in letter case; the lowest id is kept."""
    person = Window.partitionBy(F.lower("email"))
    accounts = once_per_key(users.where("email is not null").select("id", "email"))
    accounts = accounts.select(F.col("id").alias("account"), F.min("id").over(person).alias("kept"), F.count("*").over(person).alias("n"))
    return accounts.where("n > 1").drop("n")


def merge_accounts(c: model.Catalog) -> ChangeResult:
    """Give everything that a person's accounts own to the kept one and drop the others.

    A person then keeps one review per beer (live ones first, then the newest) and one favourite per target (the
    newest).  Photos go with their review.  The outcomes name each changed row once, as ``moved`` or ``removed``;
    the new tables hold no duplicates any more, so a second run changes nothing.
    """
    people = accounts_of_one_person(c["users"]).transform(checkpointed)
    merged = people.where("account <> kept")
    removed = {"users": merged.select(F.col("account").alias("id"))}
    for table, target in ONE_PER_TARGET.items():
        owned = once_per_key(c[table].join(people, F.col(OWNER[table]) == F.col("account")).where(F.col(target).isNotNull()))
        deleted = F.col("deleted_at").isNotNull() if "deleted_at" in owned.columns else F.lit(0)
        best = Window.partitionBy("kept", target).orderBy(deleted, F.desc_nulls_last("date_created"), F.desc("id"))
        removed[table] = owned.select("id", F.row_number().over(best).alias("place")).where("place > 1").select("id").transform(checkpointed)
    removed["review_photos"] = named_rows(c["review_photos"], removed["beer_reviews"], "review_id").select("id").distinct().transform(checkpointed)

    changed, tables = [], {}
    for table in model.CATALOG_TABLES:
        rows, actions = c[table], {}
        if table in removed:
            actions["removed"] = removed[table]
            rows = rows.join(removed[table], "id", "left_anti")
        if table in OWNER:
            owner = OWNER[table]
            actions["moved"] = named_rows(rows, merged.select("account"), owner).select("id").distinct()
            rows = rows.join(merged, F.col(owner) == F.col("account"), "left").withColumn(owner, F.coalesce("kept", owner))
        tables[table] = rows.select(*c[table].columns)
        changed += [ids.select(F.lit(table).alias("table_name"), "id", F.lit(action).alias("action")) for action, ids in actions.items()]
    return ChangeResult(reduce(DataFrame.unionByName, changed), tables)


def merge_duplicate_accounts(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Every row that changes when accounts of one person are merged; all eight tables are published together."""
    return publish_result(spark, merge_accounts(model.load(spark, folder, model.CATALOG_TABLES)), target)


MERGE_DUPLICATE_ACCOUNTS_SQL = """
WITH people AS (SELECT id AS account, min(id) OVER p AS kept, count(*) OVER p AS n FROM (SELECT DISTINCT id, email FROM users WHERE email IS NOT NULL)
                WINDOW p AS (PARTITION BY lower(email)) QUALIFY n > 1),
owned AS (
  SELECT 'breweries' AS t, id, author_id AS owner, NULL AS target, NULL AS review, deleted_at, date_created FROM breweries
  UNION SELECT 'beers', id, author_id, NULL, NULL, deleted_at, date_created FROM beers
  UNION SELECT 'beer_reviews', id, author_id, beer_id, id, deleted_at, date_created FROM beer_reviews
  UNION SELECT 'review_photos', id, user_id, NULL, review_id, deleted_at, date_created FROM review_photos
  UNION SELECT 'beers_favorites', id, user_id, beer_id, NULL, NULL, date_created FROM beers_favorites
  UNION SELECT 'breweries_favorites', id, user_id, brewery_id, NULL, NULL, date_created FROM breweries_favorites
  UNION SELECT 'activity_log', id, user_id, NULL, NULL, NULL, NULL FROM activity_log),
extra AS (SELECT t, id FROM owned JOIN people ON owner = account WHERE target IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY t, kept, target ORDER BY deleted_at IS NOT NULL, date_created DESC NULLS LAST, id DESC) > 1),
judged AS (SELECT t, id, (t, id) IN (SELECT (t, id) FROM extra) OR (t = 'review_photos' AND review IN (SELECT id FROM extra WHERE t = 'beer_reviews')) AS gone,
                  owner IN (SELECT account FROM people WHERE account <> kept) AS moved FROM owned)
SELECT DISTINCT t, id, CASE WHEN gone THEN 'removed' ELSE 'moved' END FROM judged WHERE gone OR moved
UNION ALL SELECT 'users', account, 'removed' FROM people WHERE account <> kept
"""
