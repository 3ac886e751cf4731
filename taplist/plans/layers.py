"""Which queued changes depend on each other, and so must be applied one after the other.

Every change holds locks on what it reads and writes: its target, the rows
above it (photo, review, beer, brewery), its actor, and pairs that must stay
unique.  Holders that only need a row to stay as it is share it: a new review
and a new favourite of one beer don't disturb each other, but both wait for
an earlier deletion of the beer.  A change's layer is one more than that of
any earlier change it must wait for.  Changes of one layer can be applied at once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taplist import model
from taplist.functions.expressions import utrim
from taplist.plans.batch import CHECKED, named_rows
from taplist.session import stored

# Each child table with its parent and the column that names the parent's row.
HIERARCHY = (("review_photos", "beer_reviews", "review_id"), ("beer_reviews", "beers", "beer_id"), ("beers", "breweries", "brewery_id"))

# Modes in which a lock is shared.  Modes that exclude others start with "~",
# which sorts last, so that the strongest mode a change has on a row is the largest.
SHARES, REFERS = "shares", "refers"

# Who may change a row besides admins, and what the row stands under.
OWNERS = {"breweries": ("author_id", None), "beers": ("author_id", "brewery_id"), "beer_reviews": ("author_id", None), "review_photos": ("user_id", None),
          "users": ("id", None), "beers_favorites": ("user_id", None), "breweries_favorites": ("user_id", None)}


def _key(kind, *parts):
    return F.concat_ws("/", F.lit(kind) if isinstance(kind, str) else kind, *parts)


def _lock(condition, mode, *key):
    """A lock under ``condition``, or null; a lock on a row without an id is none."""
    named = reduce(lambda a, b: a & b, (part.isNotNull() for part in key[1:]))
    return F.when(condition & named, F.struct(_key(*key).alias("key"), mode.alias("mode")))


def _with_powers(c: model.Catalog, changes: DataFrame) -> DataFrame:
    """Adds ``can_write`` (false if no order of the batch would allow the change) and ``moves`` (a beer edit that names another brewery)."""
    promoted = changes.where("op = 'update' and entity = 'users' and role is not null").select(F.col("target_id").alias("admin"))
    admins = named_rows(c["users"], changes.select("actor_id")).where("role = 'admin'").select("id").unionByName(promoted.withColumnRenamed("admin", "id"))
    targets = changes.where("op <> 'insert'")
    rows = reduce(DataFrame.unionByName, [
        named_rows(c[table], targets.where(F.col("entity") == table).select("target_id")).select(
            F.lit(table).alias("entity"), F.col("id").alias("target_id"), F.col(owner).alias("owner"), (F.col(above) if above else F.lit(None).cast("string")).alias("above"))
        for table, (owner, above) in OWNERS.items()
    ]).distinct()
    known = changes.join(rows, ["entity", "target_id"], "left").join(admins.distinct().select(F.col("id").alias("admin")), F.col("actor_id") == F.col("admin"), "left")
    is_owner = F.coalesce(F.col("owner") == F.col("actor_id"), F.lit(False)) & (F.col("op") != "purge")
    found = F.col("owner").isNotNull() | F.col("admin").isNotNull()
    allowed = (F.col("op") == "insert") | found & (is_owner | F.col("admin").isNotNull())
    moves = F.coalesce(F.col("above") != utrim(F.col("beer.brewery_id")), F.lit(True))
    return known.withColumn("can_write", allowed).withColumn("moves", moves).drop("owner", "above", "admin")


def _named_locks(changes: DataFrame) -> DataFrame:
    """Locks (``seq, key, mode``) on everything that the changes name themselves."""
    op, entity, actor, target = (F.col(c) for c in ("op", "entity", "actor_id", "target_id"))
    # Edits of one row build on each other, so each excludes the others; other changes of one kind are settled together.
    own = F.concat(F.lit("~"), op, F.lit(" "), entity, F.when(op == "update", F.col("seq").cast("string")).otherwise(""))
    own = F.when(F.col("can_write"), own).otherwise(SHARES)
    # Edits that leave a row in place don't disturb what stands under it, nor does hiding a beer alone.
    disturbs = op.isin("purge", "delete") | (entity == "beer_reviews") | (entity == "breweries") & (op != "update")
    disturbs |= (op == "update") & ((entity == "beers") & F.col("moves") | (entity == "users") & F.col("role").isNotNull())
    brewery, beer = utrim(F.col("beer.brewery_id")), utrim(F.col("review.beer_id"))
    liked_table, liked = F.col("favorite.table"), utrim(F.col("favorite.target_id"))
    writes, adds = op.isin("insert", "update"), op == "insert"
    likes = adds & entity.endswith("_favorites")
    listed = F.coalesce(F.from_json("review.deleted", "array<string>"), F.array().cast("array<string>"))
    locks = F.array(
        _lock(~adds, own, "row", entity, target),
        _lock(~adds, F.when(disturbs, own).otherwise(SHARES), entity, target),
        _lock(F.lit(True), F.lit(SHARES), "users", actor),
        _lock(writes & (entity == "beers"), F.lit(SHARES), "breweries", brewery),
        _lock(writes & (entity == "beer_reviews"), F.lit(SHARES), "beers", beer),
        _lock(adds & (entity == "beer_reviews"), own, "review of", actor, beer),
        _lock(likes, F.lit(SHARES), liked_table, liked),
        _lock(likes, F.lit(SHARES), "row", liked_table, liked),
        _lock(likes, own, "favorite", liked_table, actor, liked),
        _lock(adds & (entity == "users"), own, "email", utrim(F.col("signup.email"))),
        _lock(adds & (entity == "users"), own, "name", utrim(F.col("signup.display_name"))),
    )
    photos = F.when((op == "update") & (entity == "beer_reviews"), F.transform(listed, lambda p: F.struct(_key("review_photos", p).alias("key"), F.lit(SHARES).alias("mode"))))
    every = F.array_compact(F.concat(locks, F.coalesce(photos, F.array().cast("array<struct<key:string,mode:string>>"))))
    return changes.select("seq", F.explode(every).alias("lock")).select("seq", "lock.*")


def _deletion_locks(c: model.Catalog, changes: DataFrame) -> DataFrame:
    """Locks of user deletions: the freed email and name, and the rows whose purge would allow the deletion."""
    deleted = changes.where("op = 'delete' and entity = 'users'").select("seq", F.col("target_id").alias("user"))
    rows = named_rows(c["users"], deleted.select("user")).select(F.col("id").alias("user"), "email", "display_name").join(deleted, "user")
    freed = [rows.select("seq", _key(kind, F.col(column)).alias("key"), F.lit("~delete users").alias("mode")) for kind, column in (("email", "email"), ("name", "display_name"))]
    audited = named_rows(c["activity_log"], deleted.select("user"), "user_id").select(F.col("user_id").alias("user")).distinct()
    open_ = deleted.join(audited, "user", "left_anti")  # the audit trail only grows, so its users stay
    owned = [
        named_rows(c[table], open_.select("user"), column).select(F.col(column).alias("user"), _key(table, F.col("id")).alias("key"))
        for table, column in (("breweries", "author_id"), ("beers", "author_id"), ("beer_reviews", "author_id"), ("review_photos", "user_id"))
    ]
    refers = reduce(DataFrame.unionByName, owned).join(open_, "user").select("seq", "key", F.lit(REFERS).alias("mode"))
    return reduce(DataFrame.unionByName, freed).unionByName(refers)


def _with_parents(c: model.Catalog, changes: DataFrame, locks: DataFrame) -> DataFrame:
    """The locks, with shared ones on all rows above; a row that a queued edit moves counts under its old and new parent."""
    moved = changes.where("op = 'update'")
    for child, parent, column in HIERARCHY:
        inside = locks.where(F.col("key").startswith(child + "/"))
        rows = named_rows(c[child], inside.select(F.substring_index("key", "/", -1))).select("id", F.col(column).alias("parent"))
        if child != "review_photos":
            field = "review.beer_id" if child == "beer_reviews" else "beer.brewery_id"
            rows = rows.unionByName(moved.where(F.col("entity") == child).select(F.col("target_id").alias("id"), utrim(F.col(field)).alias("parent")))
        links = rows.dropna().distinct().select(_key(child, F.col("id")).alias("key"), _key(parent, F.col("parent")).alias("above"))
        mode = F.when(F.col("mode") == REFERS, REFERS).otherwise(SHARES)
        above = inside.join(links, "key").select("seq", F.col("above").alias("key"), mode.alias("mode"))
        locks = locks.unionByName(above.distinct().transform(stored, "changes"))
    return locks


def _unique_pairs(c: model.Catalog, changes: DataFrame) -> DataFrame:
    """Locks on the pairs that edits and purges of reviews and removals of favourites free or take."""
    edits = changes.where("can_write and entity = 'beer_reviews' and op in ('update', 'purge')")
    reviews = named_rows(c["beer_reviews"], edits.select("target_id")).select(F.col("id").alias("target_id"), "author_id", "beer_id").distinct().join(edits, "target_id")
    beers = F.explode(F.array_distinct(F.array("beer_id", F.coalesce(utrim(F.col("review.beer_id")), F.col("beer_id")))))
    pairs = [reviews.select("seq", "author_id", beers.alias("beer")).select("seq", _key("review of", F.col("author_id"), F.col("beer")).alias("key"), F.lit("~review").alias("mode"))]
    for kind, table, column in (("beers", "beers_favorites", "beer_id"), ("breweries", "breweries_favorites", "brewery_id")):
        removals = changes.where((F.col("entity") == table) & (F.col("op") == "delete")).select("seq", F.col("target_id").alias("id"))
        rows = named_rows(c[table], removals.select("id")).join(removals, "id")
        pairs.append(rows.select("seq", _key("favorite", F.lit(kind), F.col("user_id"), F.col(column)).alias("key"), F.lit("~remove").alias("mode")))
        pairs.append(rows.select("seq", _key(kind, F.col(column)).alias("key"), F.lit(SHARES).alias("mode")))
    return reduce(DataFrame.unionByName, pairs)


def locks_of(c: model.Catalog) -> DataFrame:
    """All locks of the batch's changes, one row per change and key; invalid changes have none.

    Keys are hashed, which keeps the many passes over them small.  Should two keys ever share a hash, their changes only wait for each other.
    """
    changes = _with_powers(c, c[CHECKED].where("valid or (op = 'update' and entity = 'users')")).transform(stored, "changes")
    named = _named_locks(changes).unionByName(_deletion_locks(c, changes)).unionByName(_unique_pairs(c, changes)).transform(stored, "changes")
    locks = _with_parents(c, changes, named)
    purges = locks.where(F.col("mode").startswith("~purge") | (F.col("mode") == REFERS)).withColumn("key", _key("purge", F.col("key")))
    return locks.where(F.col("mode") != REFERS).unionByName(purges).groupBy("seq", F.xxhash64("key").alias("key")).agg(F.max("mode").alias("mode"))


def change_layers(c: model.Catalog) -> DataFrame:
    """``seq, layer`` for every change that must wait for another or be waited for; all others can go first.

    Per key, successive changes with the same mode form a run, and each run
    waits for the one before it.  A change's layer is at least the number of
    runs before it; waiting on several keys raises it until nothing changes.
    Changes of one kind that compete for a row never overtake each other.  The windows
    hold the locks on one key within a batch, for keys with more than one mode only.
    """
    locks = locks_of(c).transform(stored, "changes")
    contested = locks.groupBy("key").agg(F.min("mode").alias("first"), F.max("mode").alias("last"), F.count("*").alias("n"))
    contested = contested.where("first <> last or (n > 1 and first like '~%')").select("key")
    order = Window.partitionBy("key").orderBy("seq")
    turned = F.coalesce(F.col("mode") != F.lag("mode").over(order), F.lit(False)).cast("int")
    runs = locks.join(contested, "key", "left_semi").withColumn("turned", turned).withColumn("run", F.sum("turned").over(order)).drop("turned").transform(stored, "changes")
    layers = runs.groupBy("seq").agg(F.max("run").alias("layer")).transform(stored, "changes")
    before = Window.partitionBy("key", "run").orderBy("seq")
    while True:
        placed = runs.join(layers, "seq")
        peers = placed.select("seq", F.when(F.col("mode").startswith("~"), F.max("layer").over(before)).otherwise(F.col("layer")).alias("least"))
        ends = placed.groupBy("key", (F.col("run") + 1).alias("run")).agg((F.max("layer") + 1).alias("least"))
        least = peers.unionByName(runs.join(ends, ["key", "run"]).select("seq", "least")).groupBy("seq").agg(F.max("least").alias("least"))
        raised = layers.join(least, "seq").select("seq", F.greatest("layer", "least").alias("layer"), (F.col("least") > F.col("layer")).alias("rose")).transform(stored, "changes")
        layers = raised.drop("rose")
        if raised.where("rose").isEmpty():
            return layers
