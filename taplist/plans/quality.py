"""Input checks on the change queue and integrity checks on the catalogue.

* ``screen_uploads``: the upload rules for files attached to changes.
* ``validation``: trims and checks every change, listing all failing fields.
* ``targets`` / ``lookup_targets``: resolves each change's target row.
* ``authorization``: the owner / owner-or-admin / admin / any-user policies.
* ``check_constraints``: rows that break the catalogue schema's rules.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taplist import model
from taplist.functions.expressions import is_email, is_uuid_v4, utrim
from taplist.operators.relational import once_per_key
from taplist.session import scratch_dir
from taplist.sources.catalog import publish

# Declared types an upload may have, and the per-file size cap for beer and
# review uploads (bytes).  Brewery covers and avatars have no cap.
ACCEPTED_MIMETYPES = ("image/jpeg", "image/png")
MAX_UPLOAD_BYTES = 1_000_000
CAPPED_ENTITIES = ("beers", "beer_reviews")

TARGET_ENTITIES = ("beers", "breweries", "beer_reviews", "review_photos", "users")
FAVORITE_ENTITIES = ("beers_favorites", "breweries_favorites")
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def distinct_changes(changes: DataFrame) -> DataFrame:
    """One row per seq; repeated deliveries of a change are identical copies."""
    return once_per_key(changes, "seq")


# ---------------------------------------------------------------- uploads


def upload_verdicts(changes: DataFrame) -> DataFrame:
    """One row per attached file: (seq, entity, upload_index, originalname, mimetype, size, verdict)."""
    files = changes.select("seq", "entity", F.posexplode("uploads").alias("upload_index", "f"))
    name_blank = F.col("f.originalname").isNull() | (utrim(F.col("f.originalname")) == "")
    size_blank = F.col("f.size").isNull() | (F.col("f.size") == 0)
    skipped = (name_blank | size_blank) & (F.col("entity") != "users")
    bad_type = ~F.coalesce(F.col("f.mimetype").isin(*ACCEPTED_MIMETYPES), F.lit(False))
    too_big = F.col("entity").isin(*CAPPED_ENTITIES) & (F.coalesce(F.col("f.size"), F.lit(0)) > MAX_UPLOAD_BYTES)
    verdict = (
        F.when(skipped, "skipped").when(bad_type, "rejected").when(too_big, "rejected").otherwise("accepted")
    )
    return files.select(
        "seq", "entity", F.col("upload_index").cast("int").alias("upload_index"),
        F.col("f.originalname").alias("originalname"), F.col("f.mimetype").alias("mimetype"),
        F.col("f.size").alias("size"), verdict.alias("verdict"),
    )


def screen_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict (accepted, skipped or rejected) for every file attached to a queued change."""
    changes = distinct_changes(model.read_table(spark, folder, "change_requests"))
    return upload_verdicts(changes).select("seq", "upload_index", "verdict")


def accepted_uploads(changes: DataFrame) -> DataFrame:
    """Accepted files per change with their order among accepted files (0-based ``accepted_index``)."""
    v = upload_verdicts(changes).filter(F.col("verdict") == "accepted")
    return v.select("seq", "upload_index", "originalname", "mimetype", "size")


# ---------------------------------------------------------------- validation


def _filled(c: Column) -> Column:
    return F.coalesce(F.length(c) >= 1, F.lit(False))


def _trimmed_min(c: Column, n: int) -> Column:
    return F.coalesce(F.length(utrim(c)) >= n, F.lit(False))


def _non_negative_number(c: Column) -> Column:
    t = utrim(c)
    return F.coalesce(t.rlike(_DECIMAL) & (t.try_cast("decimal(38,10)") >= 0), F.lit(False))


def _whole_rating(c: Column) -> Column:
    t = utrim(c)
    v = t.try_cast("decimal(38,10)")
    return F.coalesce(t.rlike(_DECIMAL) & (v == F.floor(v)) & (v >= 1) & (v <= 5), F.lit(False))


def _string_list(c: Column) -> Column:
    shape = F.schema_of_variant(F.try_parse_json(c))
    return c.isNull() | F.coalesce(shape.isin("ARRAY<STRING>", "ARRAY<VOID>"), F.lit(False))


def error_names(changes: DataFrame) -> Column:
    """Sorted distinct names of the failing fields of each change."""
    op, entity = F.col("op"), F.col("entity")
    writes = op.isin("insert", "update")
    checks: list[tuple[Column, str]] = []

    needs_target = (op != "insert") & entity.isin(*TARGET_ENTITIES)
    fav_delete = (op == "delete") & entity.isin(*FAVORITE_ENTITIES)
    checks.append(((needs_target | fav_delete) & ~is_uuid_v4(F.col("target_id")), "target_id"))

    beer = F.col("beer")
    is_beer = (entity == "beers") & writes
    checks += [
        (is_beer & beer.isNull(), "beer"),
        (is_beer & beer.isNotNull() & ~_trimmed_min(beer["name"], 1), "name"),
        (is_beer & beer.isNotNull() & ~_trimmed_min(beer["style"], 1), "style"),
        (is_beer & beer.isNotNull() & ~_filled(beer["brewery_id"]), "brewery_id"),
        (is_beer & beer.isNotNull() & ~_filled(beer["color"]), "color"),
        (is_beer & beer.isNotNull() & ~_filled(beer["description"]), "description"),
        (is_beer & beer.isNotNull() & ~_non_negative_number(beer["ibu"]), "ibu"),
        (is_beer & beer.isNotNull() & ~_non_negative_number(beer["abv"]), "abv"),
        (is_beer & (op == "update") & beer.isNotNull() & ~F.coalesce(beer["deleteCoverImage"].isin("true", "false"), F.lit(False)),
         "deleteCoverImage"),
    ]
    brewery = F.col("brewery")
    is_brewery = (entity == "breweries") & writes
    checks += [
        (is_brewery & brewery.isNull(), "brewery"),
        (is_brewery & brewery.isNotNull() & ~_trimmed_min(brewery["name"], 1), "name"),
        (is_brewery & brewery.isNotNull() & ~_trimmed_min(brewery["location"], 1), "location"),
        (is_brewery & brewery.isNotNull() & ~_trimmed_min(brewery["date_of_founding"], 4), "date_of_founding"),
        (is_brewery & (op == "update") & brewery.isNotNull()
         & ~F.coalesce(brewery["deleteCoverImage"].isin("true", "false"), F.lit(False)), "deleteCoverImage"),
    ]
    review = F.col("review")
    is_review = (entity == "beer_reviews") & writes
    checks += [
        (is_review & review.isNull(), "review"),
        (is_review & review.isNotNull() & ~_trimmed_min(review["review"], 10), "review"),
        (is_review & review.isNotNull() & ~_whole_rating(review["rating"]), "rating"),
        (is_review & (op == "insert") & review.isNotNull() & ~_filled(review["beer_id"]), "beer_id"),
        (is_review & review.isNotNull() & ~_string_list(review["deleted"]), "deleted"),
    ]
    signup = F.col("signup")
    is_signup = (entity == "users") & (op == "insert")
    name_len = F.length(utrim(signup["display_name"]))
    checks += [
        (is_signup & signup.isNull(), "signup"),
        (is_signup & signup.isNotNull() & ~is_email(utrim(signup["email"])), "email"),
        (is_signup & signup.isNotNull() & ~F.coalesce((name_len >= 5) & (name_len <= 16), F.lit(False)), "display_name"),
        ((entity == "users") & (op == "update") & F.col("role").isNotNull() & ~F.col("role").isin("admin", "basic"), "role"),
    ]
    fav = F.col("favorite")
    is_fav = entity.isin(*FAVORITE_ENTITIES) & (op == "insert")
    checks += [
        (is_fav & fav.isNull(), "favorite"),
        (is_fav & fav.isNotNull() & ~F.coalesce(fav["table"].isin("beers", "breweries"), F.lit(False)), "table"),
        (is_fav & fav.isNotNull() & ~is_uuid_v4(fav["target_id"]), "target_id"),
    ]
    flagged = F.array(*[F.when(cond, F.lit(name)) for cond, name in checks])
    return F.array_sort(F.array_distinct(F.array_compact(flagged)))


def trimmed_payloads(changes: DataFrame) -> DataFrame:
    """The change rows with every text payload field trimmed of Unicode white space."""
    def trim_struct(name: str, fields: list[str]) -> Column:
        s = F.col(name)
        return F.when(s.isNotNull(), F.struct(*[utrim(s[f]).alias(f) for f in fields]))

    return changes.select(
        "seq", "actor_id", "op", "entity", utrim(F.col("target_id")).alias("target_id"), "submitted_at",
        trim_struct("beer", ["name", "brewery_id", "description", "style", "ibu", "abv", "color", "deleteCoverImage"]).alias("beer"),
        trim_struct("brewery", ["name", "location", "date_of_founding", "deleteCoverImage"]).alias("brewery"),
        F.when(F.col("review").isNotNull(), F.struct(
            utrim(F.col("review.beer_id")).alias("beer_id"), utrim(F.col("review.review")).alias("review"),
            utrim(F.col("review.rating")).alias("rating"), F.col("review.deleted").alias("deleted"))).alias("review"),
        trim_struct("signup", ["email", "display_name"]).alias("signup"),
        trim_struct("favorite", ["table", "target_id"]).alias("favorite"),
        "role", "uploads",
    )


def validation(changes: DataFrame) -> DataFrame:
    """Every distinct change with ``errors`` (sorted field names) and ``valid``."""
    checked = distinct_changes(changes)
    checked = checked.withColumn("errors", error_names(checked))
    return checked.withColumn("valid", F.size("errors") == 0)


def validate_change_requests(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Validity and failing fields of every queued change.

    Also publishes two tables together under ``target``: ``accepted_changes``, the valid changes
    with trimmed texts, and ``quarantine``, the others with their errors.  Without a target they
    go to a new folder under the shared checkpoint folder.
    """
    changes = model.read_table(spark, folder, "change_requests")
    valid, invalid = split_valid(changes)
    publish(spark, {"accepted_changes": valid, "quarantine": invalid}, target or scratch_dir(spark, "validated-changes"))
    return validation(changes).select("seq", "valid", "errors")


def split_valid(changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid changes with trimmed payloads, invalid changes with their errors)."""
    checked = validation(changes)
    valid = trimmed_payloads(checked.filter(F.col("valid")).drop("errors", "valid"))
    invalid = checked.filter(~F.col("valid")).drop("valid")
    return valid, invalid


# ---------------------------------------------------------------- targets

_OWNER = {
    "beers": "author_id", "breweries": "author_id", "beer_reviews": "author_id",
    "review_photos": "user_id", "beers_favorites": "user_id", "breweries_favorites": "user_id", "users": "id",
}
_FILE = {"beers": "cover_image", "breweries": "cover_image", "review_photos": "photo_url", "users": "profile_img_url"}


def targets(catalog: model.Catalog, keys: DataFrame) -> DataFrame:
    """Rows named by (entity, target_id) pairs in ``keys``: owner, deleted flag and stored file path.

    Each table is first semi-joined with the requested ids, so only the rows
    a batch names are carried further.
    """
    frames = []
    for entity, owner in _OWNER.items():
        wanted = keys.filter(F.col("entity") == entity).select(F.col("target_id").alias("_want"))
        table = catalog[entity]
        rows = once_per_key(table.join(wanted, F.col("id") == F.col("_want"), "left_semi"))
        deleted = F.col("deleted_at").isNotNull() if "deleted_at" in table.columns else F.lit(None).cast("boolean")
        file_path = F.col(_FILE[entity]) if entity in _FILE else F.lit(None).cast("string")
        frames.append(rows.select(
            F.lit(entity).alias("t_entity"), F.col("id").alias("t_id"), F.col(owner).alias("owner_id"),
            deleted.alias("deleted"), file_path.alias("file_path"),
        ))
    return reduce(DataFrame.unionByName, frames)


def resolve_targets(catalog: model.Catalog, changes: DataFrame) -> DataFrame:
    """Each change with its target row's owner, deleted flag and file path (left join)."""
    keys = changes.filter(F.col("target_id").isNotNull()).select("entity", "target_id")
    t = targets(catalog, keys)
    joined = changes.join(t, (F.col("entity") == F.col("t_entity")) & (F.col("target_id") == F.col("t_id")), "left")
    return joined.withColumn("found", F.col("t_id").isNotNull()).drop("t_entity", "t_id")


def lookup_targets(spark: SparkSession, folder: str) -> DataFrame:
    """For each queued change with a target: found, deleted, owner and stored file path."""
    c = model.load(spark, folder, list(_OWNER) + ["change_requests"])
    changes = distinct_changes(c["change_requests"]).filter(F.col("target_id").isNotNull())
    out = resolve_targets(c, changes.select("seq", "entity", "target_id"))
    return out.select("seq", "found", "deleted", "owner_id", "file_path")


# ---------------------------------------------------------------- authorisation


def authorization(catalog: model.Catalog, changes: DataFrame) -> DataFrame:
    """Per change: ``known`` (actor is a user), ``is_admin`` and ``allowed`` under the policies.

    ``allowed`` is false for an unknown actor, null when a target is needed
    but absent, else the policy of the operation.
    """
    users = catalog["users"].select(F.col("id").alias("_actor"), F.col("role").alias("actor_role"))
    resolved = resolve_targets(catalog, changes)
    with_actor = resolved.join(users, F.col("actor_id") == F.col("_actor"), "left")
    op, entity = F.col("op"), F.col("entity")
    known = F.col("_actor").isNotNull()
    admin = F.coalesce(F.col("actor_role") == "admin", F.lit(False))
    owner = F.coalesce(F.col("owner_id") == F.col("actor_id"), F.lit(False))
    policy = (
        F.when(op == "insert", F.lit(True))
        .when(op.isin("soft_delete", "restore"), owner | admin)
        .when(op == "purge", admin)
        .when((op == "update") & entity.isin("beers", "beer_reviews"), owner)
        .when((op == "update") & (entity == "breweries"), owner | admin)
        .when((op == "update") & (entity == "users") & F.col("role").isNotNull(), admin)
        .when((op == "update") & (entity == "users"), owner)
        .when((op == "delete") & entity.isin(*FAVORITE_ENTITIES), owner)
        .when((op == "delete") & (entity == "users"), owner | admin)
        .otherwise(F.lit(False))
    )
    needs_target = op != "insert"
    allowed = (
        F.when(~known, F.lit(False))
        .when(needs_target & ~F.col("found"), F.lit(None).cast("boolean"))
        .otherwise(policy)
    )
    return with_actor.withColumn("known", known).withColumn("is_admin", admin).withColumn("allowed", allowed).drop("_actor")


def authorize_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each queued change's actor is a known user and may perform the change."""
    c = model.load(spark, folder, list(_OWNER) + ["change_requests"])
    changes = distinct_changes(c["change_requests"])
    return authorization(c, changes).select("seq", "known", "allowed")


# ---------------------------------------------------------------- constraints

# (table, column, referenced table) for every foreign key of the catalogue.
FOREIGN_KEYS = [
    ("breweries", "author_id", "users"),
    ("beers", "brewery_id", "breweries"),
    ("beers", "author_id", "users"),
    ("beer_reviews", "author_id", "users"),
    ("beer_reviews", "beer_id", "beers"),
    ("review_photos", "user_id", "users"),
    ("review_photos", "review_id", "beer_reviews"),
    ("beers_favorites", "user_id", "users"),
    ("beers_favorites", "beer_id", "beers"),
    ("breweries_favorites", "user_id", "users"),
    ("breweries_favorites", "brewery_id", "breweries"),
    ("activity_log", "user_id", "users"),
]

# Columns declared NOT NULL, besides the primary key.
REQUIRED = {
    "users": ["email", "role", "display_name"],
    "breweries": ["name", "location", "date_of_founding"],
    "beers": ["name"],
    "beer_reviews": ["review", "rating"],
    "review_photos": ["user_id", "review_id"],
    "beers_favorites": ["user_id", "beer_id"],
    "breweries_favorites": ["user_id", "brewery_id"],
    "activity_log": ["action"],
}

# Character limits of the users table's text columns.
MAX_LENGTH = {"display_name": 16, "profile_img_url": 255, "present_location": 70, "introduction": 160}

UNIQUE_PAIRS = {
    "beer_reviews": ("author_id", "beer_id"),
    "beers_favorites": ("user_id", "beer_id"),
    "breweries_favorites": ("user_id", "brewery_id"),
}


def _violations(df: DataFrame, table: str, rule: str) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), F.col("id").alias("row_id"))


def _clashes(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Rows whose non-null key is shared with another distinct id."""
    present = rows.filter(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]))
    shared = present.groupBy(*keys).agg(F.countDistinct("id").alias("_ids")).filter(F.col("_ids") > 1).drop("_ids")
    return present.join(shared, keys, "left_semi")


def _row_rules(table: str, columns: list[str]) -> list[tuple[Column, str]]:
    """Checks that look at one row at a time, as (failing condition, rule name)."""
    rules = [(F.col("id").isNull(), "primary_key")]
    rules += [(F.col(c).isNull(), f"not_null_{c}") for c in REQUIRED.get(table, [])]
    if table == "users":
        rules.append((F.col("role").isNotNull() & ~F.col("role").isin("basic", "admin"), "role"))
        rules += [(F.length(c) > n, f"length_{c}") for c, n in MAX_LENGTH.items()]
    if table == "beer_reviews":
        rules.append(((F.col("rating") < 1) | (F.col("rating") > 5), "rating"))
    return [(cond, name) for cond, name in rules if all(c in columns for c in _refs(name))]


def _refs(rule: str) -> list[str]:
    for prefix in ("not_null_", "length_"):
        if rule.startswith(prefix):
            return [rule[len(prefix):]]
    return {"role": ["role"], "rating": ["rating"]}.get(rule, ["id"])


def constraint_violations(catalog: model.Catalog) -> DataFrame:
    """(table_name, rule, row_id) of every row that breaks a rule of the catalogue schema.

    One scan per table evaluates every row-level rule at once; one anti join
    against the union of all parent ids checks every foreign key; primary and
    unique keys are grouped aggregations.
    """
    parts = []
    for table in model.CATALOG_TABLES:
        rows = catalog[table]
        flags = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for cond, name in _row_rules(table, rows.columns)]))
        parts.append(rows.select(F.lit(table).alias("table_name"), F.explode(flags).alias("rule"), F.col("id").alias("row_id")))
        # Only ids that occur more than once can break the key; their rows are
        # compared exactly after a partial de-duplication that collapses copies
        # inside each task.
        repeated = rows.groupBy("id").count().filter((F.col("count") > 1) & F.col("id").isNotNull()).select(
            F.col("id").alias("_rep"))
        differing = (
            rows.join(repeated, F.col("id") == F.col("_rep"), "left_semi")
            .distinct()
            .groupBy("id")
            .count()
            .filter(F.col("count") > 1)
        )
        parts.append(_violations(differing, table, "primary_key"))
        if table in UNIQUE_PAIRS:
            parts.append(_violations(_clashes(rows, list(UNIQUE_PAIRS[table])), table, "unique_pair"))
    users = catalog["users"]
    parts.append(_violations(_clashes(users, ["email"]), "users", "unique_email"))
    parts.append(_violations(_clashes(users, ["display_name"]), "users", "unique_display_name"))
    refs = []
    for table in sorted({t for t, _, _ in FOREIGN_KEYS}):
        keys = [(c, p) for t, c, p in FOREIGN_KEYS if t == table]
        pairs = F.array(*[F.struct(F.lit(f"fk_{c}").alias("rule"), F.lit(p).alias("parent"), F.col(c).alias("ref")) for c, p in keys])
        refs.append(catalog[table].select(F.lit(table).alias("table_name"), F.col("id").alias("row_id"), F.explode(pairs).alias("k")))
    refs = reduce(DataFrame.unionByName, refs).select("table_name", "row_id", "k.rule", "k.parent", "k.ref").filter(F.col("ref").isNotNull())
    parent_ids = reduce(DataFrame.unionByName, [
        catalog[p].select(F.lit(p).alias("_parent"), F.col("id").alias("_pid")) for p in sorted({p for _, _, p in FOREIGN_KEYS})
    ])
    # Each referenced id is looked for once, however many rows refer to it.
    named = refs.select("parent", "ref").distinct()
    lost = named.join(parent_ids, (F.col("parent") == F.col("_parent")) & (F.col("ref") == F.col("_pid")), "left_anti")
    orphans = refs.join(lost.toDF("_in", "_lost"), (F.col("parent") == F.col("_in")) & (F.col("ref") == F.col("_lost")), "left_semi")
    parts.append(orphans.select("table_name", "rule", "row_id"))
    return reduce(DataFrame.unionByName, parts).distinct()


def check_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Every row that breaks a key, uniqueness, foreign key, check, not-null or length rule."""
    return constraint_violations(model.load(spark, folder, list(model.CATALOG_TABLES)))


SCREEN_UPLOADS_SQL = """
WITH c AS (SELECT DISTINCT ON (seq) * FROM change_requests),
f AS (SELECT seq, entity, unnest(range(len(uploads))) AS i, unnest(uploads) AS u FROM c WHERE uploads IS NOT NULL)
SELECT seq, CAST(i AS INTEGER) AS upload_index,
  CASE WHEN entity <> 'users' AND (u.originalname IS NULL OR trim(u.originalname) = '' OR u.size IS NULL OR u.size = 0)
         THEN 'skipped'
       WHEN u.mimetype IS NULL OR u.mimetype NOT IN ('image/jpeg', 'image/png') THEN 'rejected'
       WHEN entity IN ('beers', 'beer_reviews') AND u.size > 1000000 THEN 'rejected'
       ELSE 'accepted' END AS verdict
FROM f
"""

CHECK_FOREIGN_KEYS_SQL = " UNION ".join(
    f"SELECT '{t}' AS table_name, 'fk_{c}' AS rule, id AS row_id FROM {t} "
    f"WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT id FROM {p} WHERE id IS NOT NULL)"
    for t, c, p in FOREIGN_KEYS
)

LOOKUP_TARGETS_SQL = """
WITH c AS (SELECT DISTINCT ON (seq) seq, entity, target_id FROM change_requests WHERE target_id IS NOT NULL),
t AS (
  SELECT DISTINCT 'beers' AS e, id, author_id AS owner_id, deleted_at IS NOT NULL AS deleted, cover_image AS file_path FROM beers
  UNION ALL SELECT DISTINCT 'breweries', id, author_id, deleted_at IS NOT NULL, cover_image FROM breweries
  UNION ALL SELECT DISTINCT 'beer_reviews', id, author_id, deleted_at IS NOT NULL, NULL FROM beer_reviews
  UNION ALL SELECT DISTINCT 'review_photos', id, user_id, deleted_at IS NOT NULL, photo_url FROM review_photos
  UNION ALL SELECT DISTINCT 'beers_favorites', id, user_id, NULL, NULL FROM beers_favorites
  UNION ALL SELECT DISTINCT 'breweries_favorites', id, user_id, NULL, NULL FROM breweries_favorites
  UNION ALL SELECT DISTINCT 'users', id, id, NULL, profile_img_url FROM users)
SELECT c.seq, t.id IS NOT NULL AS found, t.deleted, t.owner_id, t.file_path
FROM c LEFT JOIN t ON t.e = c.entity AND t.id = c.target_id
"""
