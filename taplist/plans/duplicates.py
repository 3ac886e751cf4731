"""Breweries that users entered more than once under similar names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taplist import model
from taplist.operators.graph import connected_components
from taplist.operators.relational import once_per_key
from taplist.session import stored

SHARE = 5  # names may differ in one of this many characters


def plain(text: Column) -> Column:
    """Lower case, without white space of any script at the ends, and with single spaces inside."""
    return F.trim(F.regexp_replace(F.lower(text), r"(?U)\s+", " "))


def similar_names(names: DataFrame, share: int = SHARE) -> DataFrame:
    """``a, b``: ids of entries (``id, place, name``) in one place whose names differ by at most one edit per ``share`` characters of the longer.

    A name cut into one piece more than the edits allowed keeps one piece whole, near its old position.  So the pieces
    of each shorter name are joined with the matching parts of each longer one, and only names that share one
    are compared.  No place is compared pair by pair.  Equal names count as one entry and must not be repeated.
    """
    length = F.length("name")
    cut = lambda i, size, edits: F.floor(i * size / (edits + 1)).cast("int")  # where piece i of a name begins
    part = lambda name, start, end: F.substring(name, start + 1, end - start)

    # As the shorter name: one set of pieces for every number of edits that a longer partner may allow.
    allowed = lambda per: F.floor(length / per).cast("int")
    edits = F.sequence(F.greatest(allowed(share), F.lit(1)), allowed(share - 1))
    short = names.where(length >= share - 1).select("place", F.col("id").alias("a"), F.col("name").alias("short"), length.alias("size"), F.explode(edits).alias("edits"))
    short = short.withColumn("i", F.explode(F.sequence(F.lit(0), F.col("edits"))))
    short = short.withColumn("piece", part(F.col("short"), cut(F.col("i"), F.col("size"), F.col("edits")), cut(F.col("i") + 1, F.col("size"), F.col("edits"))))

    # As the longer name: the parts where such a piece can have moved to.
    long = names.where(length >= share).select("place", F.col("id").alias("b"), F.col("name").alias("long"), allowed(share).alias("edits"))
    long = long.withColumn("size", F.explode(F.sequence(F.length("long") - F.col("edits"), F.length("long"))))
    long = long.withColumn("i", F.explode(F.sequence(F.lit(0), F.col("edits"))))
    begin, end = (cut(F.col("i") + k, F.col("size"), F.col("edits")) for k in (0, 1))
    grown, after = F.length("long") - F.col("size"), F.col("edits") - F.col("i")
    first = F.greatest(begin - F.col("i"), begin + grown - after, F.lit(0))
    last = F.least(begin + F.col("i"), begin + grown + after, F.length("long") - (end - begin))
    long = long.withColumn("piece", F.explode(F.when(first <= last, F.transform(F.sequence(first, last), lambda start: part(F.col("long"), start, start + end - begin)))))

    pairs = short.join(long, ["place", "size", "edits", "i", "piece"]).where("a <> b").select("a", "b", "short", "long").distinct()
    return pairs.where(F.levenshtein("short", "long") * share <= F.length("long")).select("a", "b")


def duplicate_groups(breweries: DataFrame, beers: DataFrame) -> DataFrame:
    """``id, keep_id, live_beers`` for every live brewery that has a similarly named one in the same place.

    Similar entries form a group, also through others.  Kept is the one with the most live beers, on ties the lowest id.
    """
    live = once_per_key(breweries.where("deleted_at is null and name is not null and location is not null"))
    live = live.select("id", plain(F.col("location")).alias("place"), plain(F.col("name")).alias("name"))
    names = stored(live.groupBy("place", "name").agg(F.min("id").alias("first")), "brewery-names")
    joined = connected_components(similar_names(names.select(F.col("first").alias("id"), "place", "name")))
    groups = names.join(joined, F.col("first") == F.col("node"), "left").select("place", "name", F.coalesce("component", "first").alias("group"))
    stock = once_per_key(beers.where("deleted_at is null").select("id", "brewery_id")).groupBy(F.col("brewery_id").alias("id")).agg(F.count("*").alias("live_beers"))
    members = live.join(groups, ["place", "name"]).join(stock, "id", "left").select("id", "group", F.coalesce("live_beers", F.lit(0)).cast("long").alias("live_beers"))
    kept = members.groupBy("group").agg(F.min(F.struct(-F.col("live_beers"), "id")).alias("best"), F.count("*").alias("n")).where("n > 1")
    return members.join(kept, "group").select("id", F.col("best.id").alias("keep_id"), "live_beers")


def duplicate_breweries(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of live breweries that seem to be one, with the entry of each that should stay."""
    c = model.load(spark, folder, ["breweries", "beers"])
    return duplicate_groups(c["breweries"], c["beers"])


DUPLICATE_BREWERIES_SQL = r"""
WITH RECURSIVE entries AS (
  SELECT DISTINCT id, trim(regexp_replace(lower(name), '[\s\p{Z}\x{85}\x0B]+', ' ', 'g')) AS name,
         trim(regexp_replace(lower(location), '[\s\p{Z}\x{85}\x0B]+', ' ', 'g')) AS place FROM breweries WHERE deleted_at IS NULL),
links AS (SELECT a.id AS a, b.id AS b FROM entries a JOIN entries b ON a.place = b.place AND a.id <> b.id
          AND 5 * levenshtein(a.name, b.name) <= greatest(length(a.name), length(b.name))),
reach AS (SELECT a, b FROM links UNION SELECT reach.a, links.b FROM reach JOIN links ON reach.b = links.a),
members AS (SELECT a AS id, least(a, min(b)) AS grp FROM reach GROUP BY a),
stock AS (SELECT brewery_id, count(DISTINCT id) AS n FROM beers WHERE deleted_at IS NULL GROUP BY 1)
SELECT id, first_value(id) OVER (PARTITION BY grp ORDER BY coalesce(n, 0) DESC, id), coalesce(n, 0) FROM members LEFT JOIN stock ON brewery_id = id
"""
