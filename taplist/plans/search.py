"""Answer all searches of the request log at once: by keyword patterns, and by the relevance of whole words."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taplist import model
from taplist.functions.expressions import search_text_decimal
from taplist.operators.paging import rank_rows
from taplist.operators.relational import once_per_key
from taplist.plans.breweries import brewery_search_columns
from taplist.session import scratch_dir, stored

PIECE_LENGTH = 3
SATURATION, LENGTH_WEIGHT = 1.2, 0.75  # how soon repeats of a word stop counting, and how much long texts are marked down
MOST_RELEVANT = 10


def searches(requests: DataFrame) -> DataFrame:
    """``query``: every distinct search that clients sent, form-decoded.

    A search is the only ``q`` parameter of a GET request to /search.  Values that cannot be decoded are none.
    """
    asked = requests.where("method = 'GET' and substring_index(split_part(url, '#', 1), '?', 1) = '/search'")
    parameters = F.split(F.regexp_extract("url", r"^[^?#]*\?([^#]*)", 1), "&")
    values = F.filter(parameters, lambda p: F.substring_index(p, "=", 1) == "q")
    asked = asked.select(F.when(F.size(values) == 1, F.try_url_decode(F.regexp_replace(F.try_element_at(values, F.lit(1)), "^q=?", ""))).alias("query"))
    return asked.dropna().distinct()


# ---------------------------------------------------------------- keyword patterns


def _pieces(text: Column) -> Column:
    """All distinct runs of one to ``PIECE_LENGTH`` characters of a text."""
    def runs(n: int) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.length(text) - n + 1, F.lit(1)))
        return F.transform(starts, lambda start: F.substring(text, start, F.lit(n)))

    return F.array_distinct(F.concat(*map(runs, range(1, PIECE_LENGTH + 1))))


def searched_rows(breweries: DataFrame, beers: DataFrame) -> DataFrame:
    """``type, id, name, fields``: breweries and beers with the lower-case texts that a keyword search looks at."""
    beer_fields = [F.col("name"), F.col("description"), F.col("ibu").cast("string"), search_text_decimal("abv"), F.col("color")]
    parts = []
    for kind, table, fields in (("brewery", breweries, brewery_search_columns()), ("beer", beers, beer_fields)):
        parts.append(table.select(F.lit(kind).alias("type"), "id", "name", F.array_compact(F.array(*map(F.lower, fields))).alias("fields")))
    return parts[0].unionByName(parts[1])


def keyword_matches(rows: DataFrame, queries: DataFrame) -> DataFrame:
    """``query, type, id, name`` for every search and row that holds it, ignoring case; % stands for any run and _ for any character.

    Rows are indexed by the short pieces of their texts.  Each search meets only the rows that hold
    its rarest piece, and these are then compared exactly.  Searches without a single plain character have no
    piece and are compared with all rows; of such searches, all but a few find nearly all rows anyway.

    A row has hundreds of pieces, so they are cut down to those that searches name where the rows are scanned, and never broadcast:
    a semi join can only send its other side.
    """
    held = F.array_distinct(F.concat(F.flatten(F.transform("fields", _pieces)), F.array(F.lit(""))))
    texts = rows.select("type", "id", F.explode(held).alias("piece"))
    plain = F.filter(F.split(F.lower("query"), "[%_]"), lambda part: F.length(part) > 0)
    longest = F.flatten(F.transform(plain, _pieces))
    best = F.filter(longest, lambda p: F.length(p) == F.array_max(F.transform(longest, F.length)))
    wanted = queries.select("query", F.explode(F.when(F.size(longest) > 0, F.array_distinct(best)).otherwise(F.array(F.lit("")))).alias("piece"))
    wanted = stored(wanted, "search-pieces")
    sizes = texts.join(wanted.select("piece").distinct(), "piece", "left_semi").groupBy("piece").agg(F.count("*").alias("rows"))
    rarest = wanted.join(sizes, "piece", "left").groupBy("query").agg(F.min(F.struct(F.coalesce("rows", F.lit(0)).alias("rows"), "piece")).alias("rarest"))
    rarest = stored(rarest.select("query", F.col("rarest.piece").alias("piece")), "rarest-pieces")
    holders = stored(texts.join(rarest.select("piece").distinct(), "piece", "left_semi"), "piece-holders")
    candidates = holders.join(rarest, "piece").join(rows, ["type", "id"])
    text = F.lower("query")
    pattern = F.concat(F.lit("%"), F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("%"))
    candidates = candidates.withColumns({"text": text, "pattern": F.when(text.rlike("[%_]"), pattern)})
    holds = F.exists("fields", lambda field: F.when(F.col("pattern").isNull(), F.contains(field, F.col("text"))).otherwise(F.like(field, F.col("pattern"))))
    return candidates.where(holds).select("query", "type", "id", "name")


def answer_keyword_searches(spark: SparkSession, folder: str) -> DataFrame:
    """Every keyword search of the request log with all breweries and beers that it finds, deleted ones included, ranked by name."""
    c = model.load(spark, folder, ["breweries", "beers", "api_requests"])
    found = keyword_matches(searched_rows(c["breweries"], c["beers"]), searches(c["api_requests"]))
    ranked = rank_rows(found, [F.col(name) for name in ("query", "name", "id", "type")], "place", None)
    totals = ranked.groupBy("query").agg(F.min("place").alias("first"), F.count("*").alias("total"))
    return ranked.join(totals, "query").select("query", "type", "id", "name", (F.col("place") - F.col("first") + 1).alias("rank"), "total")


# ---------------------------------------------------------------- words by relevance


def terms(*texts: Column) -> Column:
    """The lower-case words of the texts: unbroken runs of letters, marks and numbers of any script."""
    text = F.translate(F.lower(F.concat_ws("\n", *texts)), "ς", "σ")  # both are the small form of one letter
    return F.regexp_extract_all(text, F.lit(r"[\p{L}\p{M}\p{N}]+"), F.lit(0))


def searchable_documents(breweries: DataFrame, beers: DataFrame, reviews: DataFrame) -> DataFrame:
    """``table_name, id, terms`` of all live breweries, beers and reviews; reviews of deleted beers are left out."""
    live = [df.where("deleted_at is null") for df in (breweries, beers, reviews)]
    deleted = beers.where("deleted_at is not null").select(F.col("id").alias("beer_id"))
    kept = once_per_key(live[2].select("id", "beer_id", "review")).join(deleted, "beer_id", "left_anti")
    return reduce(DataFrame.unionByName, [
        live[0].select(F.lit("breweries").alias("table_name"), "id", terms(F.col("name"), F.col("location")).alias("terms")),
        live[1].select(F.lit("beers").alias("table_name"), "id", terms(*map(F.col, ("name", "description", "style", "color"))).alias("terms")),
        kept.select(F.lit("beer_reviews").alias("table_name"), "id", terms(F.col("review")).alias("terms")),
    ])


def write_term_index(documents: DataFrame, target: str) -> None:
    """Write two tables under ``target``: ``postings`` (one row per word and document, sorted by word in each file) and ``totals``.

    Repeats are counted within each document, where equal words stand together once sorted, so no posting is shuffled.
    """
    sized = documents.select("table_name", "id", F.size("terms").cast("long").alias("size"), F.array_sort("terms").alias("words"))
    sized.agg(F.count("*").alias("documents"), F.avg("size").alias("mean_size")).write.parquet(f"{target}/totals")
    word = lambda i: F.get("words", i)
    firsts = F.filter(F.sequence(F.lit(0), F.size("words") - 1), lambda i: (i == 0) | (word(i) != word(i - 1)))
    counted = F.transform("firsts", lambda i, k: F.struct(word(i).alias("term"), (F.coalesce(F.get("firsts", k + 1), F.size("words")) - i).cast("long").alias("times")))
    words = sized.where("size > 0").withColumn("firsts", firsts).select("table_name", "id", "size", F.explode(counted).alias("word"))
    words.select("word.term", "table_name", "id", "size", "word.times").sortWithinPartitions("term").write.parquet(f"{target}/postings")


def relevant_documents(spark: SparkSession, index: str, queries: DataFrame, most: int = MOST_RELEVANT) -> DataFrame:
    """The ``most`` most relevant documents that hold every word of a query.

    Rare words weigh more, and repeats in short texts more than in long ones.
    The searched words are stored first: the planner then knows that they are few and sends them to the index, not the index to them.
    """
    wanted = queries.select("query", F.array_distinct(terms(F.col("query"))).alias("terms")).where(F.size("terms") > 0)
    wanted = stored(wanted.select("query", F.size("terms").alias("needed"), F.explode("terms").alias("term")), "searched-words")
    postings = spark.read.parquet(f"{index}/postings")
    holders = postings.join(wanted.select("term").distinct(), "term", "left_semi").groupBy("term").agg(F.count("*").alias("n"))
    wanted = stored(wanted.join(holders, "term"), "word-holders")
    totals = spark.read.parquet(f"{index}/totals").first()
    rarity = F.log(1 + (F.lit(totals["documents"]) - F.col("n") + 0.5) / (F.col("n") + 0.5))
    size = 1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("size") / F.lit(totals["mean_size"] or 1.0)
    share = rarity * (SATURATION + 1) * F.col("times") / (F.col("times") + SATURATION * size)

    def shares(words: DataFrame) -> DataFrame:
        return postings.join(words, "term").select("query", "needed", "table_name", "id", share.alias("score"))

    several = shares(wanted.where("needed > 1")).groupBy("query", "needed", "table_name", "id").agg(F.count("*").alias("held"), F.sum("score").alias("score"))
    scored = shares(wanted.where("needed = 1")).drop("needed").unionByName(several.where("held = needed").drop("needed", "held"))  # one word needs no sum
    scored = scored.withColumn("score", F.round("score", 6))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "table_name", "id")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return ranked.select("query", F.col("rank").cast("long").alias("rank"), "table_name", "id", "score")


def full_text_search(spark: SparkSession, folder: str, index: str | None = None) -> DataFrame:
    """The ten most relevant live entries for every search of the request log, from a word index that this run writes to ``index``."""
    c = model.load(spark, folder, ["breweries", "beers", "beer_reviews", "api_requests"])
    index = index or scratch_dir(spark, "term-index")
    write_term_index(searchable_documents(c["breweries"], c["beers"], c["beer_reviews"]), index)
    return relevant_documents(spark, index, searches(c["api_requests"]))


FULL_TEXT_SEARCH_SQL = r"""
WITH docs AS (
  SELECT 'breweries' AS table_name, id, concat_ws(' ', name, location) AS text FROM breweries WHERE deleted_at IS NULL
  UNION ALL SELECT 'beers', id, concat_ws(' ', name, description, style, color) FROM beers WHERE deleted_at IS NULL
  UNION ALL SELECT DISTINCT 'beer_reviews', id, review FROM beer_reviews
  WHERE deleted_at IS NULL AND (beer_id IS NULL OR beer_id NOT IN (SELECT id FROM beers WHERE deleted_at IS NOT NULL))),
sized AS (SELECT table_name, id, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS terms FROM docs),
stats AS (SELECT count(*) AS n, avg(len(terms)) AS mean FROM sized),
posts AS (SELECT table_name, id, len(terms) AS size, term, count(*) AS f FROM (SELECT *, unnest(terms) AS term FROM sized) GROUP BY ALL),
queries AS (SELECT DISTINCT url_decode(replace(regexp_extract(url, '[?&]q=([^&]*)', 1), '+', ' ')) AS query
            FROM api_requests WHERE method = 'GET' AND url LIKE '/search?%' AND regexp_matches(url, '[?&]q=')),
wanted AS (SELECT query, unnest(list_distinct(regexp_extract_all(lower(query), '[\p{L}\p{M}\p{N}]+'))) AS term FROM queries),
holders AS (SELECT term, count(*) AS h FROM posts GROUP BY term),
needs AS (SELECT query, count(*) AS needed FROM wanted GROUP BY query),
scores AS (SELECT query, table_name, id, round(sum(ln(1 + (n - h + 0.5) / (h + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * size / mean))), 6) AS score
  FROM wanted JOIN needs USING (query) JOIN posts USING (term) JOIN holders USING (term), stats
  GROUP BY query, needed, table_name, id HAVING count(*) = needed)
SELECT query, row_number() OVER (PARTITION BY query ORDER BY score DESC, table_name, id) AS rank, table_name, id, score
FROM scores QUALIFY rank <= 10
"""

ANSWER_KEYWORD_SEARCHES_SQL = """
WITH queries AS (SELECT DISTINCT url_decode(replace(regexp_extract(url, '[?&]q=([^&]*)', 1), '+', ' ')) AS query
                 FROM api_requests WHERE method = 'GET' AND url LIKE '/search?%' AND regexp_matches(url, '[?&]q=')),
found AS (SELECT query, 'beer' AS type, id, name FROM queries, beers
          WHERE concat_ws(chr(1), name, description, ibu::VARCHAR, regexp_replace(abv::VARCHAR, '[.]?0+$', ''), color) ILIKE '%' || query || '%'
          UNION ALL SELECT query, 'brewery', id, name FROM queries, breweries
          WHERE concat_ws(chr(1), name, location, date_of_founding) ILIKE '%' || query || '%')
SELECT query, type, id, name, row_number() OVER (PARTITION BY query ORDER BY name, id, type) AS rank, count(*) OVER (PARTITION BY query) AS total
FROM found
"""
