import datetime as dt

import pytest
from pyspark.sql import functions as F

from taplist.plans import search
from tests.builders import BEER, catalog, write_folder
from tests.oracle import assert_matches, normalise


def asked(*urls):
    return [dict(request_id=str(i), method="GET", url=url, status=200, started_at=dt.datetime(2026, 6, 1), ip="1.1.1.1") for i, url in enumerate(urls)]


def test_searches_are_decoded_and_distinct(spark):
    c = catalog(spark, api_requests=asked("/search?q=pale+ale", "/search?limit=1&q=pale%20ale#top", "/search?q=", "/search?q=a&q=b", "/search?x=1", "/beers?q=no", "/search",
                                          "/search?q=%C3%A9%25", "/search?q=%zz"))
    assert {r.query for r in search.searches(c["api_requests"]).collect()} == {"pale ale", "", "é%"}


def test_the_pieces_of_all_texts_are_never_broadcast(spark):
    c = catalog(spark, api_requests=asked("/search?q=pale"))
    found = search.keyword_matches(search.searched_rows(c["breweries"], c["beers"]), search.searches(c["api_requests"]))
    assert "Generate" not in found._jdf.queryExecution().executedPlan().toString()
    assert [r.id for r in found.collect()] == [BEER]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_full_text_search_matches_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_matches(search.full_text_search(spark, path), path, search.FULL_TEXT_SEARCH_SQL)


def test_full_text_search_needs_every_word_and_ignores_case(spark, scratch):
    c = catalog(spark, api_requests=asked("/search?q=CRISP+nice", "/search?q=crisp+dark", "/search?q=%21", "/search?q=pale"))
    index = f"{scratch}/index"
    rows = search.full_text_search(spark, write_folder(c, f"{scratch}/tables"), index).collect()
    assert [(r.query, r.rank, r.table_name) for r in rows if r.query != "pale"] == [("CRISP nice", 1, "beer_reviews")]
    assert [r.id for r in rows if r.query == "pale"] == [BEER]
    assert {"term", "id", "times"} <= set(spark.read.parquet(f"{index}/postings").columns)


def test_the_index_keeps_all_words_of_a_document_in_one_file(spark, scratch):
    documents = spark.range(60).selectExpr("'beers' table_name", "cast(id as string) id", "flatten(array_repeat(array('b', 'a', 'b', 'c'), cast(id % 3 as int))) terms").repartition(3)
    search.write_term_index(documents, scratch)
    postings = spark.read.parquet(f"{scratch}/postings")
    files = postings.withColumn("file", F.input_file_name()).groupBy("id").agg(F.countDistinct("file").alias("files"))
    assert len(postings.inputFiles()) == 3 and files.where("files > 1").isEmpty()
    got = {tuple(r) for r in postings.where("id in ('0', '4', '5')").select("id", "size", "term", "times").collect()}
    assert got == {("4", 4, "a", 1), ("4", 4, "b", 2), ("4", 4, "c", 1), ("5", 8, "a", 2), ("5", 8, "b", 4), ("5", 8, "c", 2)}
