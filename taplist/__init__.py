"""taplist: Spark jobs over a craft-beer review catalogue.

The catalogue holds producers (breweries), their beers, user reviews with
photos, favourites, an audit trail, a request log and a queue of requested
changes.  Every job here is a function from DataFrames to DataFrames built on
Spark's public DataFrame, SQL and Structured Streaming APIs.
"""

__all__ = ["model", "session"]
