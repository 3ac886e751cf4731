"""Declared schemas of the catalogue tables and the typed loader.

Tables are never read with an inferred schema: each file's footer schema is
checked against the declaration before the scan, and a mismatch fails the job.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SCHEMAS: dict[str, str] = {
    "users": "id string, email string, role string, display_name string, profile_img_url string, "
    "present_location string, introduction string",
    "breweries": "id string, name string, location string, date_of_founding string, date_created timestamp, "
    "date_updated timestamp, author_id string, cover_image string, deleted_at timestamp",
    "beers": "id string, name string, brewery_id string, description string, ibu int, abv decimal(10,2), "
    "color string, author_id string, style string, date_created timestamp, date_updated timestamp, "
    "cover_image string, deleted_at timestamp",
    "beer_reviews": "id string, author_id string, beer_id string, review string, rating smallint, "
    "date_created timestamp, date_updated timestamp, deleted_at timestamp",
    "review_photos": "id string, user_id string, review_id string, date_created timestamp, date_updated timestamp, "
    "photo_url string, position int, deleted_at timestamp",
    "beers_favorites": "id string, user_id string, beer_id string, date_created timestamp",
    "breweries_favorites": "id string, user_id string, brewery_id string, date_created timestamp",
    "activity_log": "id string, user_id string, action string, entity_type string, entity_id string, "
    "metadata string, created_at timestamp_ntz",
    "api_requests": "request_id string, method string, url string, status int, started_at timestamp, "
    "finished_at timestamp, request_body string, response_body string, ip string",
    "change_requests": "seq bigint, actor_id string, op string, entity string, target_id string, "
    "submitted_at timestamp, "
    "beer struct<name:string,brewery_id:string,description:string,style:string,ibu:string,abv:string,"
    "color:string,deleteCoverImage:string>, "
    "brewery struct<name:string,location:string,date_of_founding:string,deleteCoverImage:string>, "
    "review struct<beer_id:string,review:string,rating:string,deleted:string>, "
    "signup struct<email:string,display_name:string>, "
    "favorite struct<table:string,target_id:string>, role string, "
    "uploads array<struct<originalname:string,mimetype:string,size:bigint>>",
}

# The eight tables of the catalogue proper; the request log and change queue
# are inputs to jobs but not part of the relational catalogue.
CATALOG_TABLES = (
    "users",
    "breweries",
    "beers",
    "beer_reviews",
    "review_photos",
    "beers_favorites",
    "breweries_favorites",
    "activity_log",
)

# Tables whose rows carry a soft-delete stamp.
SOFT_DELETE_TABLES = ("breweries", "beers", "beer_reviews", "review_photos")


def schema_of(name: str) -> T.StructType:
    return T._parse_datatype_string(SCHEMAS[name])


def _same_shape(found: T.DataType, declared: T.DataType) -> bool:
    if isinstance(declared, T.StructType):
        if not isinstance(found, T.StructType) or len(found.fields) != len(declared.fields):
            return False
        by_name = {f.name: f.dataType for f in found.fields}
        return all(f.name in by_name and _same_shape(by_name[f.name], f.dataType) for f in declared.fields)
    if isinstance(declared, T.ArrayType):
        return isinstance(found, T.ArrayType) and _same_shape(found.elementType, declared.elementType)
    return found == declared


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str, check: bool = True, every_file: bool = False) -> DataFrame:
    """Scan one table with its declared schema.

    With ``check`` the file schema (footer metadata only) must have exactly the
    declared columns and types, else ``ValueError``.  One part file stands for all,
    unless ``every_file`` is set: then tasks read all footers, and one file with another type or an unknown column
    fails the check.  A column that only some files lack reads as null.
    """
    declared = schema_of(name)
    path = table_path(folder, name)
    if check:
        try:
            found = spark.read.option("mergeSchema", every_file).parquet(path).schema
        except Py4JJavaError as error:
            if "CANNOT_MERGE_SCHEMAS" not in str(error):
                raise
            raise ValueError(f"{path}: the files' schemas differ") from error
        if not _same_shape(found, declared):
            raise ValueError(f"{path}: schema {found.simpleString()} differs from declared {declared.simpleString()}")
    return spark.read.schema(declared).parquet(path)


@dataclass
class Catalog:
    """The tables one job works on, all as lazy DataFrames."""

    tables: dict[str, DataFrame]

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name]

    def replace(self, **new: DataFrame) -> "Catalog":
        merged = dict(self.tables)
        merged.update(new)
        return Catalog(merged)


def load(spark: SparkSession, folder: str, names=None, check: bool = True) -> Catalog:
    names = names or (CATALOG_TABLES + ("api_requests", "change_requests"))
    return Catalog({n: read_table(spark, folder, n, check) for n in names})
