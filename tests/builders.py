"""Small hand-built catalogues for change-operator tests (all rows made up for the tests)."""

from __future__ import annotations

import datetime as dt
import decimal

from taplist import model

T0 = dt.datetime(2024, 1, 1)
NOW = dt.datetime(2026, 7, 1, 12, 0, 0)


def uid(n: int) -> str:
    """A made-up UUID v4 shaped id."""
    return f"00000000-0000-4000-8000-{n:012d}"


ADMIN, ALICE, BOB, CAROL = uid(1), uid(2), uid(3), uid(4)
BREWERY, BREWERY2 = uid(10), uid(11)
BEER, BEER2, BEER_DEAD = uid(20), uid(21), uid(22)
REVIEW, REVIEW2 = uid(30), uid(31)


def _rows(name, rows):
    schema = model.schema_of(name)
    full = [{f.name: r.get(f.name) for f in schema.fields} for r in rows]
    return full, schema


def catalog(spark, changes=(), **overrides) -> model.Catalog:
    base = {
        "users": [
            dict(id=ADMIN, email="admin@x.io", role="admin", display_name="admin1"),
            dict(id=ALICE, email="alice@x.io", role="basic", display_name="alice"),
            dict(id=BOB, email="bob@x.io", role="basic", display_name="bobby"),
            dict(id=CAROL, email="carol@x.io", role="basic", display_name="carol"),
        ],
        "breweries": [
            dict(id=BREWERY, name="North", location="Oslo", date_of_founding="1990", author_id=ALICE,
                 date_created=T0, date_updated=T0, cover_image="/uploads/n.webp"),
            dict(id=BREWERY2, name="South", location="Rome", date_of_founding="1991", author_id=BOB,
                 date_created=T0, date_updated=T0, deleted_at=T0),
        ],
        "beers": [
            dict(id=BEER, name="Pale", brewery_id=BREWERY, author_id=ALICE, abv=decimal.Decimal("50.00"), ibu=20, date_created=T0,
                 date_updated=T0, cover_image="/uploads/b.webp"),
            dict(id=BEER2, name="Dark", brewery_id=BREWERY, author_id=BOB, date_created=T0, date_updated=T0),
            dict(id=BEER_DEAD, name="Gone", brewery_id=BREWERY2, author_id=BOB, date_created=T0, date_updated=T0,
                 deleted_at=T0),
        ],
        "beer_reviews": [
            dict(id=REVIEW, author_id=ALICE, beer_id=BEER, review="nice and crisp", rating=4, date_created=T0,
                 date_updated=T0),
            dict(id=REVIEW2, author_id=BOB, beer_id=BEER2, review="too dark for me", rating=2, date_created=T0,
                 date_updated=T0, deleted_at=T0),
        ],
        "review_photos": [
            dict(id=uid(40), user_id=ALICE, review_id=REVIEW, position=0, photo_url="/uploads/r-0.webp",
                 date_created=T0, date_updated=T0),
            dict(id=uid(41), user_id=ALICE, review_id=REVIEW, position=2, photo_url="/uploads/r-2.webp",
                 date_created=T0, date_updated=T0, deleted_at=T0),
        ],
        "beers_favorites": [dict(id=uid(50), user_id=CAROL, beer_id=BEER, date_created=T0)],
        "breweries_favorites": [dict(id=uid(51), user_id=CAROL, brewery_id=BREWERY, date_created=T0)],
        "activity_log": [dict(id=uid(60), user_id=ALICE, action="beer_created", created_at=T0)],
        "api_requests": [],
        "change_requests": list(changes),
    }
    base.update(overrides)
    tables = {}
    for name, rows in base.items():
        full, schema = _rows(name, rows)
        tables[name] = spark.createDataFrame(full, schema)
    return model.Catalog(tables)


def change(seq, op, entity, actor=ALICE, **kw):
    row = dict(seq=seq, actor_id=actor, op=op, entity=entity, submitted_at=T0)
    row.update(kw)
    return row


def upload(name="a.jpg", mimetype="image/jpeg", size=1000):
    return {"originalname": name, "mimetype": mimetype, "size": size}


def write_folder(c: model.Catalog, folder: str) -> str:
    """Write a hand-built catalogue as one Parquet table per name, the layout the jobs read."""
    import os

    for name, df in c.tables.items():
        df.coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def review(n, author, beer, rating, deleted=None, created=None, text="a fine review text"):
    return dict(id=uid(n), author_id=author, beer_id=beer, review=text, rating=rating,
                date_created=created or T0, date_updated=created or T0, deleted_at=deleted)
