import random

import pytest

from taplist.plans import duplicates
from tests.builders import T0, catalog, uid
from tests.oracle import assert_matches


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_duplicates_match_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_matches(duplicates.duplicate_breweries(spark, path), path, duplicates.DUPLICATE_BREWERIES_SQL)


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, before[j] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_every_similar_pair_is_found(spark):
    rng, names = random.Random(5), {"", "a", "abcd", "abcde"}
    while len(names) < 260:  # made-up names, most of them edited copies of others
        name = list(rng.choice(sorted(names))) if rng.random() < 0.8 else rng.choices("abcé🍺", k=rng.randrange(30))
        for _ in range(rng.randrange(1, 6)):
            at = rng.randrange(len(name) + 1)
            name[at : at + rng.randrange(2)] = rng.choices("abcé🍺", k=rng.randrange(2))
        names.add("".join(name))
    names = sorted(names)
    rows = spark.createDataFrame([(f"{i}", "here", n) for i, n in enumerate(names)], "id string, place string, name string")
    got = {frozenset((int(r.a), int(r.b))) for r in duplicates.similar_names(rows).collect()}
    want = {frozenset((i, j)) for i, a in enumerate(names) for j, b in enumerate(names[:i]) if 5 * _distance(a, b) <= max(len(a), len(b))}
    assert want and got == want


def test_case_and_white_space_do_not_matter(spark):
    def brewery(n, name, place="Oslo", **more):
        return dict(id=uid(n), name=name, location=place, date_created=T0, **more)

    c = catalog(spark, breweries=[brewery(10, "Fjord Brewing"), brewery(11, "　fjord \t BREWING "), brewery(12, "Fjörd Brewings"), brewery(13, "Fjord Brewing", "Rome"),
                                  brewery(14, "Fjord Brewing", deleted_at=T0), brewery(15, None), brewery(16, None)],
                beers=[dict(id=uid(20), name="x", brewery_id=uid(11)), dict(id=uid(21), name="y", brewery_id=uid(12), deleted_at=T0)])
    got = {tuple(r) for r in duplicates.duplicate_groups(c["breweries"], c["beers"]).collect()}
    assert got == {(uid(10), uid(11), 0), (uid(11), uid(11), 1), (uid(12), uid(11), 0)}
