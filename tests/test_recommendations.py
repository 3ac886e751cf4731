import random

import numpy as np
import pytest

from taplist.plans import recommendations as rec
from tests.builders import catalog, review, uid
from tests.oracle import sql_rows


@pytest.mark.parametrize("folder, weight", [("sf001", 10.0), ("odd", 0.5)])
def test_fair_scores_equal_a_direct_solution(spark, request, folder, weight):
    path = request.getfixturevalue(folder)
    rows = sql_rows(path, """SELECT beer_id, author_id, rating FROM (SELECT DISTINCT id, beer_id, author_id, rating FROM beer_reviews
                             WHERE deleted_at IS NULL AND author_id IS NOT NULL) WHERE beer_id IN (SELECT id FROM beers WHERE deleted_at IS NULL)""")
    beers, authors = ({key: i for i, key in enumerate(sorted({r[k] for r in rows}))} for k in (0, 1))
    mean = np.mean([r[2] for r in rows])
    design = np.zeros((len(rows), len(beers) + len(authors)))
    for i, (beer, author, _) in enumerate(rows):
        design[i, beers[beer]] = design[i, len(beers) + authors[author]] = 1
    exact = np.linalg.solve(design.T @ design + weight * np.eye(design.shape[1]), design.T @ np.array([r[2] - mean for r in rows]))
    got = rec.best_beers(spark, path, weight).orderBy("rank").collect()
    assert {r.beer_id for r in got} == set(beers)
    assert max(abs(r.score - mean - exact[beers[r.beer_id]]) for r in got) < 1e-5
    assert [r.rank for r in got] == list(range(1, len(got) + 1)) and got == sorted(got, key=lambda r: (-r.score, r.beer_id))
    assert sum(r.reviews for r in got) == len(rows)


def test_fair_scores_of_nothing(spark):
    assert rec.fair_scores(spark.createDataFrame([], "beer_id string, author_id string, rating smallint")).isEmpty()
    with pytest.raises(ValueError):
        rec.fair_scores(spark.createDataFrame([], "beer_id string, author_id string, rating smallint"), weight=0)


def _made_up_tastes(seed=3):
    """Two camps of made-up users who favour the beers of one brewery each, and one beer that everybody favours."""
    rng = random.Random(seed)
    beers = [dict(id=uid(100 + b), name=f"b{b}", brewery_id=uid(10 + b % 2), style=("Stout", " stout", None)[b % 3]) for b in range(40)]
    users = [dict(id=uid(200 + u), email=f"u{u}@x.io", role="basic", display_name=f"u{u}") for u in range(30)]
    favorites = [(u, b) for u in range(30) for b in {0, *rng.sample(range(u % 2, 40, 2), 8), rng.randrange(40)}]
    reviews = [review(1000 + i, uid(200 + rng.randrange(30)), uid(100 + rng.randrange(40)), rng.randint(1, 5)) for i in range(60)]
    return users, beers, favorites, reviews


def _tables(spark, users, beers, favorites, reviews):
    rows = [dict(id=uid(5000 + i), user_id=uid(200 + u), beer_id=uid(100 + b)) for i, (u, b) in enumerate(favorites)]
    c = catalog(spark, users=users, beers=beers, beer_reviews=reviews, beers_favorites=rows)
    return c["users"], c["beers"], c["beer_reviews"], c["beers_favorites"]


def test_recommendations_equal_scoring_every_beer(spark):
    users, beers, favorites, reviews = _made_up_tastes()
    beers[7]["deleted_at"], beers[9]["author_id"] = reviews[0]["date_created"], users[0]["id"]
    favorites = sorted(set(favorites) | {(1, b) for b in range(36)})  # one user knows nearly everything
    users.append(dict(id=uid(299), email="new@x.io", role="basic", display_name="new"))
    got = {}
    for r in sorted(rec.recommend(*_tables(spark, users, beers, favorites, reviews), most=5).collect(), key=lambda r: r.rank):
        got.setdefault(r.user_id, []).append((r.beer_id, r.score))

    liking = {}
    for r in reviews:
        liking[r["author_id"], r["beer_id"]] = max((r["rating"] - 3) / 2, liking.get((r["author_id"], r["beer_id"]), -1))
    liking.update({(uid(200 + u), uid(100 + b)): 1.0 for u, b in favorites})
    live = {b["id"]: [b["brewery_id"], b["style"] and b["style"].strip().lower()] for b in beers if "deleted_at" not in b}
    appeal = {b: sum(v for (_, x), v in liking.items() if x == b) / (sum(x == b for _, x in liking) + rec.DOUBT) for b in live}

    def taste(user, shelf):
        surplus = [v - appeal[b] for (u, b), v in liking.items() if u == user and b in live and shelf in live[b]]
        return sum(surplus) / (len(surplus) + rec.DOUBT)

    for user in (u["id"] for u in users):
        unknown = [b for b in live if (user, b) not in liking and not (b == beers[9]["id"] and user == users[0]["id"])]
        scores = {b: round(appeal[b] + max(0, *(taste(user, shelf) for shelf in live[b] if shelf)), 5) for b in unknown}
        assert [round(s, 5) for _, s in got.get(user, [])] == pytest.approx(sorted(scores.values(), reverse=True)[:5], abs=2e-5)
        assert all(scores[b] == pytest.approx(s, abs=2e-5) for b, s in got.get(user, []))


def test_recommendations_beat_the_most_popular_beers_on_held_out_favourites(spark):
    users, beers, favorites, reviews = _made_up_tastes()
    rng = random.Random(1)
    hidden = {(u, rng.choice([b for x, b in favorites if x == u and b > 0])) for u in range(30)}
    shown = [f for f in favorites if f not in hidden]
    own = {(r.user_id, r.beer_id) for r in rec.recommend(*_tables(spark, users, beers, shown, reviews)).collect()}
    known = {(uid(200 + u), uid(100 + b)) for u, b in shown} | {(r["author_id"], r["beer_id"]) for r in reviews}
    count = lambda b: sum(x == b for _, x in shown)
    popular = {(uid(200 + u), uid(100 + b)) for u in range(30)
               for b in [b for b in sorted(range(40), key=count, reverse=True) if (uid(200 + u), uid(100 + b)) not in known][:10]}
    wanted = {(uid(200 + u), uid(100 + b)) for u, b in hidden} - known
    assert len(wanted & own) > len(wanted & popular)
