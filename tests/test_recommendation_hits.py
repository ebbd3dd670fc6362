import datetime

import numpy as np
import pytest

from ridgeline.plans import films

SCHEMA = "user_id long, film_id long, rating int, rated_on date"


def popular_by_hand(rows, k):
    """Users tested, hits and sum of inverse ranks, by listing every user's candidates."""
    by_user = {}
    for u, f, r, d in rows:
        by_user.setdefault(u, []).append((d, -f, r))
    tests = {}
    for u, given in by_user.items():
        liked = [x for x in given if x[2] >= 4]
        if liked and len({f for _, f, _ in given}) > 1:
            tests[u] = -max(liked)[1]
    rest = [(u, f) for u, f, *_ in rows if tests.get(u) != f]
    counts = {}
    for _, f in rest:
        counts[f] = counts.get(f, 0) + 1
    order = sorted(counts, key=lambda f: (-counts[f], f))
    hits, inverse = 0, 0.0
    for u, wanted in tests.items():
        seen = {f for v, f in rest if v == u}
        best = [f for f in order if f not in seen][:k]
        if wanted in best:
            hits += 1
            inverse += 1 / (best.index(wanted) + 1)
    return len(tests), hits, inverse


def made_up_ratings(users=120, films_each=20, seed=3):
    """Three groups of users, each fond of its own films; a few films that everyone rates low; repeated ratings."""
    rng = np.random.default_rng(seed)
    day = datetime.date(2005, 1, 1)
    rows = []
    for u in range(users):
        own = 100 * (u % 3) + rng.choice(films_each, 10, replace=False)
        rows += [(u, int(f), int(rng.integers(4, 6)), day + datetime.timedelta(int(rng.integers(0, 40)))) for f in own]
        rows += [(u, 1000 + int(f), int(rng.integers(1, 3)), day) for f in rng.choice(12, 8, replace=False)]
    return rows + rows[:25] + [(900, 5, 5, day), (901, 6, 2, day), (901, 7, 3, day), (902, 12345, 5, day), (902, 3, 1, day)]


def test_popular_is_exact_and_learned_finds_groups(spark):
    rows = made_up_ratings()
    found = {r["method"]: r for r in films.recommendation_hits(spark.createDataFrame(rows, SCHEMA), 5).collect()}
    users, hits, inverse = popular_by_hand(rows, 5)
    popular, learned = found["popular"], found["learned"]
    assert (popular["users"], popular["hits"]) == (users, hits) and learned["users"] == users
    assert popular["mean_reciprocal_rank"] == pytest.approx(inverse / users)
    assert learned["hit_rate"] > popular["hit_rate"] + 0.1


def test_given_ratings(spark, small_dir):
    r = films.ratings(spark, small_dir)
    users, hits, inverse = popular_by_hand([tuple(x) for x in r.select("user_id", "film_id", "rating", "rated_on").collect()], 10)
    popular = films.film_recommendation_evaluation(spark, small_dir).where("method = 'popular'").first()
    assert (popular["users"], popular["hits"]) == (users, hits)
    assert popular["mean_reciprocal_rank"] == pytest.approx(inverse / users)


def test_nobody_to_test(spark):
    found = films.recommendation_hits(spark.createDataFrame([], SCHEMA)).collect()
    assert [(r["users"], r["hits"], r["hit_rate"]) for r in found] == [(0, 0, None)] * 2
