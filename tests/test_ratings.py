"""Period-by-period ratings against a plain Python replay of the same rule."""

import datetime as dt

from fightlake.plans import ratings as plan
from fightlake.plans.ratings import START, fighter_ratings


def replay(fights, k=32.0):
    ratings, counts = {}, {}
    for year in sorted({d.year for d, *_ in fights}):
        before = dict(ratings)
        delta = {}
        for d, a, b, s in fights:
            if d.year != year:
                continue
            ra, rb = before.get(a, START), before.get(b, START)
            da = k * (s - 1 / (1 + 10 ** ((rb - ra) / 400)))
            delta[a] = delta.get(a, 0.0) + da
            delta[b] = delta.get(b, 0.0) - da
            counts[a] = counts.get(a, 0) + 1
            counts[b] = counts.get(b, 0) + 1
        for n, x in delta.items():
            ratings[n] = before.get(n, START) + x
    return ratings, counts


def test_ratings_match_python_replay(spark):
    # Made-up results for the test.
    raw = [
        ("/f/1", dt.datetime(2020, 1, 5), "Ana", "Bo", "W", "L"),
        ("/f/2", dt.datetime(2020, 6, 5), "Bo", "Cy", "W", "L"),
        ("/f/3", dt.datetime(2021, 2, 1), "Cy", "Ana", "D", "D"),
        ("/f/4", dt.datetime(2021, 3, 1), "Ana", "Bo", "L", "W"),
        ("/f/4#top", dt.datetime(2021, 3, 1), "Ana", "Bo", "L", "W"),
        ("/f/5", dt.datetime(2022, 3, 1), " Dee ", "Cy", "NC", "NC"),
        ("/f/6", dt.datetime(2022, 4, 1), "Dee", "Ana", "W", "L"),
    ]
    df = spark.createDataFrame(
        raw, "fight_link string, date timestamp_ntz, name_1 string, name_2 string, win_loss_1 string, win_loss_2 string"
    )
    got = {r.name: (round(r.rating, 6), r.fights) for r in fighter_ratings(df).collect()}
    score = {"W": 1.0, "D": 0.5, "L": 0.0}
    fights = [(d, a.strip(), b.strip(), score[w]) for link, d, a, b, w, _ in raw if w in score and "#" not in link]
    ratings, counts = replay(fights)
    assert got == {n: (round(ratings[n], 6), counts[n]) for n in ratings}


def test_ratings_are_not_broadcast(spark, monkeypatch):
    # Made-up results for the test.
    plans, keep = [], plan.materialize
    monkeypatch.setattr(plan, "materialize", lambda df, name: plans.append(df._jdf.queryExecution().toString()) or keep(df, name))
    rows = [(f"/f/{year}", dt.datetime(year, 1, 5), "Ana", "Bo", "W", "L") for year in (2020, 2021)]
    columns = "fight_link string, date timestamp_ntz, name_1 string, name_2 string, win_loss_1 string, win_loss_2 string"
    assert fighter_ratings(spark.createDataFrame(rows, columns)).count() == 2
    assert len(plans) == 2 and not any("Broadcast" in text for text in plans)
