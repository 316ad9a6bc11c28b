"""Preparation, report and study jobs on made-up films whose results are written out by hand."""

import datetime as dt
import json
from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F
from reelstat.plans import catalogue, details, effects, exploration, extraction, preparation, reports, unrated
from reelstat.sources.tables import AUDIENCE_RATINGS_SCHEMA, DETAIL_REPLIES_SCHEMA, ENTITY_DUMP_SCHEMA


def claims(**values):
    return {p: [{"mainsnak": {"datavalue": {"value": v}}} for v in vs] for p, vs in values.items()}


def entity(qid, label=None, title=None, **values):
    labels = {"en": {"value": label}} if label else {}
    links = {"enwiki": {"title": title}} if title else {}
    return {"id": qid, "labels": labels, "sitelinks": links, "claims": claims(**values) or []}


def item(qid):
    return {"id": qid}


def day(text):
    return {"time": f"+{text}T00:00:00Z"}


def amount(n):
    return {"amount": f"+{n}", "unit": "http://x/entity/Q4917"}


# Made-up films. The first one repeats its genre so often that a genre held twice in all is a rare one.
ENTITIES = [
    entity("Q1", "One", "One", P31=[item("Q50")], P345=["tt1"], P1258=["m/one"], P136=[item("G1")] * 100, P161=[item("P1"), item("P2")],
           P57=[item("P1")], P577=[day("1969-12-31")], P2142=[amount(20)], P2130=[amount(10)]),
    entity("Q2", "Two", "Same", P31=[item("Q50")], P345=["tt2"], P1258=["m/two"], P136=[item("G2")] * 4 + [item("G9"), item("G1")],
           P495=[item("Q183")], P364=[item("Q150")], P577=[day("2000-02-29")], P2142=[amount(5)], P2130=[amount(10)]),
    entity("Q3", None, "Same", P345=["tt3"], P1258=["m/three"], P136=[item("G9")], P161=[item("P2")], P577=[day("2001-00-00")]),
    entity("Q4", "No date", "Four", P345=["tt4"], P1258=["m/two"], P136=[item("G1")], P161=[item("P2")]),
    entity("G1", "drama"), entity("G9", "rare"), entity("P1", "Ann"), entity("Q50", "film"),
]
NAN = float("nan")
RATINGS = [
    ("m/one", "tt1", 4.0, 80.0, 10.0, 7.0, 70.0),
    ("m/two", "tt2", 3.0, 60.0, 20.0, 5.0, 50.0),
    ("m/two", None, 2.0, 40.0, 20.0, NAN, 50.0),
    ("m/three", "tt9", 1.0, 20.0, 5.0, 3.0, 30.0),
    ("m/none", "tt8", 1.0, 20.0, 5.0, 3.0, 30.0),
]
NOW = dt.datetime(2020, 1, 1)
FOUND = {"Response": "True", "Genre": "Drama, War", "Plot": "p", "Awards": "Won 2 Oscars. Another 5 wins."}
REPLIES = [
    (1, "tt1", NOW, json.dumps(FOUND)),
    (2, "tt2", NOW, json.dumps(FOUND | {"Genre": "Drama", "Awards": None})),
    (3, "tt3", NOW, '{"Response": "False", "Error": "Error getting data."}'),
    (4, "tt4", NOW, '{"Response": "False", "Error": "Request limit reached!"}'),
]


@pytest.fixture(scope="module")
def films(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("films"))
    lines = ["["] + [json.dumps(e, separators=(",", ":")) + "," for e in ENTITIES] + ["]"]
    spark.createDataFrame(list(enumerate(lines)), ENTITY_DUMP_SCHEMA).write.parquet(f"{folder}/entity_dump.parquet")
    spark.createDataFrame(RATINGS, AUDIENCE_RATINGS_SCHEMA).write.parquet(f"{folder}/audience_ratings.parquet")
    spark.createDataFrame(REPLIES, DETAIL_REPLIES_SCHEMA).write.parquet(f"{folder}/detail_replies.parquet")
    return folder


def found(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


@pytest.fixture(scope="module")
def clean(spark, films):
    return preparation.clean_movies(spark, films)


def test_clean_movies_fills_derives_and_keeps_frequent_genres(clean):
    people = ("wikidata_id", "genre_label", "cast_member", "director", "country_of_origin", "original_language", "num_actors")
    two = ("Q2", ["G2", "drama"], ["QNULL"], ["QNULL"], "Q183", "Q150", 1)
    assert found(clean, *people) == [("Q1", ["drama"], ["P1", "P2"], ["P1"], "Q30", "Q1860", 2), two, two]
    numbers = ("wikidata_id", "audience_average", "critic_average", "oscars", "awards", "nominations", "year", "month", "day", "dayofweek")
    assert found(clean, *numbers) == [
        ("Q1", 4.0, 7.0, 2, 5, 0, 1969, 12, 31, 2),
        ("Q2", 2.0, None, 0, 0, 0, 2000, 2, 29, 1),
        ("Q2", 3.0, 5.0, 0, 0, 0, 2000, 2, 29, 1),
    ]


def test_genre_shares_count_every_occurrence(spark, films):
    got = found(preparation.genre_shares(spark, films), "genre", "genre_label", "occurrences", "frequent")
    assert got == [("G1", "drama", 102, True), ("G2", None, 8, True), ("G9", "rare", 3, False)]


def test_null_profile_in_order(spark, films):
    got = [(r["columns"], r["percent_nan"]) for r in preparation.null_profile(spark, films).collect()]
    assert [c for c, _ in got] == preparation.NULL_PROFILE_COLUMNS
    share = dict(got)
    assert share["cast_member"] == 50.0 and share["director"] == 75.0 and share["filming_location"] == 100.0
    assert share["critic_average"] == 25.0 and share["omdb_awards"] == 75.0 and share["genre"] == 0.0


def test_feature_table_codes_before_it_drops_rows(clean):
    rows = found(
        preparation.feature_rows(clean), "wikidata_id", "cast_member", "director", "country_of_origin", "original_language", "publication_date",
        "genre_flags",
    )
    assert rows == [
        ("Q1", 0, 0, 1, 1, -86400, {"G2": 0, "drama": 1}),
        ("Q2", 1, 1, 0, 0, 951782400, {"G2": 1, "drama": 1}),
    ]


def test_frequent_people_and_their_effects(spark, monkeypatch):
    monkeypatch.setattr(preparation, "MIN_PERSON_MOVIES", 2)
    rows = [(5.0, ["a", "b"]), (3.0, ["a", "a"]), (1.0, ["c", "d"]), (2.0, ["d"]), (9.0, ["e"])]
    table = spark.createDataFrame(
        [(f"Q{i}", f"T{i}", ["g"], people, people, rating) for i, (rating, people) in enumerate(rows)],
        "wikidata_id string, enwiki_title string, genre_label array<string>, cast_member array<string>, director array<string>, audience_average double",
    )
    counts = found(preparation.person_counts(table, "cast_member"), "cast_member", "movies", "frequent")
    assert counts == [("a", 2, True), ("b", 1, False), ("c", 1, False), ("d", 2, True), ("e", 1, False)]
    kept = found(preparation.frequent_people_rows(table, "director"), "wikidata_id", "director")
    assert kept == [("Q0", ["a"]), ("Q1", ["a"]), ("Q2", ["d"]), ("Q3", ["d"])]
    # The film of "e" has no frequent actor, so its 9.0 counts nowhere.
    for of, column in ((effects.actor_effects_of, "cast_member"), (effects.director_effects_of, "director")):
        got = [(r[column], r["mean_with"], r["mean_without"], r["difference"], r["u"]) for r in of(table).collect()]
        assert got == [("a", 4.0, 1.5, 2.5, 4.0), ("d", 1.5, 4.0, -2.5, 0.0)]


def test_genre_effects_cover_all_clean_movies(clean):
    got = [(r["genre_label"], r["n_with"], r["n_without"], r["difference"]) for r in effects.genre_effects_of(clean).collect()]
    assert got == [("G2", 2, 1, -1.5), ("drama", 3, 0, None)]


def test_adjusted_effects_solve_the_ridge_equations(spark, monkeypatch):
    monkeypatch.setattr(effects, "TAG_KINDS", {"genre": ("genre_label", 1), "actor": ("cast_member", 2), "director": ("director", 2)})
    rng = np.random.default_rng(5)
    rows = [
        (float(rng.normal()), ["all", f"g{rng.integers(3)}"], [f"a{rng.integers(4)}"] * 2, [f"d{rng.integers(4)}", "x" + str(i)])
        for i in range(40)
    ]
    table = spark.createDataFrame(rows, "audience_average double, genre_label array<string>, cast_member array<string>, director array<string>")
    got = effects.adjusted_effects_of(table).collect()
    lists = {"genre": 1, "actor": 2, "director": 3}
    x = np.array([[float(r["tag"] in row[lists[r["kind"]]]) for r in got] for row in rows])
    assert [r["n_with"] for r in got] == x.sum(axis=0).tolist() and not any(r["tag"].startswith("x") for r in got)
    y = np.array([row[0] for row in rows])
    centred = x - x.mean(axis=0)
    want = np.linalg.solve(centred.T @ centred + np.eye(len(got)), centred.T @ (y - y.mean()))
    assert np.allclose([r["effect"] for r in got], want, atol=1e-6)


def test_fitted_points_lie_on_their_line(spark):
    rows = [("Q1", 1.0, 1.0), ("Q2", 2.0, 3.0), ("Q3", 3.0, 2.0)]
    table = spark.createDataFrame(rows, "wikidata_id string, x double, y double")
    lines = exploration.fits.linear_fits(table, [("x", "y")])
    points = exploration.fits.fitted_points(table, "wikidata_id", lines).collect()
    fitted = sorted(v for r in points for k, v in r.asDict().items() if k.startswith("fit"))
    assert np.allclose(fitted, [1.5, 2.0, 2.5])


def test_movie_reports(spark, films):
    assert found(reports.ratings_coverage(spark, films), "outcome", "count") == [
        ("movie_multi_rated", 2), ("movie_rated", 4), ("movie_unrated", 0), ("rating_imdb_mismatch", 2), ("rating_unmatched", 1),
    ]
    assert found(reports.profit_share_by_genre(spark, films), "genre", "genre_label", "movies", "profitable", "share") == [
        ("G1", "drama", 2, 1, 0.5), ("G2", None, 1, 0, 0.0), ("G9", "rare", 1, 0, 0.0),
    ]
    assert found(reports.shared_titles(spark, films), "enwiki_title", "wikidata_ids") == [("Same", ["Q2", "Q3"])]
    assert found(reports.yearly_rating_means(spark, films), "year", "movies", "audience_average_mean", "critic_rows") == [
        (1969, 1, 4.0, 1), (2000, 2, 2.5, 1),
    ]


def test_people_and_class_reports(spark, films):
    assert found(extraction.person_film_counts(spark, films), "role", "person_id", "movies", "person_label") == [
        ("cast_member", "P1", 1, "Ann"), ("cast_member", "P2", 3, None), ("director", "P1", 1, "Ann"),
    ]
    assert found(reports.movie_credits_labeled(spark, films).where("wikidata_id = 'Q1'"), "role", "position", "person_label") == [
        ("cast_member", 0, "Ann"), ("cast_member", 1, None), ("director", 0, "Ann"),
    ]
    assert found(extraction.entity_class_counts(spark, films), "class", "entities", "labelled", "class_label") == [
        ("Q50", 2, 2, "film"), (None, 6, 5, None),
    ]


def test_genre_crosswalk(spark, films):
    columns = ("genre", "genre_label", "service_genre", "movies", "share_of_genre", "share_of_service", "best")
    assert found(reports.genre_crosswalk(spark, films), *columns) == [
        ("G1", "drama", "Drama", 2, 1.0, 1.0, True), ("G1", "drama", "War", 1, 0.5, 1.0, False),
        ("G2", None, "Drama", 1, 1.0, 0.5, True), ("G9", "rare", "Drama", 1, 1.0, 0.5, True),
    ]


def test_details_coverage_and_fetch_order(spark, films):
    assert found(details.movie_details(spark, films), "imdb_id", "omdb_genres", "omdb_awards") == [
        ("tt1", ["Drama", "War"], FOUND["Awards"]), ("tt2", ["Drama"], None),
    ]
    assert found(details.detail_cache_coverage(spark, films), "outcome", "count") == [("found", 2), ("missing", 1), ("not_found", 1)]
    assert found(details.fetch_priority(spark, films), "priority", "imdb_id") == [(1, "tt4")]


def test_enrichment_resumes_after_the_quota(spark, films, tmp_path):
    movies = extraction.movies_from_dump(spark, films)
    limit = '{"Response": "False", "Error": "Request limit reached!"}'

    def client(allowed, log):
        def build():
            left = [allowed]

            def fetch(imdb_id):
                with open(log, "a") as f:
                    f.write(imdb_id + "\n")
                left[0] -= 1
                return json.dumps(FOUND) if left[0] >= 0 else limit

            return fetch

        return partial(details.fetch_replies, fetch=build)

    first, second = str(tmp_path / "first"), str(tmp_path / "second")
    some = details.enrich_incremental(spark, movies, str(tmp_path / "cache"), client(2, first))
    assert some.count() == 2
    every = details.enrich_incremental(spark, movies, str(tmp_path / "cache"), client(9, second))
    asked = [open(log).read().split() for log in (first, second)]
    assert asked[0][0] == "tt1" and len(asked[0]) == 3 and set(asked[1]) == {"tt1", "tt2", "tt3", "tt4"} - set(asked[0][:2])
    assert every.count() == 4
    ids = details.read_cache(spark, str(tmp_path / "cache")).select("request_id")
    assert ids.distinct().count() == 4


def test_enrichment_by_a_join_to_replies_at_hand(spark, films, tmp_path):
    movies = extraction.movies_from_dump(spark, films)
    rows = [(n, f"tt{n}", json.dumps(FOUND)) for n in (1, 3, 4, 9)]
    replies = spark.createDataFrame(rows, "request_id long, imdb_id string, body string").withColumn("fetched_at", F.current_timestamp())
    got = details.enrich_incremental(
        spark, movies, str(tmp_path / "cache"), lambda todo: replies.join(todo, "imdb_id", "left_semi"), budget=None
    )
    assert sorted(r.imdb_id for r in got.collect()) == ["tt1", "tt3", "tt4"]


def test_every_film_gets_a_rating_from_other_films(spark, films):
    got = {r["wikidata_id"]: r for r in unrated.predict_unrated_movies(spark, films).collect()}
    assert {q: r["actual"] for q, r in got.items()} == {"Q1": 4.0, "Q2": 2.5, "Q3": 1.0, "Q4": 2.5}
    assert all(r["rated"] and r["prediction"] is not None for r in got.values())
    facts = spark.createDataFrame(
        [("a", 2.0), ("b", 4.0), ("c", None)], "wikidata_id string, actual double"
    ).select("*", F.lit(0).alias("fold"), F.array(F.lit("t")).alias("tags"), *[F.lit(0.0).alias(c) for c in ("age", "actors", "profit", "oscars", "awards", "nominations")])
    assert found(unrated.predict_films(facts), "wikidata_id", "prediction") == [("a", 4.0), ("b", 2.0), ("c", 3.0)]


def test_catalogue_names_everything_and_keeps_every_film(spark, films):
    got = {r.wikidata_id: r.asDict() for r in catalogue.film_catalogue(spark, films).collect()}
    assert got.keys() == {"Q1", "Q2", "Q3", "Q4"}
    assert got["Q1"] == {
        "wikidata_id": "Q1", "title": "One", "publication_date": dt.date(1969, 12, 31), "genres": ["drama"] * 100, "directors": ["Ann"],
        "cast": ["Ann", "P2"], "country": None, "language": None, "series": None, "audience_average": 4.0, "critic_average": 7.0,
        "plot": "p", "awards": FOUND["Awards"],
    }
    two, three = got["Q2"], got["Q3"]
    assert two["genres"] == ["G2"] * 4 + ["rare", "drama"] and (two["country"], two["language"], two["cast"]) == ("Q183", "Q150", None)
    assert (two["audience_average"], two["critic_average"], two["awards"]) == (2.5, 5.0, None)
    assert (three["title"], three["plot"]) == ("Same", None)


def test_history_has_a_version_for_every_change_of_answer(spark):
    # Made-up replies: one logged twice, one of another kind between equal ones, and an answer that comes back.
    gone, limit = ('{"Response": "False", "Error": "%s"}' % e for e in ("Error getting data.", "Request limit reached!"))
    war, drama = json.dumps(FOUND), json.dumps(FOUND | {"Genre": "Drama", "Plot": None})
    bodies = [war, war, limit, war, drama, gone, gone, war]
    rows = [(n, "tt1", NOW + dt.timedelta(hours=n), b) for n, b in enumerate(bodies)]
    log = spark.createDataFrame([rows[0], *reversed(rows), (9, "tt2", NOW, gone)], DETAIL_REPLIES_SCHEMA)
    got = {(r.imdb_id, r.version): r for r in details.answer_versions(log).collect()}
    hours = [0, 4, 5, 7, None]
    times = [h if h is None else NOW + dt.timedelta(hours=h) for h in hours]
    answers = [("found", ["Drama", "War"], 3), ("found", ["Drama"], 1), ("not_found", None, 2), ("found", ["Drama", "War"], 1)]
    assert len(got) == 5 and got["tt2", 1].replies == 1
    for n, (status, genres, replies) in enumerate(answers):
        row = got["tt1", n + 1]
        assert (row.status, row.genres, row.replies, row.valid_from, row.valid_to) == (status, genres, replies, times[n], times[n + 1])
