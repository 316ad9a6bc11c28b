"""Column functions: dates, awards, claim values, entity parsing, replies."""

import json

from pyspark.sql import functions as F

from reelstat.functions.awards import award_columns
from reelstat.functions.dates import earliest_date, repair_date
from reelstat.functions.replies import parse_body, reply_status
from reelstat.plans.extraction import movie_table, parse_entities, quarantine_lines


def test_partial_dates(spark):
    cases = {
        "+1994-07-00T00:00:00Z": "1994-07-01",
        "+1994-00-00T00:00:00Z": "1994-01-01",
        "+1994-00-15T00:00:00Z": "1994-01-01",
        "+2001-02-30T00:00:00Z": "2001-02-01",
        "+2001-13-05T00:00:00Z": "2001-01-01",
        "+1994-07-05T00:00:00Z": "1994-07-05",
        "-0500-01-01T00:00:00Z": None,
        "garbage": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r["t"]: (str(r["d"]) if r["d"] else None) for r in df.select("t", repair_date(F.col("t")).alias("d")).collect()}
    assert got == cases


def test_earliest_date_ignores_unrepairable(spark):
    df = spark.createDataFrame([(["+2001-05-05T00:00:00Z", "-0100-01-01T00:00:00Z", "+1999-00-00T00:00:00Z"],), (None,)], "ts array<string>")
    got = [r[0] for r in df.select(earliest_date(F.col("ts"))).collect()]
    assert str(got[0]) == "1999-01-01" and got[1] is None


def test_award_positions(spark):
    cases = {
        "Won 2 Oscars. Another 5 wins & 10 nominations.": (2, 5, 10),
        "3 wins & 1 nomination.": (3, 1, 0),
        "top 10. 1,000 x": (0, 0, 0),
        "N/A": (0, 0, 0),
        None: (0, 0, 0),
        "1 2 3 4": (1, 2, 3),
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r["t"]: (r["oscars"], r["awards"], r["nominations"]) for r in df.select("t", *award_columns(F.col("t"))).collect()}
    assert got == cases


def _line(entity, comma=True):
    return json.dumps(entity, separators=(",", ":")) + ("," if comma else "")


def _claim(value=None, novalue=False):
    snak = {"snaktype": "novalue"} if novalue else {"snaktype": "value", "datavalue": {"value": value, "type": "x"}}
    return {"mainsnak": snak, "type": "statement"}


# Made-up entities covering the value shapes and dirty cases of a dump.
FILM = {
    "type": "item",
    "id": "Q1",
    "labels": {"en": {"language": "en", "value": "Film One "}},
    "sitelinks": {"enwiki": {"site": "enwiki", "title": "Film One"}},
    "claims": {
        "P31": [_claim({"entity-type": "item", "id": "Q11424"})],
        "P345": [_claim("nm0001"), _claim("tt0001")],
        "P1258": [_claim("m/film_one")],
        "P136": [_claim({"id": "Q5"}), _claim({"id": "Q5"}), _claim(novalue=True)],
        "P1476": [_claim({"text": "Film One", "language": "en"})],
        "P577": [_claim({"time": "+2001-00-00T00:00:00Z"}), _claim({"time": "+1999-03-04T00:00:00Z"})],
        "P2142": [_claim({"amount": "+16777217", "unit": "http://x/entity/Q4917"})],
        "P2130": [_claim({"amount": "+16777216", "unit": "1"})],
        "P161": [_claim({"latitude": 1.0, "longitude": 2.0})],
    },
}


def test_entity_parse_and_quarantine(spark):
    film_tt = dict(FILM, id="Q2", claims=dict(FILM["claims"], P345=[_claim("tt0002")]))
    lines = [
        (0, "["),
        (1, _line(FILM)),
        (2, _line({"type": "item", "id": "Q3", "labels": {}, "claims": []})),
        # Made up for the test: a line cut short, as a broken dump would hold.
        (3, _line(FILM)[:40] + ","),
        (4, _line({"type": "item", "labels": {}})),
        (5, _line(film_tt, comma=False)),
        (6, "]"),
    ]
    dump = spark.createDataFrame(lines, "line_id long, line string")
    ents = {r["line_id"]: r for r in parse_entities(dump).collect()}
    assert set(ents) == {1, 2, 5}
    e = ents[1]
    assert e["label"] == "Film One " and e["enwiki_title"] == "Film One"
    assert e["imdb_id"] == ["nm0001", "tt0001"] and e["genre"] == ["Q5", "Q5"]
    assert e["title"] == ["Film One"] and e["instance_of"] == ["Q11424"]
    assert e["box_office"][0].asDict() == {"amount": "+16777217", "unit": "Q4917"}
    assert e["cost"][0].asDict() == {"amount": "+16777216", "unit": "1"}
    assert e["cast_member"] is None and ents[2]["genre"] is None and ents[2]["label"] is None
    reasons = {r["line_id"]: r["reason"] for r in quarantine_lines(dump).collect()}
    assert reasons == {1: "unknown_value", 3: "bad_json", 4: "no_id", 5: "unknown_value"}
    movies = {r["wikidata_id"]: r for r in movie_table(parse_entities(dump)).collect()}
    # Q1's first IMDb id is a person id, so only Q2 is a film.
    assert set(movies) == {"Q2"}
    m = movies["Q2"]
    assert m["made_profit"] is True and str(m["publication_date"]) == "1999-03-04" and m["genre"] == ["Q5", "Q5"]


def test_values_are_read_by_their_json_type(spark):
    # Made-up values whose text alone would not tell strings from objects, arrays and numbers.
    texts = ["[rec]", '{"id":"Q9"}', "5", "\\n", "\u00e9t\u00e9", "null"]
    lines = [(i, _line({"id": "Q1", "labels": {"en": {"value": v}}, "claims": {"P345": [_claim(v)]}})) for i, v in enumerate(texts)]
    lines += [
        (10, _line({"id": "Q2", "claims": {"P345": [_claim(5), _claim("tt1")]}})),
        (11, _line({"id": "Q3", "claims": {"P2142": [_claim(True)]}})),
        (12, _line({"id": "Q4", "claims": {"P345": [_claim(["a"])]}})),
        (13, _line({"id": 7, "claims": {"P345": [_claim("tt1")]}})),
        (14, _line({"id": "Q5", "claims": {"P345": [_claim({"id": "x"}), {"mainsnak": {"datavalue": {"value": None}}}]}})),
        (15, _line({"id": "Q6", "x": [{"id": 7}], "claims": {"P345": [_claim("tt6")]}})),
    ]
    dump = spark.createDataFrame(lines, "line_id long, line string")
    found = {r["line_id"]: (r["label"], r["imdb_id"]) for r in parse_entities(dump).collect()}
    assert [found[i] for i in range(len(texts))] == [(t, [t]) for t in texts]
    assert found[10] == (None, ["tt1"]) and found[11][1] is None and found[12][1] is None and 13 not in found
    assert found[14][1] == ["x"] and found[15][1] == ["tt6"]
    reasons = {r["line_id"]: r["reason"] for r in quarantine_lines(dump).collect()}
    assert reasons == {10: "unknown_value", 11: "unknown_value", 12: "unknown_value", 13: "no_id"}


def test_reply_status(spark):
    # Made-up service replies, one cut short.
    bodies = [
        '{"Response": "True", "Title": "x"}',
        '{"Response": "False", "Error": "Error getting data."}',
        '{"Response": "False", "Error": "Request limit reached!"}',
        '{"Response": "False", "Error": "Incorrect IMDb ID."}',
        '{"Response": "True", "Plot": "cut sho',
        '["Response"]',
    ]
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    got = [r[0] for r in df.select(reply_status(parse_body(F.col("body")))).collect()]
    assert got == ["found", "not_found", "quota", "error", "bad_json", "bad_json"]
