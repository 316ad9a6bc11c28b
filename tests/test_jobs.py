"""Jobs over the small test tables: SQL equivalents, laws and round trips."""

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from reelstat.models import splits
from reelstat.plans import details, extraction, preparation, reports
from reelstat.sources.tables import read_detail_replies


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


def duck(sql, data_dir):
    con = duckdb.connect()
    for t in ("entity_dump", "audience_ratings", "detail_replies"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con.execute(sql).fetchall()


def norm(rows):
    return sorted(tuple(str(v) if v is not None else "" for v in r) for r in rows)


def test_reply_status_matches_sql(spark, small):
    got = details.reply_status_table(spark, small).select("request_id", "imdb_id", "status").collect()
    want = duck(f"SELECT request_id, imdb_id, status FROM ({details.REPLY_STATUS_SQL})", small)
    assert norm(got) == norm(want)


def test_cache_merge_matches_sql(spark, small):
    got = details.detail_cache_merge(spark, small).select("imdb_id", "status", "request_id", "body").collect()
    want = duck(f"SELECT imdb_id, status, request_id, body FROM ({details.DETAIL_CACHE_MERGE_SQL})", small)
    assert norm(got) == norm(want)


def test_cache_merge_in_pieces_equals_at_once(spark, small):
    log = read_detail_replies(spark, small)
    whole = details.merge_cache(None, log)
    pieces = [log.where(F.pmod("request_id", F.lit(3)) == i) for i in (2, 0, 1)]
    cache = None
    for p in pieces + [pieces[0]]:
        cache = details.merge_cache(cache, p)
    assert norm(cache.collect()) == norm(whole.collect())


def test_duplicate_rating_keys_match_sql(spark, small):
    got = reports.duplicate_rating_keys(spark, small).collect()
    want = duck(reports.DUPLICATE_RATING_KEYS_SQL, small)
    assert norm(got) == norm(want)


@pytest.mark.parametrize("job, sql", [
    (extraction.genre_label_map, extraction.GENRE_LABEL_MAP_SQL),
    (extraction.full_label_map, extraction.FULL_LABEL_MAP_SQL),
])
def test_label_maps_match_sql(spark, small, job, sql):
    assert norm(job(spark, small).collect()) == norm(duck(sql, small))


def test_genre_shares_sum_to_100(spark, small):
    shares = preparation.genre_shares(spark, small)
    total = shares.agg(F.sum("share")).first()[0]
    assert total == pytest.approx(100.0)


def test_quality_counts_has_all_kinds(spark, small):
    kinds = {r["kind"] for r in extraction.dump_quality_counts(spark, small).collect()}
    assert kinds == set(extraction.QUALITY_KINDS)


def test_label_map_round_trip(spark, small):
    written = extraction.full_label_map(spark, small)
    direct = extraction.label_lookup(spark, small)
    assert norm(written.collect()) == norm(direct.collect())


def test_holdout_is_stable_and_seeded(spark):
    ids = spark.range(5000).select(F.concat(F.lit("Q"), F.col("id").cast("string")).alias("wikidata_id"))
    a = {r[0]: r[1] for r in splits.holdout(ids.repartition(3), seed=0).collect()}
    b = {r[0]: r[1] for r in splits.holdout(ids.repartition(7).orderBy(F.rand(1)), seed=0).collect()}
    c = {r[0]: r[1] for r in splits.holdout(ids, seed=1).collect()}
    assert a == b and a != c
    share = sum(v == "valid" for v in a.values()) / len(a)
    assert abs(share - 0.25) < 0.02
