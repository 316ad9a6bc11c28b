"""Tables that are updated by key, and the streams that keep them."""

import json

from pyspark import StorageLevel

from reelstat.streaming import dump_stream
from reelstat.streaming.tables import read_latest, upsert

SCHEMA = "id long, word string"


def test_updates_leave_the_files_of_other_buckets(spark, tmp_path):
    root = str(tmp_path / "table")

    def table():
        return read_latest(spark, root, SCHEMA)

    def write(version, rows, gone=()):
        deletes = spark.createDataFrame([(i,) for i in gone], "id long")
        upsert(spark, root, SCHEMA, ["id"], spark.createDataFrame(rows, SCHEMA), version, deletes)

    assert table().count() == 0
    write(0, [(i, "old") for i in range(300)])
    before = set(table().inputFiles())
    for _ in range(2):  # A replayed batch gives the same table.
        write(1, [(7, "new"), (900, "new")], gone=[8])
        want = {i: "old" for i in range(300) if i != 8} | {7: "new", 900: "new"}
        assert sorted(map(tuple, table().collect())) == sorted(want.items())
        kept = before & set(table().inputFiles())
        assert len(before) - 3 <= len(kept) < len(before)
    write(2, [])
    assert table().count() == 300
    write(3, [], gone=[*range(300), 900])
    assert table().count() == 0


def test_a_changed_film_line_replaces_its_row(spark, tmp_path):
    # Made-up film, whose label is corrected later.
    def line(label):
        claims = {p: [{"mainsnak": {"datavalue": {"value": v}}}] for p, v in (("P345", "tt1"), ("P1258", "m/one"), ("P136", {"id": "G1"}))}
        return json.dumps({"id": "Q1", "labels": {"en": {"value": label}}, "sitelinks": {"enwiki": {"title": "One"}}, "claims": claims})

    source, table, progress = (str(tmp_path / n) for n in ("source", "table", "progress"))
    for number, label in enumerate(("Wrong", "Right")):
        spark.createDataFrame([(number, line(label))], "line_id long, line string").coalesce(1).write.mode("append").parquet(source)
        query = dump_stream.start_movie_upsert(spark, source, table, progress)
        query.processAllAvailable()
        query.stop()
        assert [r.label for r in dump_stream.read_movie_stream_table(spark, table).collect()] == [label]


def test_arriving_lines_are_not_kept_in_memory(spark, tmp_path, monkeypatch):
    source, table, progress = (str(tmp_path / n) for n in ("source", "table", "progress"))
    # Made-up lines, one of them cut short.
    lines = ["[", '{"type":"item","id":"Q1","labels":{},"claims":[],"sitelinks":{}},', '{"type":"item","id":"Q2","lab', "]"]
    spark.createDataFrame(list(enumerate(lines)), "line_id long, line string").write.parquet(source)
    levels = []
    for name in ("parse_entities", "quarantine_lines"):
        job = getattr(dump_stream, name)
        monkeypatch.setattr(dump_stream, name, lambda batch, job=job: levels.append(batch.storageLevel) or job(batch))
    query = dump_stream.start_entity_extract(spark, source, table, progress, 100)
    query.processAllAvailable()
    query.stop()
    assert levels == [StorageLevel.NONE] * 2
    assert [r.id for r in dump_stream.read_entity_stream_table(spark, table).collect()] == ["Q1"]
    assert spark.read.parquet(f"{table}/quarantine").count() == 1


def test_film_batches_parse_only_what_the_film_table_holds(spark, tmp_path, monkeypatch):
    source, table, progress = (str(tmp_path / n) for n in ("source", "table", "progress"))
    spark.createDataFrame([(0, "["), (1, "]")], "line_id long, line string").write.parquet(source)
    parsed, films = [], dump_stream.movie_table
    monkeypatch.setattr(dump_stream, "movie_table", lambda entities: parsed.extend(entities.columns) or films(entities))
    query = dump_stream.start_movie_upsert(spark, source, table, progress, 100)
    query.processAllAvailable()
    query.stop()
    assert "genre" in parsed and not {"film_editor", "composer", "voice_actor"} & set(parsed)
