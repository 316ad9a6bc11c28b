"""Extraction jobs: entity dump -> entity table -> movie table and label lookups.

Everything up to the entity table is a narrow, shuffle-free plan (scan,
filter, one JSON parse per line, projections). Shuffles appear only where a
result is keyed: de-duplicating films by id, distinct label ids, counts.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.functions.dates import earliest_date, repair_date
from reelstat.functions.entity import (
    AMOUNT_PROPERTIES,
    PROPERTIES,
    amount_value,
    empty_to_null,
    entity_id,
    is_broken,
    is_content_line,
    is_known_value,
    kept_values,
    mark_value_types,
    parse_entity,
    resolved_values,
    strip_trailing_comma,
    text_value,
    unmarked,
)
from reelstat.operators.joins import checked_broadcast
from reelstat.session import run_dir, shared_dir
from reelstat.sources.files import read_jsonl, write_jsonl, write_parquet
from reelstat.sources.tables import read_entity_dump

MOVIE_COLUMNS = [
    "wikidata_id",
    "label",
    "imdb_id",
    "rotten_tomatoes_id",
    "metacritic_id",
    "enwiki_title",
    "genre",
    "main_subject",
    "filming_location",
    "director",
    "cast_member",
    "series",
    "publication_date",
    "based_on",
    "country_of_origin",
    "original_language",
    "made_profit",
]

# Money is compared exactly: wide decimals, never binary floats.
MONEY_TYPE = "decimal(38,12)"


# ---------------------------------------------------------------- entity table


def entity_lines(dump: DataFrame) -> DataFrame:
    """Content lines with their trailing comma removed and value types marked: ``line_id``, ``text``."""
    return dump.where(is_content_line(F.col("line"))).select(
        "line_id", mark_value_types(strip_trailing_comma(F.col("line"))).alias("text")
    )


def parse_lines(dump: DataFrame, columns: Collection[str] = tuple(PROPERTIES.values())) -> DataFrame:
    """One row per content line: ``line_id``, ``reason``, the header and the property lists named in ``columns``.

    Each line is parsed once, and only for the properties asked for.
    ``reason`` is NULL for a clean entity, else the first problem: 'bad_json'
    (not a JSON object; the full JSON check runs only for the few lines the
    reader flagged), 'no_id', or 'unknown_value' (one of these properties
    holds a value that is neither a string nor an object with id, text, time
    or amount). Entity columns of bad_json and no_id lines are not meaningful.
    """
    pids = [pid for pid, name in PROPERTIES.items() if name in columns]
    texts, amounts = [p for p in pids if p not in AMOUNT_PROPERTIES], [p for p in pids if p in AMOUNT_PROPERTIES]
    groups = {name: group for name, group in (("_texts", texts), ("_amounts", amounts)) if group}
    parsed = parse_once(entity_lines(dump), parse_entity(F.col("text"), pids).alias("e"), keep_text=True)
    e, text = F.col("e"), F.col("text")
    header = ["id", "label", "enwiki_title"]
    # All properties of a group go through one expression, which keeps the plan short. Values are resolved
    # here once; the next projection reads them twice (kept values, unknown shapes).
    resolved = parsed.select(
        "line_id",
        is_broken(e, text).alias("_bad"),
        entity_id(e, text).alias("id"),
        unmarked(e["labels"]["en"]["value"]).alias("label"),
        e["sitelinks"]["enwiki"]["title"].alias("enwiki_title"),
        *[F.transform(F.array(*[e["claims"][p] for p in group]), resolved_values).alias(g) for g, group in groups.items()],
    )
    unknown = F.lit(False)
    for g in groups:
        odd = F.exists(g, lambda values: F.exists(values, lambda r: ~is_known_value(r)))
        unknown = unknown | F.coalesce(odd, F.lit(False))
    reason = (
        F.when(F.col("_bad"), F.lit("bad_json"))
        .when(F.col("id").isNull(), F.lit("no_id"))
        .when(unknown, F.lit("unknown_value"))
    )
    kept = {"_texts": text_value, "_amounts": amount_value}
    lists = resolved.select(
        "line_id",
        reason.alias("reason"),
        (~F.col("_bad") & F.col("id").isNotNull()).alias("_entity"),
        *header,
        *[F.transform(g, lambda values: kept_values(values, kept[g])).alias(g) for g in groups],
    )
    places = {p: F.get(F.col(g), i) for g, group in groups.items() for i, p in enumerate(group)}
    return lists.select(
        "line_id", "reason", "_entity", *header, *[empty_to_null(places[p]).alias(PROPERTIES[p]) for p in pids]
    )


def parse_entities(dump: DataFrame, columns: Collection[str] = tuple(PROPERTIES.values())) -> DataFrame:
    """One row per readable entity line: ``line_id``, the header and the property lists named in ``columns``.

    Lines that are not JSON objects with an id give no row; repeats are kept.
    """
    return clean_entities(parse_lines(dump, columns))


def parse_once(lines: DataFrame, *parsed: F.Column, keep_text: bool = False) -> DataFrame:
    """``line_id`` plus the parsed columns, each line parsed exactly once.

    Catalyst pushes filters below projections by copying the projected
    expression into the predicate, which would parse a line once per
    predicate. A one-row ``inline`` produces the parsed columns instead:
    filters on generated columns stay above it.
    """
    keep = ["line_id", "text"] if keep_text else ["line_id"]
    return lines.select(*keep, F.inline(F.array(F.struct(*parsed))))


def quarantine_lines(dump: DataFrame) -> DataFrame:
    """Lines with a problem and the first reason: bad_json, no_id, unknown_value."""
    return quarantined(parse_lines(dump))


def quarantined(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("reason").isNotNull()).select("line_id", "reason")


def clean_entities(lines: DataFrame) -> DataFrame:
    """The entity rows (``line_id`` and 31 columns) of ``parse_lines`` output.

    Filtering on the entity flag rather than on ``reason`` lets Catalyst
    prune the value-shape checks when only entities are wanted.
    """
    return lines.where(F.col("_entity")).drop("reason", "_entity")


def extract_entities(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Dump -> entity table, written as gzip JSON lines and gzip Parquet.

    Unreadable lines are set aside in a quarantine table instead of failing
    the run. Returns the entity table read back from the Parquet output.
    """
    out_dir = out_dir or run_dir(spark, "extract_entities")
    # One parse feeds the entity table and the quarantine: the parsed lines
    # are checkpointed, and both outputs read the copy.
    shared_dir(spark)
    lines = parse_lines(read_entity_dump(spark, data_dir)).checkpoint(eager=True)
    write_parquet(clean_entities(lines).drop("line_id"), f"{out_dir}/entities-parquet")
    written = spark.read.parquet(f"{out_dir}/entities-parquet")
    write_jsonl(written, f"{out_dir}/entities-json")
    write_parquet(quarantined(lines), f"{out_dir}/quarantine")
    return written


def dump_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rejected dump lines with their reason, written to a quarantine table."""
    out_dir = out_dir or run_dir(spark, "dump_quarantine")
    write_parquet(quarantine_lines(read_entity_dump(spark, data_dir)), f"{out_dir}/quarantine")
    return spark.read.parquet(f"{out_dir}/quarantine")


# ---------------------------------------------------------------- movie table


def first(col: str):
    return F.get(F.col(col), 0)


def made_profit() -> F.Column:
    """First box-office amount above the first cost amount; currency ignored."""
    box = F.expr(f"try_cast(get(box_office, 0).amount as {MONEY_TYPE})")
    cost = F.expr(f"try_cast(get(cost, 0).amount as {MONEY_TYPE})")
    return box > cost


def movie_table(entities: DataFrame) -> DataFrame:
    """Films with an IMDb film id, a genre, an English wiki title and a ratings id.

    A film is an entity whose *first* IMDb id starts with ``tt``. Identical
    repeated lines give one row: the filter runs first, so only film rows
    are shuffled for the de-duplication by id.
    """
    films = entities.where(
        first("imdb_id").startswith("tt")
        & F.col("genre").isNotNull()
        & F.col("enwiki_title").isNotNull()
        & F.col("rotten_tomatoes_id").isNotNull()
    ).dropDuplicates(["id"])
    return films.select(
        F.col("id").alias("wikidata_id"),
        "label",
        first("imdb_id").alias("imdb_id"),
        first("rotten_tomatoes_id").alias("rotten_tomatoes_id"),
        first("metacritic_id").alias("metacritic_id"),
        "enwiki_title",
        "genre",
        "main_subject",
        "filming_location",
        "director",
        "cast_member",
        first("series").alias("series"),
        earliest_date(F.col("publication_date")).alias("publication_date"),
        first("based_on").alias("based_on"),
        first("country_of_origin").alias("country_of_origin"),
        first("original_language").alias("original_language"),
        made_profit().alias("made_profit"),
    )


# Entity columns the movie table and the label lookups read.
SLIM_COLUMNS = [
    "id",
    "label",
    "enwiki_title",
    "genre",
    "imdb_id",
    "rotten_tomatoes_id",
    "metacritic_id",
    "main_subject",
    "filming_location",
    "director",
    "cast_member",
    "series",
    "publication_date",
    "based_on",
    "country_of_origin",
    "original_language",
    "box_office",
    "cost",
]


def slim_entities(spark: SparkSession, data_dir: str, columns: Collection[str] = tuple(SLIM_COLUMNS)) -> DataFrame:
    """The header and the named entity columns, parsed once and checkpointed.

    Non-film entities carry little more than an id, a label and perhaps a
    genre list here, so the copy is a small fraction of the dump; every
    branch of a job (films, genre labels, details) reads it instead of
    parsing the dump again.
    """
    shared_dir(spark)
    return parse_entities(read_entity_dump(spark, data_dir), columns).drop("line_id").checkpoint(eager=True)


def movies_from_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 17-column movie table, computed from the dump without writing."""
    return movie_table(parse_entities(read_entity_dump(spark, data_dir), SLIM_COLUMNS))


# ---------------------------------------------------------------- label lookups


def label_map(entities: DataFrame) -> DataFrame:
    """``wikidata_id``, ``label`` for every entity with an English label, one row per id."""
    return (
        entities.where(F.col("label").isNotNull())
        .select(F.col("id").alias("wikidata_id"), "label")
        .dropDuplicates(["wikidata_id"])
    )


def labels_for(entities: DataFrame, ids: DataFrame, id_col: str = "wikidata_id") -> DataFrame:
    """Labels of the distinct ids in ``ids`` only.

    The id set is semi-joined into the labelled entities before the
    de-duplication, so the full label map is never shuffled; the id set is
    broadcast when its size is under the checked bound.
    """
    keys = ids.select(F.col(id_col).alias("wikidata_id")).distinct()
    labelled = entities.where(F.col("label").isNotNull()).select(F.col("id").alias("wikidata_id"), "label")
    return labelled.join(checked_broadcast(keys), "wikidata_id", "left_semi").dropDuplicates(["wikidata_id"])


def genre_labels(entities: DataFrame) -> DataFrame:
    """Genre id -> English label, for genre ids used by any entity."""
    genre_ids = entities.select(F.explode("genre").alias("wikidata_id"))
    return labels_for(entities, genre_ids).withColumnRenamed("label", "genre_label")


def genre_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genre lookup computed from the dump without writing."""
    return genre_labels(slim_entities(spark, data_dir, ["genre"]))


def build_movies(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Movie table and genre lookup in one run, both written as gzip JSON lines.

    One parse of the dump feeds both outputs.
    """
    out_dir = out_dir or run_dir(spark, "build_movies")
    entities = slim_entities(spark, data_dir)
    write_jsonl(movie_table(entities), f"{out_dir}/movies")
    write_jsonl(genre_labels(entities), f"{out_dir}/genres")
    return read_jsonl(spark, f"{out_dir}/movies", MOVIE_SCHEMA)


MOVIE_SCHEMA = (
    "wikidata_id string, label string, imdb_id string, rotten_tomatoes_id string, "
    "metacritic_id string, enwiki_title string, genre array<string>, main_subject array<string>, "
    "filming_location array<string>, director array<string>, cast_member array<string>, "
    "series string, publication_date date, based_on string, country_of_origin string, "
    "original_language string, made_profit boolean"
)


# The label lookups as SQL (DuckDB, over the raw dump as a view), for the
# tests: lines are parsed independently of the Spark reader.
_ENTITIES_SQL = """
WITH lines AS (
    SELECT line_id, regexp_replace(line, ',$', '') AS text FROM entity_dump WHERE length(line) > 1
), parsed AS (
    SELECT line_id, text::JSON AS j FROM lines WHERE json_valid(text) AND json_type(text::JSON) = 'OBJECT'
), entities AS (
    SELECT line_id, j->>'$.id' AS id, j->>'$.labels.en.value' AS label, j->'$.claims.P136' AS genre_claims
    FROM parsed WHERE j->>'$.id' IS NOT NULL
)"""

GENRE_LABEL_MAP_SQL = (
    _ENTITIES_SQL
    + """, genre_ids AS (
    SELECT DISTINCT unnest(json_extract_string(genre_claims, '$[*].mainsnak.datavalue.value.id')) AS wikidata_id
    FROM entities WHERE json_type(genre_claims) = 'ARRAY'
)
SELECT DISTINCT e.id AS wikidata_id, e.label AS genre_label
FROM entities e JOIN genre_ids g ON e.id = g.wikidata_id WHERE e.label IS NOT NULL"""
)

FULL_LABEL_MAP_SQL = _ENTITIES_SQL + """
SELECT DISTINCT id AS wikidata_id, label FROM entities WHERE label IS NOT NULL"""


def genre_label_map(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Genre lookup, written as gzip JSON lines."""
    out_dir = out_dir or run_dir(spark, "genre_label_map")
    write_jsonl(genre_lookup(spark, data_dir), f"{out_dir}/genres")
    return read_jsonl(spark, f"{out_dir}/genres", "wikidata_id string, genre_label string")


def full_label_map(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every labelled entity id -> English label, written as gzip JSON lines in 10 files."""
    out_dir = out_dir or run_dir(spark, "full_label_map")
    labels = label_map(parse_entities(read_entity_dump(spark, data_dir), []))
    write_jsonl(labels, f"{out_dir}/label_map", files=10)
    return read_jsonl(spark, f"{out_dir}/label_map", "wikidata_id string, label string")


def label_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full label map computed from the dump without writing."""
    return label_map(parse_entities(read_entity_dump(spark, data_dir), []))


# ---------------------------------------------------------------- claim values


def _claim_rows(pid: str, amounts: bool):
    def row(x, i):
        value = x["amount"] if amounts else x
        unit = x["unit"] if amounts else F.lit(None).cast("string")
        return F.struct(
            F.lit(pid).alias("property"), i.alias("position"), value.alias("value"), unit.alias("unit")
        )

    return row


def claim_values(entities: DataFrame) -> DataFrame:
    """One row per kept claim value: line_id, entity_id, property, position, value, unit."""
    parts = [
        F.coalesce(F.transform(F.col(name), _claim_rows(pid, pid in AMOUNT_PROPERTIES)), F.array())
        for pid, name in PROPERTIES.items()
    ]
    return entities.select("line_id", F.col("id").alias("entity_id"), F.inline(F.concat(*parts))).select(
        "line_id", "entity_id", "property", "position", "value", "unit"
    )


def entity_claim_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The selected properties of every dump entity, one row per claim value."""
    return claim_values(parse_entities(read_entity_dump(spark, data_dir)))


def publication_date_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw publication date with its repaired calendar date, or NULL."""
    entities = parse_entities(read_entity_dump(spark, data_dir), ["publication_date"])
    rows = entities.select("line_id", F.col("id").alias("entity_id"), F.posexplode("publication_date").alias("position", "raw"))
    return rows.select("line_id", "entity_id", "position", "raw", repair_date(F.col("raw")).alias("repaired"))


# ---------------------------------------------------------------- dump reports


def entity_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entities per class (first instance-of value) with their labelled share and class label."""
    entities = slim_entities(spark, data_dir, ["instance_of"])
    per_entity = entities.select(
        "id", F.get(F.col("instance_of"), 0).alias("class"), F.col("label").isNotNull().alias("has_label")
    ).dropDuplicates(["id"])
    counts = per_entity.groupBy("class").agg(
        F.count("*").alias("entities"), F.count_if("has_label").alias("labelled")
    )
    labels = labels_for(entities, counts.where(F.col("class").isNotNull()), "class")
    return counts.join(
        labels.withColumnsRenamed({"wikidata_id": "class", "label": "class_label"}), "class", "left"
    ).select("class", "entities", "labelled", "class_label")


def people_counts(movies: DataFrame) -> DataFrame:
    """Movies per (role, person) from the director and cast lists, a repeat counting once."""
    roles = [
        F.struct(F.lit(role).alias("role"), F.array_distinct(F.col(role)).alias("people"))
        for role in ("director", "cast_member")
    ]
    exploded = movies.select(F.explode(F.array(*roles)).alias("r")).select(
        F.col("r.role").alias("role"), F.explode("r.people").alias("person_id")
    )
    return exploded.groupBy("role", "person_id").agg(F.count("*").alias("movies"))


def person_film_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies each person directs or appears in, with the English name."""
    entities = slim_entities(spark, data_dir)
    counts = people_counts(movie_table(entities))
    labels = label_map(entities).withColumnsRenamed({"wikidata_id": "person_id", "label": "person_label"})
    return counts.join(labels, "person_id", "left").select("role", "person_id", "movies", "person_label")


QUALITY_KINDS = [
    "bad_json",
    "unknown_value",
    "repeated_line",
    "no_english_label",
    "first_imdb_not_tt",
    "unrepairable_date",
    "unlabelled_genre",
]


def dump_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data-quality problems of the dump per kind, all kinds present."""
    dump = read_entity_dump(spark, data_dir)
    # One parse of the dump, checkpointed, serves every line-level count.
    shared_dir(spark)
    lines = parse_lines(dump).select(
        "line_id", "reason", "_entity", "id", "label", "imdb_id", "publication_date", "genre"
    ).checkpoint(eager=True)
    entities = clean_entities(lines)
    quarantined = lines.where(F.col("reason").isin("bad_json", "unknown_value")).groupBy("reason").agg(
        F.count("*").alias("n")
    ).select(F.col("reason").alias("kind"), "n")
    # Repeats are found by a 256-bit digest and the length of each line, so
    # the shuffle carries fixed-size keys instead of the line text.
    content = dump.where(is_content_line(F.col("line")))
    repeated = (
        content.groupBy(F.sha2("line", 256).alias("h"), F.length("line").alias("n_chars"))
        .agg(F.count("*").alias("c"))
        .agg(F.coalesce(F.sum(F.col("c") - 1), F.lit(0)).alias("n"))
        .select(F.lit("repeated_line").alias("kind"), "n")
    )
    imdb = F.col("imdb_id")
    line_facts = entities.agg(
        F.count_if(F.col("label").isNull()).alias("no_english_label"),
        F.count_if(
            ~F.get(imdb, 0).startswith("tt")
            & F.exists(F.slice(F.coalesce(imdb, F.array()), 2, 1 << 30), lambda x: x.startswith("tt"))
        ).alias("first_imdb_not_tt"),
        F.coalesce(
            F.sum(F.size(F.filter(F.coalesce("publication_date", F.array()), lambda t: repair_date(t).isNull()))),
            F.lit(0),
        ).alias("unrepairable_date"),
    )
    facts = line_facts.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(k).alias("kind"), F.col(k).cast("bigint").alias("n"))
                    for k in ("no_english_label", "first_imdb_not_tt", "unrepairable_date")
                ]
            )
        )
    )
    genre_ids = entities.select(F.explode("genre").alias("wikidata_id")).distinct()
    unlabelled = (
        genre_ids.join(genre_labels(entities), "wikidata_id", "left_anti")
        .agg(F.count("*").alias("n"))
        .select(F.lit("unlabelled_genre").alias("kind"), "n")
    )
    found = quarantined.unionByName(repeated).unionByName(facts).unionByName(unlabelled)
    kinds = spark.createDataFrame([(k,) for k in QUALITY_KINDS], "kind string")
    return kinds.join(found, "kind", "left").select(
        "kind", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("count")
    )
