"""Column functions that read knowledge-base entity lines.

An entity line is compact JSON with ``id``, ``labels``, ``sitelinks`` and
``claims`` (property id -> list of statements). The parser declares only the
fields the jobs read, so the JSON reader skips every other property, label
language and sitelink without building it.

Claim values are a union of a plain string and several object shapes. The
value leaf is declared as a string: the JSON reader then returns plain
strings as they are and objects as their raw JSON text, and only object
texts get a second, small parse into their id/text/time/amount/unit fields.
This is about three times cheaper than building a ``variant`` per value. The
JSON type of a value would be lost that way, so the few values whose text does
not show it are marked beforehand (see ``mark_value_types``).
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The selected properties: property id -> column name, in table column order.
PROPERTIES = {
    "P31": "instance_of",
    "P279": "subclass_of",
    "P1476": "title",
    "P921": "main_subject",
    "P136": "genre",
    "P495": "country_of_origin",
    "P577": "publication_date",
    "P57": "director",
    "P58": "screenwriter",
    "P161": "cast_member",
    "P2142": "box_office",
    "P2130": "cost",
    "P345": "imdb_id",
    "P1258": "rotten_tomatoes_id",
    "P1712": "metacritic_id",
    "P3302": "omdb_id",
    "P144": "based_on",
    "P364": "original_language",
    "P840": "narrative_location",
    "P344": "director_of_photography",
    "P1040": "film_editor",
    "P915": "filming_location",
    "P179": "series",
    "P725": "voice_actor",
    "P1431": "executive_producer",
    "P86": "composer",
    "P272": "production_company",
    "P750": "distributor",
}

# Properties whose values are (amount, unit) pairs.
AMOUNT_PROPERTIES = {"P2142", "P2130"}

AMOUNT_TYPE = "struct<amount:string,unit:string>"

_STATEMENTS = "array<struct<mainsnak:struct<datavalue:struct<value:string>>>>"

CORRUPT = "_corrupt"


def entity_schema(properties: Iterable[str]) -> str:
    """The fields that the parser reads: id, English label and title, and the claims of ``properties``."""
    claims = ", ".join(f"{pid}: {_STATEMENTS}" for pid in properties)
    return (
        "id string, labels struct<en:struct<value:string>>, sitelinks struct<enwiki:struct<title:string>>, "
        + (f"claims struct<{claims}>, " if claims else "")
        + f"{CORRUPT} string"
    )


# Stands before a string value that starts like an object or an array.
MARK = "\x01"
_LOOKS_NESTED = r'("value"\s*:\s*")(?=[\[{\\])'
_NO_TEXT_OR_OBJECT = r'("value"\s*:\s*)(?=[^"{\sn])'
_UNUSUAL = r'"value"\s*:\s*(?:"[\[{\\]|[^"{\sn])'
_UNUSUAL_ID = r'"id"\s*:\s*[^"\s]'


def is_content_line(line: Column) -> Column:
    """Framing lines ('[' and ']') and empty lines are at most one character."""
    return F.length(line) > 1


def strip_trailing_comma(line: Column) -> Column:
    """Every entity line but the last of a file ends with one comma."""
    return F.regexp_replace(line, ",$", "")


def mark_value_types(text: Column) -> Column:
    """Entity text in which each value shows its JSON type by its first character.

    Strings like ``[rec]`` get ``MARK`` in front, and numbers, booleans and arrays
    become an empty array, which is no known shape. Most lines hold neither and
    are left as they are.
    """
    marked = F.regexp_replace(text, _LOOKS_NESTED, r"$1\\u0001")
    return F.when(text.rlike(_UNUSUAL), F.regexp_replace(marked, _NO_TEXT_OR_OBJECT, r'$1[],"other":')).otherwise(text)


def unmarked(value: Column) -> Column:
    return F.when(value.startswith(MARK), F.substring(value, 2, 1 << 30)).otherwise(value)


def entity_id(e: Column, text: Column) -> Column:
    """The entity's id if it is a string; the type is looked up only in lines with some id that is none."""
    kind = F.schema_of_variant(F.try_variant_get(F.try_parse_json(text), "$.id", "variant"))
    return F.when(~text.rlike(_UNUSUAL_ID) | (kind == "STRING"), e["id"])


def parse_entity(text: Column, properties: Iterable[str] = tuple(PROPERTIES)) -> Column:
    """Struct of the declared entity fields.

    The reader keeps what it could read of a broken line, so ``_corrupt``
    holds the text of every line it could not read whole: cut-short lines,
    but also valid lines whose field shapes differ from the declared ones
    (such as ``"claims": []``). ``is_readable`` tells the two apart.
    """
    return F.from_json(text, entity_schema(properties), {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT})


def is_broken(e: Column, text: Column) -> Column:
    """The line is not a JSON object; checked in full only for lines the reader flagged."""
    kind = F.schema_of_variant(F.try_parse_json(text))
    return F.when(e[CORRUPT].isNull(), F.lit(False)).otherwise(F.coalesce(~kind.startswith("OBJECT"), F.lit(True)))


OBJECT_FIELDS = "struct<id:string,text:string,time:string,amount:string,unit:string>"


def resolve_value(v: Column) -> Column:
    """A claim value read once: ``s`` the plain string, ``o`` the object's fields.

    Objects arrive as JSON text starting with '{'; arrays (starting with
    '[') are neither and resolve to NULLs in both fields. Strings that start
    like either carry a mark.
    """
    is_object = v.startswith("{")
    return F.struct(
        F.when(~is_object & ~v.startswith("["), unmarked(v)).alias("s"),
        F.when(is_object, F.from_json(v, OBJECT_FIELDS)).alias("o"),
    )


def text_value(r: Column) -> Column:
    """A plain string as is, else the object's id, text or time, in that order."""
    o = r["o"]
    return F.coalesce(r["s"], o["id"], o["text"], o["time"])


def amount_value(r: Column) -> Column:
    """(amount text, last '/'-segment of the unit) for an amount object, else NULL."""
    o = r["o"]
    plain = F.coalesce(o["id"], o["text"], o["time"])
    return F.when(
        plain.isNull() & o["amount"].isNotNull(),
        F.struct(o["amount"].alias("amount"), F.substring_index(o["unit"], "/", -1).alias("unit")),
    )


def is_known_value(r: Column) -> Column:
    """A value of a known shape: a string, or an object with id, text, time or amount."""
    o = r["o"]
    return r["s"].isNotNull() | F.coalesce(o["id"], o["text"], o["time"], o["amount"]).isNotNull()


def statement_values(statements: Column) -> Column:
    """The claim values of a statement list, NULLs for statements without a value."""
    return F.transform(statements, lambda s: s["mainsnak"]["datavalue"]["value"])


def resolved_values(statements: Column) -> Column:
    """Resolved claim values (see ``resolve_value``) of the statements that have one."""
    present = F.filter(statement_values(statements), lambda v: v.isNotNull())
    return F.transform(present, resolve_value)


def kept_values(resolved: Column, pick: Callable[[Column], Column]) -> Column:
    """A property's values as ``pick`` reads them, in claim order (possibly empty)."""
    return F.filter(F.transform(resolved, pick), lambda x: x.isNotNull())


def empty_to_null(c: Column) -> Column:
    """An empty list becomes NULL.

    Apply it in a projection above the one that builds the list, so the list
    is built once rather than once for the test and once for the result.
    """
    return F.when(F.size(c) > 0, c)
