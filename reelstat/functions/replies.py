"""Column functions for film-detail service replies.

A reply body is JSON text. Found replies carry ``Response: "True"`` and the
film fields; failures carry ``Response: "False"`` and an ``Error`` text. The
body is parsed once into a ``variant`` and every field is read from it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NOT_FOUND_ERROR = "Error getting data."
QUOTA_ERROR = "Request limit reached!"

STATUSES = ["found", "not_found", "quota", "error", "bad_json"]
CACHEABLE = ["found", "not_found"]


def parse_body(body: Column) -> Column:
    """The reply as a variant; NULL when the text is not JSON."""
    return F.try_parse_json(body)


def field(doc: Column, name: str) -> Column:
    return F.try_variant_get(doc, f"$.{name}", "string")


def reply_status(doc: Column) -> Column:
    """found, not_found, quota, error or bad_json; comparisons are exact."""
    is_object = F.coalesce(F.schema_of_variant(doc).startswith("OBJECT"), F.lit(False))
    response = field(doc, "Response")
    error = field(doc, "Error")
    return (
        F.when(~is_object, F.lit("bad_json"))
        .when(response == "True", F.lit("found"))
        .when((response == "False") & (error == NOT_FOUND_ERROR), F.lit("not_found"))
        .when(error == QUOTA_ERROR, F.lit("quota"))
        .otherwise(F.lit("error"))
    )


def split_genres(text: Column) -> Column:
    """Service genres split on the exact separator ', ', order kept."""
    return F.split(text, ", ")
