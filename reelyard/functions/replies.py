"""Reading metadata-service replies: JSON bodies to typed fields, and the hit rule."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Members of a reply body that the catalogue keeps, with the names used downstream.
REPLY_MEMBERS = {
    "Response": "response",
    "imdbID": "imdb_id",
    "Director": "director",
    "Plot": "plot",
    "BoxOffice": "box_office_text",
    "Rated": "rated",
}
REPLY_SCHEMA = ", ".join(f"`{member}` string" for member in REPLY_MEMBERS)

_STRICT = {"allowSingleQuotes": "false"}


def parsed_body(body: Column) -> Column:
    """Struct of the kept members as strings; absent members and JSON null are null."""
    return F.from_json(body, REPLY_SCHEMA, _STRICT)


def is_json_object(body: Column) -> Column:
    """True when the whole body is exactly one JSON object.

    Spark's parser stops after the first value.  So the body is parsed as the only element of an
    array and as the only member of an object; nothing else fits both.
    """
    element = F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<map<string,string>>", _STRICT)
    member = F.from_json(F.concat(F.lit('{"body":'), body, F.lit("}")), "map<string,string>", _STRICT)
    return F.coalesce((F.size(element) == 1) & member.isNotNull(), F.lit(False))


def is_hit(http_status: Column, body: Column) -> Column:
    """A reply found a film: non-error status, JSON object body, ``Response`` exactly "True"."""
    response = parsed_body(body).getField("Response")
    return F.coalesce((http_status < 400) & is_json_object(body) & (response == "True"), F.lit(False))


def is_not_found(http_status: Column, body: Column) -> Column:
    """A reply that answered but found nothing: non-error status, JSON object, Response not "True"."""
    response = parsed_body(body).getField("Response")
    return F.coalesce(
        (http_status < 400) & is_json_object(body) & ~F.coalesce(response == "True", F.lit(False)),
        F.lit(False),
    )
