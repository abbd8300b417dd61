"""JSON carried in a URL's ``json`` query parameter: decoding it and writing it back."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

JSON_PARAM = "?json="


def url_json_param(url: Column, missing: str = "error") -> Column:
    """The JSON text in the ``json`` parameter, percent-decoded, ``+`` kept as a plus sign.

    The URL is split at the first ``?json=`` before decoding. An empty
    parameter gives ``{}``. A URL without the parameter raises an error, or
    gives NULL with ``missing="null"``; the URL itself is not put in the
    message, as it may carry a key.
    """
    at = F.locate(JSON_PARAM, url)
    raw = F.substr(url, at + F.lit(len(JSON_PARAM)))
    decoded = F.try_url_decode(F.replace(raw, F.lit("+"), F.lit("%2B")))
    text = F.when(raw == "", F.lit("{}")).otherwise(decoded)
    absent = F.raise_error(F.lit("url has no json parameter")) if missing == "error" else F.lit(None)
    return F.when(at == 0, absent.cast("string")).otherwise(text)


def url_base(url: Column) -> Column:
    """Everything up to and including ``?json=``."""
    at = F.locate(JSON_PARAM, url)
    return F.substr(url, F.lit(1), at + F.lit(len(JSON_PARAM) - 1))


def json_value(value: Column) -> Column:
    """Any value as a variant, holding what ``to_json`` of it would write."""
    return F.try_variant_get(F.parse_json(F.to_json(F.array(value))), "$[0]", "variant")


def set_json_fields(json_text: Column, fields: Mapping[str, Column]) -> Column:
    """The JSON object with the given top-level fields set (added when absent), others unchanged.

    The object is read as a map of variants, so untouched values keep their
    types and nesting exactly.
    """
    parsed = F.from_json(json_text, "map<string,variant>")
    kept = F.map_filter(parsed, lambda k, _v: ~k.isin(*fields.keys()))
    new = F.create_map(*[x for name, value in fields.items() for x in (F.lit(name), json_value(value))])
    return F.to_json(F.map_concat(kept, new))


def url_with_json(base: Column, json_text: Column) -> Column:
    """``base`` followed by the percent-encoded JSON; spaces are encoded as ``%20``."""
    return F.concat(base, F.replace(F.url_encode(json_text), F.lit("+"), F.lit("%20")))
