"""Expressions over raw client events: type normalization and typed JSON properties."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The event types a client may send, lower case.
KNOWN_EVENT_TYPES = ["view", "click", "search", "add_to_cart", "purchase", "signup", "error"]


def clean_text_key(c: Column | str) -> Column:
    """Trimmed, lower-cased form of a label such as an event type, role or op."""
    col = F.col(c) if isinstance(c, str) else c
    return F.lower(F.trim(col))


def is_known_type(c: Column | str) -> Column:
    return clean_text_key(c).isin(KNOWN_EVENT_TYPES)


# Stands after the props in an array, where only a parser that has read all of them arrives.
_END = "end of props"


def parsed_props(props: Column | str = "props") -> Column:
    """Props as a variant, null when not exactly one well-formed JSON value.

    The parser ignores text after a value, so the props are parsed as the first of two array
    elements: text after them breaks the array or moves the second.  Of repeated keys the last
    one counts.
    """
    text = F.col(props) if isinstance(props, str) else props
    both = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END}"]')))
    return F.when(F.try_variant_get(both, "$[1]", "string") == _END, F.try_variant_get(both, "$[0]", "variant"))


def props_is_object(v: Column) -> Column:
    """True when the parsed value is a JSON object (``{}`` included)."""
    return F.schema_of_variant(v).startswith("OBJECT")


def props_string(v: Column, key: str) -> Column:
    """The string value of a key of a JSON object; null for other JSON types or a missing key."""
    field = F.try_variant_get(v, f"$.{key}", "variant")
    return F.when(
        props_is_object(v) & (F.schema_of_variant(field) == "STRING"),
        F.try_variant_get(v, f"$.{key}", "string"))


def props_int(v: Column, key: str) -> Column:
    """The integer value of a key, null for non-integers or values outside the int range."""
    field = F.try_variant_get(v, f"$.{key}", "variant")
    return F.when(
        props_is_object(v) & (F.schema_of_variant(field) == "BIGINT"),
        F.try_variant_get(v, f"$.{key}", "int"))


def props_columns(props: Column | str = "props") -> dict[str, Column]:
    """props_valid plus the typed device, sku, q and code properties."""
    col = F.col(props) if isinstance(props, str) else props
    v = parsed_props(col)
    return {
        "props_valid": F.when(col.isNotNull(), F.coalesce(props_is_object(v), F.lit(False))),
        "device": props_string(v, "device"),
        "sku": props_string(v, "sku"),
        "q": props_string(v, "q"),
        "code": props_int(v, "code"),
    }
