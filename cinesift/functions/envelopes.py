"""Schema-and-payload JSON envelopes of string records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def wrap_string(payload: Column) -> Column:
    """{"schema": {"type": "string", "optional": false}, "payload": <text>}."""
    schema = F.struct(F.lit("string").alias("type"), F.lit(False).alias("optional"))
    return F.to_json(F.struct(schema.alias("schema"), payload.alias("payload")))


def whole_json(value: Column) -> Column:
    """``value`` as a variant if all of it is one JSON value, else NULL.

    The parser stops after a value and ignores what follows, so the text is read
    as the first element of an array whose second one, its length, must be there.
    """
    end = F.length(value).cast("bigint")
    both = F.try_parse_json(F.concat(F.lit("["), value, F.lit(","), end.cast("string"), F.lit("]")))
    alone = (F.try_variant_get(both, "$[1]", "bigint") == end) & F.try_variant_get(both, "$[2]", "variant").isNull()
    return F.when(alone, F.try_variant_get(both, "$[0]", "variant"))


def envelope_payload(value: Column) -> Column:
    """The string payload of an envelope, JSON escapes resolved; NULL when
    ``value`` is not a JSON object whose 'payload' member is a string."""
    parsed = whole_json(value)
    member = F.try_variant_get(parsed, "$.payload", "variant")
    is_object = F.startswith(F.schema_of_variant(parsed), F.lit("OBJECT"))
    is_string = F.schema_of_variant(member) == F.lit("STRING")
    return F.when(is_object & is_string, F.try_variant_get(parsed, "$.payload", "string"))
