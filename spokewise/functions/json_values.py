"""Strict JSON parsing: a value is accepted only if it has the JSON type expected for its field.

Payloads are parsed with an explicit schema whose leaf fields are variants. This distinguishes
missing, null and wrongly typed fields, which `from_json` alone cannot do.
"""

from functools import reduce
from operator import getitem
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.functions.conditions import holds

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Minimum and maximum supported timestamps in epoch seconds (years 1 to 9999).
_TIMESTAMP_RANGE = (-62_135_596_800, 253_402_300_799)


class Envelope(NamedTuple):
    """Payload schema with `last_updated` and an array of objects of type `entry` at `path`."""

    path: tuple[str, ...]
    entry: str

    def schema(self, entry_type: str) -> str:
        fields = f"`{self.path[-1]}`: array<{entry_type}>"
        for name in reversed(self.path[:-1]):
            fields = f"`{name}`: struct<{fields}>"
        return f"array<struct<last_updated: variant, {fields}, _checksum: string>>"

    def parse(self, json_array: Column) -> Column:
        """Parse a JSON array of payloads, returning null if it is invalid.

        JSON allows duplicate object keys but variants do not. Such input falls back to parsing
        each entry separately, so that a wrongly typed entry does not invalidate the others.
        """

        def parse_entries(item: Column) -> Column:
            raw_entries = reduce(getitem, self.path, item)
            entries = F.transform(
                raw_entries,
                lambda text: F.from_json(text, self.entry, _STRICT_JSON_OPTIONS),
            )
            return item.withField(".".join(f"`{name}`" for name in self.path), entries)

        return F.coalesce(
            F.try_variant_get(
                F.try_parse_json(json_array), "$", self.schema(self.entry)
            ),
            F.transform(
                F.from_json(json_array, self.schema("string"), _STRICT_JSON_OPTIONS),
                parse_entries,
            ),
        )


def with_parsed_payload(documents: DataFrame, envelope: Envelope) -> DataFrame:
    """Add `is_json` and `body`, the parsed payload. Fields that do not match the schema are null.

    Spark's parsers stop after the first value and ignore trailing content. To detect it, the
    payload is parsed as the first element of an array, and is valid only if the parser reaches
    the second element, a sentinel containing the payload's checksum.
    """
    checksum = F.xxhash64("payload").cast("string")
    json_array = F.concat(
        F.lit("["), "payload", F.lit(', {"_checksum": "'), checksum, F.lit('"}]')
    )
    # Explode a one-element array so the optimizer cannot duplicate the parse in downstream filters.
    parse_expr = F.struct(
        envelope.parse(json_array).alias("_items"), checksum.alias("_checksum")
    )
    parsed = documents.select("*", F.inline(F.array(parse_expr)))
    is_json = holds(F.get("_items", 1)["_checksum"] == F.col("_checksum"))
    body = F.when(is_json, F.get("_items", 0))
    return parsed.select(
        *documents.columns, is_json.alias("is_json"), body.alias("body")
    )


def _cast_variant_if(value: Column, data_type: str, is_expected_type: Column) -> Column:
    return F.when(is_expected_type, F.try_variant_get(value, "$", data_type))


def json_string(value: Column) -> Column:
    return _cast_variant_if(value, "string", F.schema_of_variant(value) == "STRING")


def json_integer(value: Column) -> Column:
    return _cast_variant_if(value, "bigint", F.schema_of_variant(value) == "BIGINT")


def json_number(value: Column) -> Column:
    return _cast_variant_if(
        value, "double", ~F.schema_of_variant(value).isin("STRING", "BOOLEAN")
    )


def json_flag(value: Column) -> Column:
    """Return true for JSON true and nonzero numbers, and false otherwise, including for null."""
    return holds(
        _cast_variant_if(value, "boolean", F.schema_of_variant(value) != "STRING")
    )


def json_epoch_seconds(value: Column) -> Column:
    """Convert integer epoch seconds to a timestamp, or null if out of range."""
    seconds = F.try_variant_get(value, "$", "bigint")
    is_valid_timestamp = (F.schema_of_variant(value) == "BIGINT") & seconds.between(
        *_TIMESTAMP_RANGE
    )
    return F.timestamp_seconds(F.when(is_valid_timestamp, seconds))
