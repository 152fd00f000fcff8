"""String column expressions for JSON documents, URLs and directory names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from marketlake.domain import FREQUENCIES
from marketlake.functions.numbers import is_full_match

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_json(text: Column | str, schema: str) -> Column:
    """Parse JSON into a struct with the DDL ``schema``, returning null unless the input is exactly one JSON value.

    ``from_json`` ignores trailing content after the first value. To detect it, the input is wrapped in an array with
    a sentinel that it can't contain (its own hash), and that sentinel must be parsed as the second and last element.
    """
    sentinel = F.xxhash64(text)
    wrapped = F.concat(
        F.lit("["), text, F.lit(',{"_seal":'), sentinel.cast("string"), F.lit("}]")
    )
    parsed = F.from_json(
        wrapped,
        ArrayType(StructType.fromDDL(schema).add("_seal", "long")),
        _STRICT_JSON_OPTIONS,
    )
    validated = F.filter(
        F.array(parsed),
        lambda pair: (F.size(pair) == 2) & (F.get(pair, 1)["_seal"] == sentinel),
    )
    return F.get(F.get(validated, 0), 0)


def url_file_name(url: Column) -> Column:
    """Extract the last segment of a URL's path. Unlike ``parse_url``, this accepts URLs with unescaped characters."""
    path = F.regexp_extract(
        url, r"\A(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://[^/?#]*)?([^?#]*)", 1
    )
    return F.substring_index(path, "/", -1)


def frequency_code(freq: Column) -> Column:
    """Map a frequency to its API code, or null if the frequency is unknown."""
    map_entries = ", ".join(
        f"'{label}', '{spec.code}'" for label, spec in FREQUENCIES.items()
    )
    return F.try_element_at(F.expr(f"map({map_entries})"), freq)


def digest_label(text: Column) -> Column:
    """Build a directory name from a sanitized prefix and a hash, unique even on case-insensitive file systems."""
    sanitized_prefix = F.regexp_replace(F.substring(text, 1, 24), "[^A-Za-z0-9]", "-")
    return F.concat(sanitized_prefix, F.lit("~"), F.substring(F.sha2(text, 256), 1, 32))


def symbol_label(symbol: Column) -> Column:
    """Return a symbol's directory name: the symbol itself if it is safe on all file systems, otherwise a hashed name."""
    return F.when(is_full_match(symbol, "[A-Z0-9-]{1,64}"), symbol).otherwise(
        digest_label(symbol)
    )
