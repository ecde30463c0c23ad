"""Strict parsing of JSON record arrays, either standalone or nested in a bronze document.

Spark's JSON functions accept single quotes, unquoted ``NaN`` and trailing content, and reject a whole array when one
element has an unexpected type. These parsers always return null for invalid JSON, and null out only the mistyped
element of an array. Spark also round-trips numbers through a double, so their original text is preserved here wherever
it matters.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotelake.functions import ColumnOrName
from quotelake.schemas import IDENTITY_COLUMNS

# With the default parser limits, one oversized value in an unused field would make the whole document unreadable.
_PARSER_LIMITS = dict.fromkeys(
    ["maxNumLen", "maxStringLen", "maxNestingDepth"], str(2**31 - 1)
)
_STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}
_QUOTE_BEFORE_BRACE = r'"(?=\{|\\u007[bB])'

# Matches a valid JSON number followed by a delimiter. Quoting only these matches keeps invalid JSON invalid.
_NUMBER = r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)(?=\s*+[,}\]])"
_NEXT_NUMBER = rf'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+){_NUMBER}'
_NUMERIC_IDENTITY = rf'("(?i:{"|".join(IDENTITY_COLUMNS)})"\s*+:\s*+){_NUMBER}'


def parse_array(text: ColumnOrName, record_type: str) -> Column:
    """Parse a JSON array as ``array<record_type>``. Non-object elements become null; non-array input returns null."""

    def parse(source: Column) -> Column:
        objects = _extract_object_texts(
            source, lambda json_text: _parse_strictly(json_text, "array<string>")
        )
        return F.coalesce(
            _parse_strictly(source, f"array<{record_type}>"),
            _parse_objects(objects, record_type),
        )

    return _let(_quote_numeric_identities(text), parse)


def parse_document(text: ColumnOrName, record_type: str) -> Column:
    """Parse a bronze document as ``struct<ingestion_time, data>``, returning null unless it is one valid JSON object.

    ``data`` is handled as in :func:`parse_array`. Documents that match the schema are parsed once; the rest fall back
    to slower per-element parsing.
    """

    def parse(source: Column) -> Column:
        parsed = _parse_strictly(
            source, f"struct<ingestion_time: string, data: array<{record_type}>>"
        )
        header = _parse_strictly(source, "struct<ingestion_time: string>")
        return F.coalesce(
            parsed,
            header.withField(
                "data", _parse_objects(_extract_data_objects(source), record_type)
            ),
        )

    return _let(_quote_numeric_identities(text), parse)


def document_payloads(text: ColumnOrName) -> Column:
    """Extract the objects in a document's ``data`` array as single-line JSON strings. Other elements become null.

    To preserve their original text, numbers are wrapped in strings marked with the document's hash before parsing, and
    unwrapped afterwards.
    """

    def extract_payloads(marker: Column) -> Column:
        prefix = F.concat(F.lit('"<'), marker, F.lit(":"))
        suffix = F.concat(F.lit(":"), marker, F.lit('>"'))
        wrapped = F.regexp_replace(
            text,
            F.lit(_NEXT_NUMBER),
            F.concat(F.lit("$1"), prefix, F.lit("$2"), suffix),
        )
        return F.transform(
            _let(wrapped, _extract_data_objects),
            lambda payload: F.replace(F.replace(payload, prefix), suffix),
        )

    return _let(F.xxhash64(text).cast("string"), extract_payloads)


def field_names(payload: ColumnOrName) -> Column:
    """Return the field names of a JSON object, including duplicates."""
    return F.map_keys(F.from_json(payload, "map<string, string>", _PARSER_LIMITS))


def _quote_numeric_identities(text: ColumnOrName) -> Column:
    """Quote numeric values in identity fields, so that a symbol such as ``1.10`` is not parsed as ``1.1``."""
    return F.regexp_replace(text, _NUMERIC_IDENTITY, '$1"$2"')


def _extract_data_objects(text: Column) -> Column:
    return _extract_object_texts(
        text,
        lambda source: _parse_strictly(source, "struct<data: array<string>>")["data"],
    )


def _parse_strictly(text: Column, value_type: str) -> Column:
    # Wrap the text as the first of two map entries, keyed by its own hash so that it cannot contain the key. The parsed
    # map has exactly these two entries only if the text is a single complete JSON value.
    key = F.xxhash64(text).cast("string")
    wrapped = F.concat(
        F.lit('{"frame":{"'),
        key,
        F.lit('":'),
        text,
        F.lit(',"'),
        key,
        F.lit('":null}}'),
    )

    def unwrap_if_valid(parsed: Column) -> Column:
        wrapper = parsed["frame"]
        return F.when(
            parsed["error"].isNull() & (F.map_keys(wrapper) == F.array_repeat(key, 2)),
            F.map_values(wrapper)[0],
        )

    options = _STRICT_OPTIONS | _PARSER_LIMITS
    return _let(
        F.from_json(wrapped, f"frame map<string, {value_type}>, error string", options),
        unwrap_if_valid,
    )


def _extract_object_texts(
    text: Column, parse_elements: Callable[[Column], Column]
) -> Column:
    # Parsed as strings, the string "{}" and the object {} are identical. If such strings may be present, parse again
    # with a space inserted before their opening brace to distinguish them from objects.
    def nullify_non_objects(elements: Column) -> Column:
        is_ambiguous = text.contains('"{') | text.contains('"\\u007')
        probes = F.when(
            is_ambiguous,
            parse_elements(F.regexp_replace(text, _QUOTE_BEFORE_BRACE, '" ')),
        ).otherwise(elements)
        return F.zip_with(
            elements,
            probes,
            lambda element, probe: F.when(probe.startswith("{"), element),
        )

    return _let(parse_elements(text), nullify_non_objects)


def _parse_objects(objects: Column, record_type: str) -> Column:
    return F.transform(
        objects, lambda element: F.from_json(element, record_type, _PARSER_LIMITS)
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` references it repeatedly."""
    return F.transform(F.array(value), body)[0]
