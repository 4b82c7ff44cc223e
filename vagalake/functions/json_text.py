"""Strict JSON parsing.

On its own, ``from_json`` ignores trailing content and may return partial results for truncated input. To detect
both, each document is wrapped in an array between two sentinel objects that hold an unguessable random number.
The array parses to exactly those three elements only if the document is a single well-formed value. The sentinel
key is ignored in the document itself, so no key is reserved.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

STRICT_PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}
# The parser's default limits would reject valid documents.
UNLIMITED_PARSER_OPTIONS = dict.fromkeys(
    ("maxNestingDepth", "maxNumLen", "maxStringLen"), str(2**31 - 1)
)
OBJECT_START_PATTERN = r"^[ \t\r\n]*\{"

# Capture the text up to the next unquoted number with a fraction or exponent, and then the number itself.
FLOAT_PREFIX_PATTERN = r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+"|-?\d++(?![.eE]))*+)'
FLOAT_PATTERN = r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)"

SENTINEL = secrets.randbits(62)
SENTINEL_KEY = f"seal_{SENTINEL}"
# Floats are masked as strings with this prefix so the parser does not reformat them.
MASKED_FLOAT_MARKER = f"kept-{SENTINEL}:"
FLOAT_PRECHECK_PATTERN = r"[:,\[]\s*-?\d+[.eE]"


def _parse_with_sentinels(text: Column, fields: Sequence[str] = ()) -> Column:
    """Parse into ``_items`` (the document between sentinels) and ``_suspect`` (null unless the record is corrupt)."""
    sentinel_json = f'{{"{SENTINEL_KEY}":"{SENTINEL}"}}'
    return F.from_json(
        F.concat(
            F.lit(f'{{"_items":[{sentinel_json},'), text, F.lit(f",{sentinel_json}]}}")
        ),
        f"_items array<struct<{', '.join([*fields, SENTINEL_KEY + ' string'])}>>, _suspect string",
        {
            **STRICT_PARSER_OPTIONS,
            **UNLIMITED_PARSER_OPTIONS,
            "columnNameOfCorruptRecord": "_suspect",
        },
    )


def _has_sentinels(parsed: Column) -> Column:
    """Check for three elements with a sentinel at each end. References ``parsed`` once to avoid re-evaluating it."""
    checks = F.transform(
        parsed["_items"][SENTINEL_KEY],
        lambda value, i: (i == 1) | value.eqNullSafe(str(SENTINEL)),
    )
    return checks.eqNullSafe(F.array_repeat(F.lit(True), 3))


def _is_well_formed(text: Column) -> Column:
    return _has_sentinels(_parse_with_sentinels(text))


def is_json_object(text: Column) -> Column:
    """Check whether the text is exactly one complete JSON object. Returns null for null input."""
    return F.when(
        text.isNotNull(), text.rlike(OBJECT_START_PATTERN) & _is_well_formed(text)
    )


def with_parsed_json(
    df: DataFrame, output_col: str, text: Column, schema_ddl: str
) -> DataFrame:
    """Parse a JSON object into the struct column ``output_col`` using ``schema_ddl``. Malformed JSON becomes null.

    A field or array element that does not match the schema becomes null while its siblings are preserved; only
    those rows are parsed again. Parsing runs inside a generator expression so the optimizer cannot inline it into
    every downstream filter.
    """

    def extract_document(parsed: Column) -> Column:
        recovered = original = F.get(parsed["_items"], 1)
        for path, element_type in _find_struct_arrays(StructType.fromDDL(schema_ddl)):
            recovered = recovered.withField(
                path,
                _parse_array_elements(
                    F.get_json_object(text, f"$.{path}"), element_type
                ),
            )
        document = F.when(parsed["_suspect"].isNull(), original).when(
            _is_well_formed(text), recovered
        )
        return F.when(_has_sentinels(parsed), document)

    parsed_df = df.withColumn(
        output_col,
        F.explode(
            F.transform(
                F.array(_parse_with_sentinels(text, [schema_ddl])), extract_document
            )
        ),
    )
    return parsed_df.withColumn(output_col, F.col(output_col).dropFields(SENTINEL_KEY))


def _find_struct_arrays(
    schema: StructType, prefix: str = ""
) -> Iterator[tuple[str, StructType]]:
    for field in schema:
        path = prefix + field.name
        data_type = field.dataType
        if isinstance(data_type, StructType):
            yield from _find_struct_arrays(data_type, f"{path}.")
        elif isinstance(data_type, ArrayType) and isinstance(
            data_type.elementType, StructType
        ):
            yield path, data_type.elementType


def _parse_array_elements(text: Column, element_type: StructType) -> Column:
    """Parse each element separately, so a non-object becomes null instead of nulling the whole array."""
    elements = F.from_json(text, "array<string>", UNLIMITED_PARSER_OPTIONS)
    return F.transform(
        elements,
        lambda x: F.when(
            x.startswith("{"), F.from_json(x, element_type, UNLIMITED_PARSER_OPTIONS)
        ),
    )


def quote_fractions(text: Column) -> Column:
    """Quote float literals so they keep their formatting when parsed as strings: ``0.00010``, not ``1.0E-4``."""
    return F.regexp_replace(text, FLOAT_PREFIX_PATTERN + FLOAT_PATTERN, '$1"$2"')


def compact_object(text: Column) -> Column:
    """Unescape non-ASCII characters in a nested object parsed as a string. Returns null for non-objects."""
    return F.when(text.startswith("{"), _unescape_surrogates(text))


def extract_nested_object(
    text: Column, document: Column, path: Sequence[str]
) -> Column:
    """Extract the object at ``path`` in :func:`compact_object` format, preserving its number formatting.

    ``document`` is ``text`` as parsed by :func:`with_parsed_json`. The parser reformats floats, so an object that
    contains any is parsed again with its floats masked as strings.
    """
    schema = reduce(
        lambda inner, key: f"struct<`{key}`: {inner}>", reversed(path), "string"
    )
    reformatted = reduce(Column.getField, path, document)
    masked = reduce(
        Column.getField,
        path,
        F.from_json(_mask_floats(text), schema, UNLIMITED_PARSER_OPTIONS),
    )
    restored = F.when(
        reformatted.rlike(FLOAT_PRECHECK_PATTERN), _unmask_floats(masked)
    ).otherwise(reformatted)
    return F.transform(F.array(restored), compact_object)[0]


def _mask_floats(text: Column) -> Column:
    return F.regexp_replace(
        text, FLOAT_PREFIX_PATTERN + FLOAT_PATTERN, f'$1"{MASKED_FLOAT_MARKER}$2"'
    )


def _unmask_floats(text: Column) -> Column:
    return F.regexp_replace(text, f'"?{MASKED_FLOAT_MARKER}([^"]+)"?', "$1")


def _unescape_surrogates(text: Column) -> Column:
    """Decode parser-escaped surrogate pairs (e.g. emoji): escape everything else, then parse as a JSON string."""
    escaped = F.replace(text, F.lit("\\\\"), F.lit(r"\u005c\u005c"))
    escaped = F.regexp_replace(escaped, r"\\(?!u005c|uD[89A-F])", r"\\u005c")
    escaped = F.replace(escaped, F.lit('"'), F.lit(r"\u0022"))
    decoded = F.get_json_object(F.concat(F.lit('["'), escaped, F.lit('"]')), "$[0]")
    return F.when(text.contains(r"\uD"), decoded).otherwise(text)


def parse_top_level_values(text: Column) -> Column:
    """Parse a JSON object into a map. Strings are decoded, nulls stay null and other values keep their JSON text."""

    def restore_value(_: Column, value: Column) -> Column:
        unmasked = F.when(
            value.contains(MASKED_FLOAT_MARKER), _unmask_floats(value)
        ).otherwise(value)
        return F.when(
            value.rlike(r"^[\[{].*\\uD"), _unescape_surrogates(unmasked)
        ).otherwise(unmasked)

    masked = F.when(text.rlike(FLOAT_PRECHECK_PATTERN), _mask_floats(text)).otherwise(
        text
    )
    return F.transform_values(
        F.from_json(masked, "map<string,string>", UNLIMITED_PARSER_OPTIONS),
        restore_value,
    )


def with_json_fields(
    df: DataFrame, column: str, keys: Iterable[str], name_fn: Callable[[str], str] = str
) -> DataFrame:
    """Extract top-level ``keys`` from the JSON object in ``column`` into string columns named ``name_fn(key)``."""
    parsed_df = df.withColumn("_values", parse_top_level_values(F.col(column)))
    return parsed_df.withColumns(
        {name_fn(key): F.col("_values")[key] for key in keys}
    ).drop("_values")
