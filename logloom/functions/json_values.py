"""Strict parsing and lossless serialization of JSON record values.

``from_json`` is too permissive for auditing a log: it accepts single quotes and trailing text, and coerces
numbers to strings. Values are therefore parsed as VARIANT, which preserves each field's JSON type. A field
is null if the value is not exactly one JSON object, or if the field is missing, null or of another type.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    concat,
    from_json,
    get,
    lit,
    lower,
    map_from_arrays,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    replace,
    right,
    schema_of_variant,
    sha2,
    substring,
    to_json,
    transform,
    transform_values,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FractionalType,
    IntegralType,
    LongType,
    MapType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from logloom.functions.numbers import finite_or_null
from logloom.functions.planning import with_pushdown_barrier
from logloom.functions.times import iso_text, parse_iso_time

PARSED = "_parsed"

# Spark processes VARIANT recursively, and a stack overflow kills the executor. This nesting depth is always safe.
_MAX_SAFE_DEPTH = 100
_CONTAINER_TYPES = ("array<boolean>", "map<string, boolean>")

# Maps the scalar type names reported by ``schema_of_variant`` to JSON types.
_JSON_TYPES = {
    "BIGINT": "number",
    "BOOLEAN": "boolean",
    "DECIMAL": "number",
    "DOUBLE": "number",
    "STRING": "string",
    "VOID": "null",
}

# The default parser limits strings to 20 million characters, numbers to 1,000 digits and nesting to 1,000 levels.
_LARGE_JSON_OPTIONS = {
    "maxStringLen": str(2**31 - 1),
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

# The parser's field name length limit is not configurable, and long numbers take quadratic time to parse. These
# patterns split the text so that each oversized name or number is a separate segment.
_STRING_CHAR = r'(?:[^"\\\x00-\x1F]|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})'
_NUMBER_CHAR = "[-+.eE0-9]"
_OVERSIZED_NAME = rf'"{_STRING_CHAR}{{25001,}}+"'
_OVERSIZED_NUMBER = rf"(?={_NUMBER_CHAR}{{1000}})-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][-+]?[0-9]++)?"
_REGULAR_STRING = rf'"{_STRING_CHAR}{{0,25000}}+"|"{_STRING_CHAR}*+"(?!\s*:)'
_REGULAR_SEGMENT = rf'(?:[^-+.eE0-9"]++|{_NUMBER_CHAR}{{1,999}}+(?!{_NUMBER_CHAR})|{_REGULAR_STRING})++'
_SEGMENT_PATTERN = rf"{_REGULAR_SEGMENT}|{_OVERSIZED_NAME}|{_NUMBER_CHAR}++|[\s\S]++"
_ALIAS_PREFIX = "outsized name "
_UP_TO_BRACKET = rf'(?:"{_STRING_CHAR}*+"|[^"\[\]{{}}])*+[\[\]{{}}]'


def parse(df: DataFrame, column: str = "record_value") -> DataFrame:
    """Parse ``column`` once, for use by `readable`, `field`, `absent`, `members` and `shape`."""
    candidate, verified = _parse_steps(column)
    return with_pushdown_barrier(
        df.withColumn(PARSED, candidate).withColumn(PARSED, verified), PARSED
    )


def decode(df: DataFrame, schema: str, column: str = "record_value") -> DataFrame:
    """Add a ``readable`` flag and a column for each leaf field of the DDL ``schema``; ``data.id`` becomes ``id``.

    Each field is a separate column, so column pruning skips extracting those that a query does not use.
    """
    return (
        parse(df, column)
        .withColumns({"readable": readable(), **_build_field_columns(schema)})
        .drop(PARSED)
    )


def field_names(schema: str) -> list[str]:
    """Return the names of the field columns that `decode` adds for a schema."""
    return list(_build_field_columns(schema))


def readable() -> Column:
    """Return whether the parsed text was exactly one JSON object."""
    return col(PARSED).isNotNull()


def field(name: str, data_type: str = "string") -> Column:
    """Extract a field such as ``data.id``. ``bigint`` accepts only JSON integers; ``double`` accepts any number."""
    return _extract_typed_value(col(PARSED), _path(name), DataType.fromDDL(data_type))


def absent(name: str) -> Column:
    """Return whether a field is missing or JSON null. A value of any other type counts as present."""
    return try_variant_get(PARSED, _path(name), "string").isNull()


def members(name: str = "") -> Column:
    """Return the top-level or named object as a map of field names to VARIANT, or null for a non-object."""
    return try_variant_get(PARSED, _path(name), "map<string, variant>")


def resolve_field_name(name: Column, column: str = "record_value") -> Column:
    """Resolve a `members` key to its original name in ``column``. Only names too long for the parser are aliased."""
    oversized_names = transform(_split_segments(column), _extract_oversized_name)
    original_name = get(
        F.filter(oversized_names, lambda full_name: _make_alias(full_name) == name), 0
    )
    return coalesce(when(name.startswith(_ALIAS_PREFIX), original_name), name)


def shape(column: str = "record_value") -> Column:
    """Return a schema fingerprint that two objects from ``column`` share only if their field names and types match."""
    variant_schema = schema_of_variant(try_variant_get(PARSED, _path(""), "variant"))
    return when(
        regexp_count(column, lit(r"[\[{]")) <= _MAX_SAFE_DEPTH, variant_schema
    ).otherwise(sha2(column, 256))


def json_type(variant: Column) -> Column:
    """Return the JSON type of a VARIANT: array, boolean, null, number, object or string."""
    type_map = map_from_arrays(lit(list(_JSON_TYPES)), lit(list(_JSON_TYPES.values())))
    scalar_type = try_element_at(
        type_map, regexp_extract(schema_of_variant(variant), "^[A-Z]+", 0)
    )
    return coalesce(_container_type(variant, "$"), scalar_type)


def encode(*fields: Column | str) -> Column:
    """Serialize the given columns as a JSON object, including null fields."""
    return to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def struct_to_json(struct: Column, schema: str) -> Column:
    """Serialize a struct of the DDL ``schema`` as JSON that `json_to_struct` can read back."""
    return to_json(
        _to_json_compatible(struct, StructType.fromDDL(schema)),
        {"ignoreNullFields": "false"},
    )


def json_to_struct(text: Column, schema: str) -> Column:
    """Parse like `decode`, but into a single struct column that is null unless the text is exactly one JSON object."""

    def to_struct(parsed: Column) -> Column:
        return when(
            _has_valid_checksum(parsed, text),
            _extract_typed_value(parsed, _path(""), StructType.fromDDL(schema)),
        )

    return transform(array(_parse_with_checksum(text)), to_struct)[0]


def to_json_compatible_columns(schema: StructType) -> list[Column]:
    """Convert a table's columns to JSON-compatible types: decimals to doubles, timestamps to ISO-8601 strings.

    Raises ``TypeError`` for types with no JSON representation, such as binary data and intervals.
    """
    return [
        _to_json_compatible(col(column.name), column.dataType).alias(column.name)
        for column in schema
    ]


def json_read_type(data_type: DataType) -> str:
    """Return the type to pass to `field` to read back a scalar column written by `to_json_compatible_columns`."""
    match data_type:
        case IntegralType():
            return "bigint"
        case FractionalType():
            return "double"
        case TimestampType():
            return "timestamp_ntz"
        case DateType():
            return "string"
    return data_type.simpleString()


@cache
def _parse_steps(column: str) -> tuple[Column, Column]:
    text, parsed = col(column), col(PARSED)
    return _parse_with_checksum(text), when(_has_valid_checksum(parsed, text), parsed)


def _parse_with_checksum(text: Column) -> Column:
    """Parse the text as ``[text, checksum]`` to detect trailing content, which the parser would otherwise ignore."""
    wrapped = concat(lit("["), text, lit(","), xxhash64(text).cast("string"), lit("]"))
    return when(
        text.rlike(r"\A\s*\{"),
        coalesce(try_parse_json(wrapped), _parse_oversized(wrapped)),
    )


def _has_valid_checksum(parsed: Column, text: Column) -> Column:
    """Check that the second element is the checksum, which holds only if the text was exactly one JSON value."""
    return try_variant_get(parsed, "$[1]", "bigint") == xxhash64(text)


def _parse_oversized(text: Column) -> Column:
    """Retry text the default parser rejects, just as strictly but with `_LARGE_JSON_OPTIONS` and no nesting limit."""

    def parse_variant(json_text: Column) -> Column:
        return get(
            from_json(
                concat(lit("["), json_text, lit("]")),
                "array<variant>",
                _LARGE_JSON_OPTIONS,
            ),
            0,
        )

    def validate_and_parse(json_text: Column) -> Column:
        # The parser checks the syntax of a skipped field without recursion.
        wrapped = concat(lit('{"skipped":'), json_text, lit(',"valid":true}'))
        validation = from_json(
            wrapped,
            "valid boolean",
            {**_LARGE_JSON_OPTIONS, "maxNestingDepth": str(2**31 - 1)},
        )
        return when(
            validation["valid"],
            coalesce(
                parse_variant(json_text), parse_variant(_truncate_nesting(json_text))
            ),
        )

    return transform(
        array(array_join(transform(_split_segments(text), _shorten_segment), "")),
        validate_and_parse,
    )[0]


def _split_segments(text: Column | str) -> Column:
    return regexp_extract_all(text, lit(_SEGMENT_PATTERN), 0)


def _shorten_segment(piece: Column) -> Column:
    """Alias an oversized name (see `resolve_field_name`), or round an oversized number to the nearest double."""
    alias = concat(lit('"'), _make_alias(_extract_oversized_name(piece)), lit('"'))
    number = replace(
        piece.try_cast("double").cast("string"), lit("Infinity"), lit("1e999")
    )
    # Add an exponent so that a whole number is not parsed as an integer.
    as_double = when(lower(number).contains("e"), number).otherwise(
        concat(number, lit("e0"))
    )
    return coalesce(
        alias, when(piece.rlike(rf"\A{_OVERSIZED_NUMBER}\z"), as_double), piece
    )


def _extract_oversized_name(piece: Column) -> Column:
    unquoted = get(
        from_json(
            concat(lit("["), piece, lit("]")), "array<string>", _LARGE_JSON_OPTIONS
        ),
        0,
    )
    return when(piece.rlike(rf"\A{_OVERSIZED_NAME}\z"), unquoted)


def _make_alias(name: Column) -> Column:
    return concat(lit(_ALIAS_PREFIX), sha2(name, 256))


def _truncate_nesting(json_text: Column) -> Column:
    """Empty the arrays and objects at `_MAX_SAFE_DEPTH`, keeping the JSON valid. No declared field is that deep."""

    def append_segment(acc: Column, piece: Column) -> Column:
        bracket = right(piece, lit(1))
        depth = acc["depth"] + when(bracket.isin("[", "{"), 1).otherwise(-1)
        retained = when(acc["depth"] < _MAX_SAFE_DEPTH, piece).when(
            depth < _MAX_SAFE_DEPTH, bracket
        )
        return F.struct(
            depth.alias("depth"),
            coalesce(concat(acc["kept"], retained), acc["kept"]).alias("kept"),
        )

    initial = F.struct(lit(0).alias("depth"), lit("").alias("kept"))
    return aggregate(
        regexp_extract_all(json_text, lit(_UP_TO_BRACKET), 0), initial, append_segment
    )["kept"]


def _to_json_compatible(column: Column, data_type: DataType) -> Column:
    match data_type:
        case StringType() | BooleanType() | IntegralType() | DateType():
            return column
        case FractionalType():
            return finite_or_null(column.cast("double"))
        case TimestampType() | TimestampNTZType():
            return iso_text(column)
        case ArrayType():
            return transform(
                column, lambda item: _to_json_compatible(item, data_type.elementType)
            )
        case MapType(keyType=StringType()):
            return transform_values(
                column, lambda _, item: _to_json_compatible(item, data_type.valueType)
            )
        case StructType():
            fields = [
                _to_json_compatible(column[f.name], f.dataType).alias(f.name)
                for f in data_type
            ]
            return when(column.isNotNull(), F.struct(*fields))
    raise TypeError(f"JSON cannot carry values of type {data_type.simpleString()}")


def _path(name: str) -> str:
    return f"$[0].{name}" if name else "$[0]"


@cache
def _build_field_columns(schema: str) -> dict[str, Column]:
    def flatten_fields(path: str, struct: StructType) -> Iterator[tuple[str, Column]]:
        for f in struct:
            if isinstance(f.dataType, StructType):
                yield from flatten_fields(f"{path}.{f.name}", f.dataType)
            else:
                yield f.name, _extract_typed_value(
                    col(PARSED), f"{path}.{f.name}", f.dataType
                )

    leaf_columns = list(flatten_fields(_path(""), StructType.fromDDL(schema)))
    if len(dict(leaf_columns)) < len(leaf_columns):
        raise ValueError(f"two fields would become columns of the same name: {schema}")
    return dict(leaf_columns)


def _extract_typed_value(variant: Column, path: str, data_type: DataType) -> Column:
    match data_type:
        case StructType():
            return F.struct(
                *(
                    _extract_typed_value(variant, f"{path}.{f.name}", f.dataType).alias(
                        f.name
                    )
                    for f in data_type
                )
            )
        case ArrayType():
            items = try_variant_get(variant, path, "array<variant>")
            return transform(
                items,
                lambda item: _extract_typed_value(item, "$", data_type.elementType),
            )
        case TimestampNTZType():
            return parse_iso_time(try_variant_get(variant, path, "string"))
    expected_type = data_type.simpleString()
    value = try_variant_get(variant, path, expected_type)
    actual_type = schema_of_variant(try_variant_get(variant, path, "variant"))
    match data_type:
        case DoubleType():
            return when(
                value.isNotNull() & actual_type.rlike("^(BIGINT|DECIMAL|DOUBLE)"), value
            )
        case LongType() | BooleanType():
            return when(
                value.isNotNull() & (actual_type == expected_type.upper()), value
            )
        case StringType():
            looks_nested = substring(value, 1, 1).isin("[", "{")
            is_string = when(
                looks_nested, _container_type(variant, path).isNull()
            ).otherwise(actual_type == "STRING")
            return when(is_string, value)
    raise TypeError(f"JSON fields cannot be read as {expected_type}")


def _container_type(variant: Column, path: str) -> Column:
    is_array, is_object = (
        try_variant_get(variant, path, target_type).isNotNull()
        for target_type in _CONTAINER_TYPES
    )
    return when(is_array, "array").when(is_object, "object")
