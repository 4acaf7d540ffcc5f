"""Serialize rows to JSON row images and parse them back with strict types. Arguments are SQL expressions."""

from collections.abc import Mapping

from seamark.functions.parsing import parse_as
from seamark.functions.sql_text import literal, name

_TIMESTAMP_FORMAT = literal("yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx")
_WRITE_OPTIONS = f"map('ignoreNullFields', 'false', 'timeZone', 'UTC', 'timestampFormat', {_TIMESTAMP_FORMAT})"
_READ_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
_JSON_STRING_TYPES = ("string", "timestamp")


def serialize_row_image(struct: str, types: Mapping[str, str]) -> str:
    """Return SQL that serializes a struct to JSON, keeping nulls and writing NaN as null. A null struct stays null."""
    field_exprs = []
    for field, data_type in types.items():
        value = f"{struct}.{name(field)}"
        field_exprs.append(
            f"{f'nanvl({value}, null)' if data_type == 'double' else value} as {name(field)}"
        )
    return f"if({struct} is null, null, to_json(struct({', '.join(field_exprs)}), {_WRITE_OPTIONS}))"


def parse_row_image(json_expr: str, types: Mapping[str, str]) -> str:
    """Return a SQL generator expression that parses a row image into a single typed struct.

    A field is null if it is missing, null or of the wrong JSON type, or if the input is not a JSON object. The struct
    itself is never null. Using a generator ensures it is evaluated once, however many later steps use its fields.
    """
    return f"explode({_parse_images([json_expr], types)})"


def row_images_equal(left: str, right: str, types: Mapping[str, str]) -> str:
    """Return a SQL predicate comparing all typed fields of two row images, parsing only if their text differs."""
    return f"({left} <=> {right} or exists(array({_parse_images([left, right], types)}), pair -> pair[0] = pair[1]))"


def is_json_object(json_expr: str) -> str:
    """Return a SQL predicate that checks for exactly one well-formed JSON object with no trailing content."""
    return f"exists(array({_parse_with_sentinel(json_expr, {})}), parsed -> ({_is_fully_parsed('parsed')}) is true)"


def _parse_images(json_exprs: list[str], types: Mapping[str, str]) -> str:
    parsed = f"array({', '.join(_parse_with_sentinel(json_expr, types) for json_expr in json_exprs)})"
    objects = f"transform({parsed}, parsed -> if({_is_fully_parsed('parsed')}, parsed[0], null))"
    return f"transform({objects}, object -> {_to_typed_struct('object', types)})"


def _parse_with_sentinel(json_expr: str, types: Mapping[str, str]) -> str:
    """Return SQL for an array containing the parsed row image followed by a sentinel.

    `from_json` coerces any JSON value into a string field and ignores trailing content. Two workarounds make it
    strict. First, a space is inserted after each unescaped quote: it has no effect after a closing quote, and after
    an opening quote it tags keys and actual JSON strings. Second, the sentinel is parsed as the second element only
    if the input contains exactly one value.
    """
    escaped = rf"""if(contains({json_expr}, '\\"'), '\\" ', '')"""
    padded = rf"""replace(replace({json_expr}, '"', '" '), {escaped}, '\\"')"""
    read_types = {
        name(f" {field}"): "string" if data_type in _JSON_STRING_TYPES else data_type
        for field, data_type in types.items()
    }
    schema = f"array<struct<{''.join(f'{field}: {data_type}, ' for field, data_type in read_types.items())}closed: boolean>>"
    return f"""from_json(concat('[', {padded}, ',{{"closed":true}}]'), {literal(schema)}, {_READ_OPTIONS})"""


def _is_fully_parsed(parsed: str) -> str:
    return f"array_size({parsed}) = 2 and get({parsed}, 0) is not null and get({parsed}, 1).closed"


def _to_typed_struct(parsed: str, types: Mapping[str, str]) -> str:
    field_exprs = []
    for field, data_type in types.items():
        value = f"{parsed}.{name(f' {field}')}"
        if data_type == "string":
            value = f"if(startswith({value}, ' '), substring({value}, 2), null)"
        elif data_type == "timestamp":
            value = parse_as(value, data_type)
        field_exprs.append(f"{value} as {name(field)}")
    return f"struct({', '.join(field_exprs)})"
