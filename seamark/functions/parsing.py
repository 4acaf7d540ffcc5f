"""Strict parsing of strings into typed values.

Spark's casts are both too lenient (a bare year is a timestamp, '1e3' a double) and too strict ('3.0' is not an
integer), so the format is validated first. Surrounding spaces and case are ignored; unparseable values become null.
"""

from seamark.functions.sql_text import literal

TRUE_VALUES = ("true", "t", "yes", "y", "on", "1")
FALSE_VALUES = ("false", "f", "no", "n", "off", "0")

_NUMBER_PATTERN = r"[+-]?\d{1,18}(?:\.\d{1,18})?"
_INTEGER_PATTERN = r"[+-]?\d{1,18}(?:\.0{1,18})?"
_DATE_PATTERN = r"(?:19\d\d|20\d\d|2100)-\d\d-\d\d"
_TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?"
_TIMEZONE_PATTERN = r"(?:[Zz]|[+-](?:0\d|1[0-3])(?::[0-5]\d)?|[+-]14(?::00)?)"


def parse_as(expr: str, data_type: str) -> str:
    """Return SQL that parses the SQL expression `expr` as `data_type`. Dates use the parsed timestamp's UTC day."""
    match data_type.partition("(")[0]:
        case "string":
            return expr
        case "double" | "decimal":
            return f"if({_matches_pattern(expr, _NUMBER_PATTERN)}, try_cast({expr} as {data_type}), null)"
        case "bigint" | "int" | "smallint":
            # Fast path: most counts are a single digit, which the cast validates correctly without the regex.
            integer_branch = f"when {_matches_pattern(expr, _INTEGER_PATTERN)} then substring_index({expr}, '.', 1)"
            return f"try_cast(case when octet_length({expr}) = 1 then {expr} {integer_branch} end as {data_type})"
        case "boolean":
            pairs = ", ".join(
                f"'{falsy}', false, '{truthy}', true"
                for falsy, truthy in zip(FALSE_VALUES, TRUE_VALUES, strict=True)
            )
            return f"try_element_at(map({pairs}), lower(trim({expr})))"
        case "timestamp":
            return f"try_cast({_with_default_timezone(expr)} as timestamp)"
        case "date":
            return f"date_from_unix_date(int(floor(unix_seconds({parse_as(expr, 'timestamp')}) / 86400)))"
    raise ValueError(f"text cannot be read as {data_type}")


def _matches_pattern(expr: str, pattern: str) -> str:
    return f"{expr} rlike {literal(rf'\A *{pattern} *\z')}"


def _with_default_timezone(expr: str) -> str:
    """Return SQL that defaults timestamp strings without a zone to UTC, so the session time zone has no effect."""
    normalized = f"upper(trim({expr}))"
    return (
        f"case when {_matches_pattern(expr, f'{_DATE_PATTERN}[ Tt]{_TIME_PATTERN}{_TIMEZONE_PATTERN}')} then {normalized} "
        f"when {_matches_pattern(expr, _DATE_PATTERN)} then concat({normalized}, 'T00:00:00Z') "
        f"when {_matches_pattern(expr, f'{_DATE_PATTERN}[ Tt]{_TIME_PATTERN}')} then concat({normalized}, 'Z') end"
    )
