"""Helpers for quoting and building SQL expression strings.

Projections on wide tables are built as SQL strings, which take one JVM call per column instead of one per operator.
"""

from collections.abc import Iterable, Mapping, Sequence


def name(column: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + column.replace("`", "``") + "`"


def names(columns: Iterable[str]) -> str:
    """Return a comma-separated list of quoted column names."""
    return ", ".join(map(name, columns))


def literal(text: str) -> str:
    """Quote and escape text as a SQL string literal."""
    return (
        "'" + text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{") + "'"
    )


def literals(values: Iterable[str]) -> str:
    """Return a comma-separated list of SQL string literals."""
    return ", ".join(map(literal, values))


def struct(field_exprs: Mapping[str, str]) -> str:
    """Build a SQL struct from a mapping of field names to expressions."""
    return f"struct({', '.join(f'{expr} as {name(field)}' for field, expr in field_exprs.items())})"


def concat_matching_labels(conditions: Mapping[str, str]) -> str:
    """Return SQL for the sorted, comma-separated labels whose condition is true, or an empty string if none match."""
    parts = "".join(
        f", if({conditions[label]}, {literal(label)}, null)"
        for label in sorted(conditions)
    )
    return f"concat_ws(','{parts})"


def explode_conditional_rows(
    rows: Mapping[str, Sequence[str]], columns: Sequence[str]
) -> str:
    """Return a SQL generator expression that emits one row per true condition, with its values in `columns`."""
    candidates = (
        f"if({condition}, {struct(dict(zip(columns, row, strict=True)))}, null)"
        for condition, row in rows.items()
    )
    return f"inline(array_compact(array({', '.join(candidates)})))"


def without_codegen(expr: str) -> str:
    """Wrap an expression to exclude it from whole-stage code generation.

    Whole-stage codegen compiles a projection into one Java method, and the JVM does not JIT-compile methods over
    8,000 bytes, so they run ten times slower. A projection containing a lambda is generated separately, as many
    small methods.
    """
    return f"if(exists(array(true), always -> always), {expr}, null)"
