"""Validate rows against a schema in one pass, separating valid rows from rejected rows and their failure reasons."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seamark.functions.parsing import parse_as
from seamark.functions.sql_text import (
    concat_matching_labels,
    literals,
    name,
    names,
    without_codegen,
)
from seamark.operators.joins import has_hot_keys, lookup, sparse_lookup
from seamark.operators.rules import Field, ForeignKey, Rule, TableSchema, Unique
from seamark.operators.shape import filter_without_recompute
from seamark.operators.sizing import fits_broadcast_by_count, repartition_if_small
from seamark.sources.resumable import ResumableOutput

logger = logging.getLogger(__name__)

_RESULT_COLUMNS = ("reasons", "is_valid", "delivered")

# With more cast columns than this, the generated code is too long for a single Java method.
_MAX_FUSED_COLUMNS = 4

# With at least this many columns, validating a row costs significantly more than shuffling it.
_WIDE_TABLE_MIN_COLUMNS = 10


class SchemaMismatch(ValueError):
    """Raised when a DataFrame's columns do not match the declared schema."""


@dataclass(frozen=True)
class ValidationResult:
    """Validated rows: the input columns, cast where declared, followed by `reasons`, `is_valid` and `delivered`.

    `reasons` is a sorted, comma-separated list of `column:rule` failures; it is empty for a valid row.
    `delivered` holds a rejected row's raw values from before casting.
    """

    rows: DataFrame
    is_saved: bool = False

    @property
    def valid(self) -> DataFrame:
        """Rows that pass every rule, cast to the declared types."""
        return self._where("is_valid").drop(*_RESULT_COLUMNS)

    @property
    def rejected(self) -> DataFrame:
        """Invalid rows with their raw values and `reasons`, so that unparseable values can be inspected and fixed."""
        cast_cols = self.rows.schema["delivered"].dataType.names
        columns = [
            column for column in self.rows.columns if column not in _RESULT_COLUMNS
        ]
        raw_exprs = [
            f"delivered.{name(column)}" if column in cast_cols else name(column)
            for column in columns
        ]
        return self._where("not is_valid").selectExpr(*raw_exprs, "reasons")

    def _where(self, condition: str) -> DataFrame:
        return (
            self.rows.filter(condition)
            if self.is_saved
            else filter_without_recompute(self.rows, condition)
        )


def validate_rows(
    df: DataFrame, schema: TableSchema, keys_from: DataFrame | None = None
) -> ValidationResult:
    """Cast the declared columns and collect all validation failures for each row.

    A missing value (null, empty or NaN) can fail only `required`, and an unparseable one only `type`. Without `Unique`
    and `ForeignKey` rules, rows are validated independently and streaming input is supported. Those two rules scan the
    keys a second time, from `keys_from` if provided: a DataFrame with the same rows that is cheaper to compute.
    """
    df, failures = _with_declared_columns(df, schema)
    keys_from, dtypes = df if keys_from is None else keys_from, dict(df.dtypes)
    rules_by_flag = {
        f"_matched_{index}": rule for index, rule in enumerate(schema.rules)
    }

    def add_match_flags(table: DataFrame, before_cast: bool) -> DataFrame:
        for flag, rule in rules_by_flag.items():
            if (
                not isinstance(rule, Rule)
                and _can_join_before_cast(rule, schema, dtypes) == before_cast
            ):
                table = _with_match_flag(
                    table,
                    keys_from,
                    schema,
                    rule,
                    flag,
                    is_cheap=before_cast and keys_from is df,
                )
        return table

    typed_df, cast_cols = _cast_columns(
        add_match_flags(_repartition_if_wide(df), before_cast=True), schema
    )
    typed_df = add_match_flags(typed_df, before_cast=False)
    for field in schema.fields:
        failures |= _field_failure_conditions(
            field, dtypes[field.name] if field.name in cast_cols else None
        )
    for flag, rule in rules_by_flag.items():
        label = f"{rule.column}:{rule.name}" if rule.column else rule.name
        violation = _violation_sql(rule, flag)
        failures[label] = (
            f"({failures[label]}) or ({violation})" if label in failures else violation
        )

    # Spark evaluates the common subexpression once, whereas an extra projection would copy the whole row again.
    reasons = concat_matching_labels(failures)
    is_valid = f"{reasons} = ''"
    raw_fields = (
        ", ".join(
            f"{_raw_column_name(column)} as {name(column)}" for column in cast_cols
        )
        or "true as _nothing"
    )
    return ValidationResult(
        typed_df.selectExpr(
            *map(name, df.columns),
            f"{reasons} as reasons",
            f"{without_codegen(is_valid) if len(cast_cols) > _MAX_FUSED_COLUMNS else is_valid} as is_valid",
            f"if({is_valid}, null, struct({raw_fields})) as delivered",
        )
    )


def validate_and_save(
    df: DataFrame, schema: TableSchema, output: ResumableOutput, table: str
) -> ValidationResult:
    """Save the `validate_rows` result once, partitioned by `is_valid`, so either side is read without revalidating."""
    if output.has_table(table):
        # Only the output schema is needed here, and rules add no columns.
        schema = replace(schema, rules=())
    return ValidationResult(
        output.partitioned_table(table, validate_rows(df, schema).rows, "is_valid"),
        is_saved=True,
    )


def validate_status_only(
    df: DataFrame,
    schema: TableSchema,
    keep_cols: Sequence[str],
    keys_from: DataFrame | None = None,
) -> ValidationResult:
    """Run `validate_rows` on just `keep_cols` and the columns that can fail, for jobs that only need the status."""
    schema = schema.decisive()
    selected = {*keep_cols, *schema.types}
    return validate_rows(
        df.selectExpr(*(name(column) for column in df.columns if column in selected)),
        schema,
        keys_from,
    )


def cast_to_schema(df: DataFrame, schema: TableSchema) -> DataFrame:
    """Cast the declared columns without validating values, for rows whose validation status is already known."""
    df, _ = _with_declared_columns(df, schema)
    return _cast_columns(df, schema)[0].selectExpr(*map(name, df.columns))


def explode_failures(rejected_df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Return one row per validation failure, with `keep_cols`, `column_name`, `rule_name` and `failure_value`."""
    columns = [column for column in rejected_df.columns if column != "reasons"]
    values = ", ".join(f"string({name(column)})" for column in columns)
    failures = rejected_df.selectExpr(
        *map(name, keep_cols), "reasons", f"array({values}) as _values"
    )
    failures = failures.selectExpr("*", "explode(split(reasons, ',')) as _failure")
    column = "if(contains(_failure, ':'), substring_index(_failure, ':', 1), null)"
    return failures.selectExpr(
        *map(name, keep_cols),
        f"{column} as column_name",
        "substring_index(_failure, ':', -1) as rule_name",
        f"get(_values, int(array_position(array({literals(columns)}), {column})) - 1) as failure_value",
    )


def _with_declared_columns(
    df: DataFrame, schema: TableSchema
) -> tuple[DataFrame, dict[str, str]]:
    missing = schema.missing_from(df)
    undeclared = sorted(set(df.columns) - set(schema.types))
    if schema.closed and undeclared:
        raise SchemaMismatch(f"undeclared columns: {', '.join(undeclared)}")
    if not missing:
        return df, {}
    if schema.on_missing == "raise":
        raise SchemaMismatch(f"missing columns: {', '.join(missing)}")
    logger.warning("the input lacks the declared columns %s", ", ".join(missing))
    failures = (
        {f"{column}:missing": "true" for column in missing}
        if schema.on_missing == "reject"
        else {}
    )
    return (
        df.selectExpr("*", *(f"string(null) as {name(column)}" for column in missing)),
        failures,
    )


def _repartition_if_wide(df: DataFrame) -> DataFrame:
    return (
        repartition_if_small(df) if len(df.columns) >= _WIDE_TABLE_MIN_COLUMNS else df
    )


def _cast_columns(df: DataFrame, schema: TableSchema) -> tuple[DataFrame, list[str]]:
    """Return the typed DataFrame and the names of the cast columns, whose raw values are kept in extra columns."""
    fields = {field.name: field for field in schema.fields}
    select_exprs, cast_cols = [], []
    for column, dtype in df.dtypes:
        field, expr = fields.get(column), name(column)
        if field and dtype in ("double", "float"):
            expr = f"nanvl({expr}, null)"
        if field and (field.domain or dtype != field.type):
            select_exprs.append(f"{expr} as {_raw_column_name(column)}")
            expr = _cast_sql(expr, dtype, field)
            expr = (
                without_codegen(expr) if len(cast_cols) == _MAX_FUSED_COLUMNS else expr
            )
            cast_cols.append(column)
        elif field and dtype == "string":
            expr = f"if({expr} = '', null, {expr})"
        select_exprs.append(f"{expr} as {name(column)}")
    return (schema.prepare(df) if schema.prepare else df).selectExpr(
        *select_exprs
    ), cast_cols


def _cast_sql(expr: str, source_type: str, field: Field) -> str:
    if field.domain:
        return f"if({expr} in ({literals(field.domain)}), {expr}, null)"
    if source_type == "string":
        return parse_as(expr, field.type)
    cast_expr = f"try_cast({expr} as {field.type})"
    return (
        f"if({cast_expr} = {expr}, {cast_expr}, null)"
        if field.type.endswith("int")
        else cast_expr
    )


def _field_failure_conditions(field: Field, source_type: str | None) -> dict[str, str]:
    value = name(field.name)
    is_present = (
        f"{_raw_column_name(field.name)} != ''"
        if source_type == "string"
        else f"{_raw_column_name(field.name)} is not null"
    )
    is_strict = source_type and not field.lenient
    range_checks = [
        f"{value} {op} {bound}"
        for op, bound in (("<", field.low), (">", field.high))
        if bound is not None
    ]
    failures = {
        "required": field.required
        and f"{value} is null"
        + (f" and ({is_present}) is not true" if is_strict else ""),
        "type": is_strict and f"{value} is null and {is_present}",
        "range": " or ".join(range_checks),
        "length": field.max_chars is not None
        and f"length({value}) > {field.max_chars}",
    }
    return {
        f"{field.name}:{rule}": violation
        for rule, violation in failures.items()
        if violation
    }


def _can_join_before_cast(
    rule: Unique | ForeignKey, schema: TableSchema, dtypes: dict[str, str]
) -> bool:
    """Check whether casting leaves a unique key unchanged, so its join can run first, while the rows are narrower."""
    target_types = dtypes | schema.types
    return isinstance(rule, Unique) and all(
        dtypes[key] == target_types[key] in ("int", "bigint") for key in rule.keys
    )


def _with_match_flag(
    df: DataFrame,
    keys_from: DataFrame,
    schema: TableSchema,
    rule: Unique | ForeignKey,
    flag: str,
    is_cheap: bool,
) -> DataFrame:
    """Set `flag` on rows with a duplicate key or, for a foreign key, a matching parent, whose columns are also added.

    `is_cheap` indicates that the input is untransformed, so rescanning it costs less than shuffling it.
    """
    keys = list(rule.keys)
    keys_df = cast_to_schema(keys_from.select(keys), schema.only(keys))
    if isinstance(rule, ForeignKey):
        parent = rule.parent.withColumnsRenamed(
            {parent_col: child_col for child_col, parent_col in rule.keys.items()}
        )
        return lookup(
            df,
            parent.withColumn(flag, F.lit(True)),
            keys,
            like=keys_df,
            count_first=True,
        )
    if partition_keys := _parent_join_partition_keys(rule, schema, keys_df):
        # Putting the foreign key columns first lets the parent join reuse this shuffle and sort.
        key_count = f"count(*) over (partition by {names(dict.fromkeys([*partition_keys, *keys]))})"
        is_duplicate = " and ".join(
            [f"{key_count} > 1", *(f"{name(key)} is not null" for key in keys)]
        )
        return df.repartition(*map(name, partition_keys)).selectExpr(
            "*", f"{is_duplicate} as {flag}"
        )
    all_keys = (
        keys_df if rule.taken is None else keys_df.unionByName(rule.taken.select(keys))
    )
    duplicate_keys = (
        all_keys.groupBy(keys).agg((F.count("*") > 1).alias(flag)).filter(flag)
    )
    if is_cheap and len(keys) == 1 and rule.taken is None:
        return sparse_lookup(df, duplicate_keys, keys[0], like=keys_df)
    return lookup(
        df, duplicate_keys, keys, like=keys_df, expect_few=True, count_first=True
    )


def _parent_join_partition_keys(
    unique: Unique, schema: TableSchema, keys_df: DataFrame
) -> list[str]:
    """Return the unique key columns that a join to a large parent already shuffles on, unless they are skewed."""
    for rule in schema.rules:
        is_key_subset = (
            isinstance(rule, ForeignKey)
            and unique.taken is None
            and set(rule.keys) <= set(unique.keys)
        )
        if (
            is_key_subset
            and not fits_broadcast_by_count(rule.parent)
            and not has_hot_keys(keys_df, list(rule.keys))
        ):
            return list(rule.keys)
    return []


def _violation_sql(rule: Rule | Unique | ForeignKey, flag: str) -> str:
    if isinstance(rule, ForeignKey):
        return " and ".join(
            [f"{flag} is null", *(f"{name(key)} is not null" for key in rule.keys)]
        )
    return flag if isinstance(rule, Unique) else f"not ({rule.holds})"


def _raw_column_name(column: str) -> str:
    return name(f"_given_{column}")
