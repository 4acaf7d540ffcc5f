"""Store consistency checks: constraint violations, and statistics reconciled with the calendar and detail rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seamark.domain.columns import (
    ALERT_TIME,
    CALENDAR_ATTRIBUTES,
    CALENDAR_DOMAINS,
    CHILD_TABLES,
    OPERATION_KEY,
    OPERATIONS,
    PEOPLE,
    STATS,
    TEXT_WIDTHS,
    VESSEL_COUNTS,
    VESSELS,
)
from seamark.domain.store import PRIMARY_KEYS, STORED_TYPES, read_store, read_stored
from seamark.functions import utc
from seamark.functions.sql_text import (
    concat_matching_labels,
    literal,
    literals,
    explode_conditional_rows,
)
from seamark.functions.text import normalize_text, fold_constant
from seamark.operators.rules import Field, ForeignKey, TableSchema
from seamark.operators.shape import union_all, union_labelled
from seamark.operators.validation import validate_rows, explode_failures
from seamark.session import map_concurrently


def store_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphan rows and overlong text in the store, since files do not enforce database constraints."""
    store = read_store(spark, data_dir)
    operation_fk = ForeignKey(
        "parent",
        store[OPERATIONS].select(OPERATION_KEY),
        {OPERATION_KEY: OPERATION_KEY},
        OPERATION_KEY,
    )

    def find_violations(table: str) -> DataFrame:
        text_fields = [
            Field(column, max_chars=TEXT_WIDTHS[column])
            for column in STORED_TYPES[table].keys() & TEXT_WIDTHS
        ]
        schema = TableSchema(
            (Field(OPERATION_KEY, "bigint", required=True), *text_fields),
            (operation_fk,) if table in CHILD_TABLES else (),
        )
        df = store[table].selectExpr(
            f"{PRIMARY_KEYS[table]} as row_id", *sorted(schema.types)
        )
        return explode_failures(validate_rows(df, schema).rejected, ["row_id"])

    return union_labelled(map_concurrently(spark, store, find_violations), "table_name")


def stats_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find published people, injured and vessel totals that are null or do not match the operation's detail rows."""
    details = union_all(
        [
            read_stored(spark, data_dir, PEOPLE).selectExpr(
                OPERATION_KEY, "nombre as people", "dont_nombre_blesse as injured"
            ),
            read_stored(spark, data_dir, VESSELS).selectExpr(
                OPERATION_KEY, "1 as vessels"
            ),
        ]
    )
    published_exprs = {
        "people": "bigint(nombre_personnes_impliquees)",
        "injured": "bigint(nombre_personnes_blessees)",
        "vessels": " + ".join(f"bigint({column})" for column in VESSEL_COUNTS),
    }
    detail_totals = details.groupBy(OPERATION_KEY).agg(
        *(F.sum(measure).alias(measure) for measure in published_exprs)
    )
    stack_args = ", ".join(
        f"'{measure}', {expr}, coalesce({measure}, 0)"
        for measure, expr in published_exprs.items()
    )
    comparison = read_stored(spark, data_dir, STATS).join(
        detail_totals, OPERATION_KEY, "left"
    )
    comparison = comparison.selectExpr(
        OPERATION_KEY,
        f"stack({len(published_exprs)}, {stack_args}) as (measure_name, published, counted)",
    )
    return comparison.filter("published is distinct from counted")


def calendar_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find calendar attributes that do not match their row's date, and dates that differ from the alert date."""

    def build_label_expr(column: str, index_expr: str) -> str:
        return f"array({literals(map(fold_constant, CALENDAR_DOMAINS[column]))})[{index_expr}]"

    expected_exprs = {
        "annee": "year(date_operation)",
        "mois": "month(date_operation)",
        "jour": "day(date_operation)",
        "semaine": "weekofyear(date_operation)",
        "mois_texte": build_label_expr("mois_texte", "month(date_operation) - 1"),
        "jour_semaine": build_label_expr("jour_semaine", "weekday(date_operation)"),
        "est_weekend": "weekday(date_operation) >= 5",
        "date_operation": "alert_day",
    }
    stats = (
        read_stored(spark, data_dir, STATS)
        .filter("date_operation is not null")
        .selectExpr(OPERATION_KEY, *expected_exprs)
    )
    stats = stats.withColumns(
        {column: normalize_text(column) for column in ("mois_texte", "jour_semaine")}
    )
    stats = stats.withColumn("date_operation", utc.to_utc_date("date_operation"))
    alerts = read_stored(spark, data_dir).select(
        OPERATION_KEY, utc.to_utc_date(ALERT_TIME).alias("alert_day")
    )
    mismatch_checks = {
        f"{column} != ({expr})": [
            literal(column),
            f"string({column})",
            f"string({expr})",
        ]
        for column, expr in expected_exprs.items()
    }
    mismatches_expr = explode_conditional_rows(
        mismatch_checks, ["column_name", "found_value", "expected_value"]
    )
    return stats.join(alerts, OPERATION_KEY, "left").selectExpr(
        OPERATION_KEY, mismatches_expr
    )


def calendar_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find (date, phase of day) keys with conflicting calendar attributes, which would collide in a time dimension."""
    key_columns = ["calendar_day", "phase_journee"]
    stats = read_stored(spark, data_dir, STATS).filter("date_operation is not null")
    variants = (
        stats.withColumn("calendar_day", utc.to_utc_date("date_operation"))
        .groupBy(*key_columns, *CALENDAR_ATTRIBUTES)
        .count()
    )
    conflict_conditions = {
        column: f"min({column}) != max({column}) or count({column}) not in (0, count(*))"
        for column in CALENDAR_ATTRIBUTES
    }
    key_summary = variants.groupBy(key_columns).agg(
        F.sum("count").alias("n_rows"),
        F.count("*").alias("n_variants"),
        F.expr(concat_matching_labels(conflict_conditions)).alias(
            "conflicting_columns"
        ),
    )
    return key_summary.filter("n_variants > 1")
