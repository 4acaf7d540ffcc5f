"""Cross-table reports on the store. Child rows are aggregated per operation before being joined to their parent."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seamark.domain.columns import (
    ALERT_TIME,
    CALENDAR_DOMAINS,
    END_TIME,
    OPERATION_KEY,
    OPERATIONS,
    PEOPLE,
    STATS,
    VESSELS,
)
from seamark.domain.store import read_store, read_stored
from seamark.functions import utc
from seamark.functions.text import (
    clean_text,
    clean_text_columns,
    normalize_text,
    fold_constant,
)
from seamark.operators.joins import lookup
from seamark.operators.ordering import KeyOrder
from seamark.sources.tables import materialize

# Placeholder registration for unregistered vessels, after text cleaning.
UNREGISTERED = "sans numero"

# Accuracy for percentile_approx: the relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def operation_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one denormalized row per operation with vessel and people aggregates, main outcome and two statistics."""
    store = read_store(spark, data_dir)
    vessel_summary = (
        store[VESSELS]
        .groupBy(OPERATION_KEY)
        .agg(
            F.count("*").alias("n_flotteurs"),
            F.sort_array(F.collect_set("type_flotteur")).alias("types"),
        )
    )
    outcome_totals = (
        store[PEOPLE]
        .groupBy(OPERATION_KEY, "resultat_humain")
        .agg(
            F.expr("coalesce(sum(nombre), 0) as n_people"),
            F.sum("dont_nombre_blesse").alias("n_injured"),
        )
    )
    outcome_sort_key = "if(resultat_humain is null, null, (-n_people, resultat_humain))"
    people_summary = outcome_totals.groupBy(OPERATION_KEY).agg(
        F.sum("n_people").alias("n_people"),
        F.sum("n_injured").alias("n_injured"),
        F.min_by("resultat_humain", F.expr(outcome_sort_key)).alias("main_outcome"),
    )
    joined = (
        store[OPERATIONS]
        .join(vessel_summary, OPERATION_KEY, "left")
        .join(people_summary, OPERATION_KEY, "left")
        .join(store[STATS], OPERATION_KEY, "left")
    )
    return joined.selectExpr(
        OPERATION_KEY,
        "centre",
        "evenement",
        ALERT_TIME,
        "coalesce(n_flotteurs, 0) as n_flotteurs",
        "if(array_size(types) > 0, array_join(types, '|'), null) as vessel_types",
        "coalesce(n_people, 0) as n_people",
        "coalesce(n_injured, 0) as n_injured",
        "main_outcome",
        "phase_journee",
        "distance_cote_metres",
    )


def casualties_by_centre_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count operations and people involved, rescued and lost per cleaned centre and year, with year-on-year change."""
    measures = {
        "n_operations": "1",
        "n_people": "nombre_personnes_impliquees",
        "n_rescued": "nombre_personnes_secourues",
        "n_lost": "nombre_personnes_deces_disp",
    }
    operations = read_stored(spark, data_dir).join(
        read_stored(spark, data_dir, STATS), OPERATION_KEY, "left"
    )
    raw_centre_totals = operations.groupBy(
        "centre", utc.year(ALERT_TIME).alias("alert_year")
    ).agg(
        *(
            F.expr(f"coalesce(sum({column}), 0) as {measure}")
            for measure, column in measures.items()
        )
    )
    yearly_totals = raw_centre_totals.withColumn(
        "centre", clean_text("centre")
    ).groupBy("centre", "alert_year")
    yearly_totals = yearly_totals.agg(
        *(F.sum(measure).alias(measure) for measure in measures)
    )
    previous_row = F.lag(F.struct("alert_year", "n_operations")).over(
        Window.partitionBy("centre").orderBy("alert_year")
    )
    return yearly_totals.withColumn("previous", previous_row).selectExpr(
        *yearly_totals.columns,
        "try_divide(n_lost, n_people) as lost_share",
        "if(previous.alert_year = alert_year - 1, n_operations - previous.n_operations, null) as operations_change",
    )


def calendar_order_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count operations and people by month, weekday and phase of day, ranked in calendar order with unknowns last."""
    people_expr = "coalesce(nombre_personnes_impliquees, 0) as n_people"
    stats = read_stored(spark, data_dir, STATS).selectExpr(
        *CALENDAR_DOMAINS, "1 as n_operations", people_expr
    )
    aggregations = F.sum("n_operations").alias("n_operations"), F.sum("n_people").alias(
        "n_people"
    )
    raw_label_totals = stats.groupBy(*CALENDAR_DOMAINS).agg(*aggregations)
    index_exprs, label_exprs = {}, {}
    for column, labels in CALENDAR_DOMAINS.items():
        label_position = F.array_position(
            F.lit([*map(fold_constant, labels)]), normalize_text(column)
        )
        index_exprs[column] = F.when(label_position > 0, label_position.cast("int") - 1)
        label_exprs[column] = F.get(F.lit(list(labels)), F.col(column))
    calendar_totals = (
        raw_label_totals.withColumns(index_exprs)
        .groupBy(*index_exprs)
        .agg(*aggregations)
    )
    # The calendar domains limit this unpartitioned window to 13 x 8 x 5 rows.
    list_position = (
        F.row_number()
        .over(Window.orderBy(*map(F.asc_nulls_last, index_exprs)))
        .alias("list_position")
    )
    return calendar_totals.select(
        *index_exprs, list_position, "n_operations", "n_people"
    ).withColumns(label_exprs)


def repeat_vessels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find registered vessels involved in multiple operations, with the shortest gap between consecutive alerts."""
    registrations = read_stored(spark, data_dir, VESSELS).selectExpr(
        OPERATION_KEY, "numero_immatriculation as registration"
    )
    registrations = registrations.filter("registration is not null")
    vessels = clean_text_columns(registrations).filter(
        F.col("registration") != UNREGISTERED
    )
    alerts = read_stored(spark, data_dir).selectExpr(
        OPERATION_KEY, f"{ALERT_TIME} as alert"
    )
    vessel_alerts = materialize(
        lookup(
            vessels, alerts, [OPERATION_KEY], "inner", like=registrations
        ).distinct(),
        "calls",
    )
    vessel_alerts = KeyOrder(
        vessel_alerts, ["registration"], ["alert", OPERATION_KEY]
    ).scan(vessel_alerts, before={"previous": "alert"})
    vessels = vessel_alerts.groupBy("registration").agg(
        F.count("*").alias("n_operations"),
        F.min("alert").alias("first_alert"),
        F.max("alert").alias("last_alert"),
        F.expr(
            "min(unix_micros(alert) - unix_micros(previous)) div 1000000 as min_gap_seconds"
        ),
    )
    return vessels.filter("n_operations > 1")


def peak_concurrent_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent operations per cleaned centre and year, and when it was first reached.

    Concurrency is a running total per centre over time: +1 at each alert time and -1 at each end time.
    """
    operations = (
        read_stored(spark, data_dir)
        .filter(f"{END_TIME} > {ALERT_TIME}")
        .select("centre", ALERT_TIME, END_TIME)
    )
    deltas = clean_text_columns(operations).selectExpr(
        "centre", f"stack(2, {ALERT_TIME}, 1, {END_TIME}, -1) as (instant, step)"
    )
    aggregations = F.sum("step").alias("step"), F.expr("count_if(step > 0) as n_alerts")
    net_deltas = materialize(
        deltas.groupBy("centre", "instant").agg(*aggregations), "instants"
    )
    running_totals = (
        KeyOrder(net_deltas, ["centre"], ["instant"])
        .scan(net_deltas, totals={"n_open": "step"})
        .filter("n_alerts > 0")
    )
    return running_totals.groupBy(
        "centre", utc.year("instant").alias("alert_year")
    ).agg(
        F.sum("n_alerts").alias("n_operations"),
        F.max("n_open").alias("peak_load"),
        F.expr("min_by(instant, (-n_open, instant)) as peak_at"),
    )


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 operation duration per cleaned centre and event category."""
    duration_expr = (
        f"(unix_micros({END_TIME}) - unix_micros({ALERT_TIME})) div 1000000 as seconds"
    )
    completed_operations = read_stored(spark, data_dir).filter(
        f"{END_TIME} >= {ALERT_TIME}"
    )
    durations = completed_operations.selectExpr(
        "centre", "categorie_evenement", duration_expr
    )
    duration_stats = (
        clean_text_columns(durations)
        .groupBy("centre", "categorie_evenement")
        .agg(
            F.count("*").alias("n_operations"),
            F.percentile_approx("seconds", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
        )
    )
    quantile_exprs = (
        f"quantiles[{index}] as p{percentile}_seconds"
        for index, percentile in enumerate((50, 90, 99))
    )
    return duration_stats.selectExpr("* except (quantiles)", *quantile_exprs)
