"""Load successive deliveries incrementally into one warehouse, and derive dimension attributes from its facts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seamark.domain.columns import (
    ALERT_TIME,
    CALENDAR_KEY,
    END_TIME,
    OPERATION_KEY,
    LINE_NO,
    OPERATIONS,
    SOURCES,
    STATS,
    VESSELS,
)
from seamark.functions import utc
from seamark.functions.parsing import parse_as
from seamark.functions.text import clean_text
from seamark.operators.dimensions import LABEL_KEY, decode_labels
from seamark.operators.joins import lookup
from seamark.operators.ordering import number_rows
from seamark.operators.shape import union_all
from seamark.plans.flat.load import summarize_store
from seamark.plans.landing.files import (
    filter_source_files,
    read_landed,
    parse_source_records,
    find_unreadable_files,
)
from seamark.plans.warehouse.load import WarehouseLoad
from seamark.session import map_concurrently, run_concurrently
from seamark.sources.csv_text import parse_headers
from seamark.sources.folders import new_run_folder
from seamark.sources.tables import materialize, write_table, write_tables

# Maps each source system's cleaned name to its flag column.
SYSTEM_FLAGS = {"registre_web": "present_web", "flux_mobile": "present_mobile"}

_YEAR_COLUMNS = ("annee_debut", "annee_fin")
_ATTRIBUTES = {
    "centre": _YEAR_COLUMNS,
    **dict.fromkeys(
        ("evenement", "moyen_alerte", "qui_alerte", "type_flotteur"),
        tuple(SYSTEM_FLAGS.values()),
    ),
}


def yearly_deliveries(
    files: DataFrame, report_dir: str
) -> dict[int, dict[str, DataFrame]]:
    """Return the lines of readable files by landing year and source. Report the other files in `unreadable_files`."""
    spark = files.sparkSession
    parsed_files = materialize(
        parse_headers(filter_source_files(files, SOURCES)).withColumn(
            "year", utc.year("landed_at")
        ),
        "opened",
    )
    write_table(find_unreadable_files(parsed_files), report_dir, "unreadable_files")

    def parse_lines(source: str) -> DataFrame:
        records = materialize(
            parse_source_records(parsed_files, source, ["year", "file_id"]), "records"
        )
        lines = number_rows(records, ["file_id", "record_no"], LINE_NO)
        return materialize(
            lines.withColumns(
                {
                    "delivered_id": F.col(OPERATION_KEY),
                    OPERATION_KEY: F.expr(parse_as(OPERATION_KEY, "bigint")),
                }
            ),
            "lines",
        )

    lines_by_source = map_concurrently(spark, SOURCES, parse_lines)
    years = sorted(year for (year,) in parsed_files.select("year").distinct().collect())
    return {
        year: {
            source: df.filter(f"year = {year}").drop("year")
            for source, df in lines_by_source.items()
        }
        for year in years
    }


def label_attributes(
    labels: DataFrame, operations: DataFrame, vessels: DataFrame
) -> DataFrame:
    """Enrich five dimensions: first and last active year for centres, source system flags for the other labels."""
    operations = operations.withColumn("year", utc.year(ALERT_TIME))
    context_columns = ["systeme_source_id", "year"]
    vessels = (
        vessels.select(OPERATION_KEY, "type_flotteur_id")
        .distinct()
        .join(operations.select(OPERATION_KEY, *context_columns), OPERATION_KEY)
    )

    def unpivot_dimension_keys(fact: DataFrame) -> DataFrame:
        key_columns = [
            F.col(f"{name}_id").alias(name)
            for name in _ATTRIBUTES
            if f"{name}_id" in fact.columns
        ]
        return fact.unpivot(context_columns, key_columns, "dim_name", "dim_id")

    usage = union_all(map(unpivot_dimension_keys, (operations, vessels))).groupBy(
        "dim_name", "dim_id", "systeme_source_id"
    )
    usage = materialize(
        usage.agg(F.min("year").alias("first"), F.max("year").alias("last")), "usage"
    )
    usage = decode_labels(usage, labels, ["systeme_source"]).withColumn(
        "system", clean_text("systeme_source")
    )
    flag_exprs = (
        F.expr(f"any(system = '{system}') as {flag}")
        for system, flag in SYSTEM_FLAGS.items()
    )
    usage = usage.groupBy("dim_name", "dim_id").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), *flag_exprs
    )
    return (
        labels.filter(F.col("dim_name").isin(*_ATTRIBUTES))
        .join(usage, ["dim_name", "dim_id"], "left")
        .selectExpr(
            *labels.columns,
            "if(dim_name = 'centre', try_cast(first as smallint), null) as annee_debut",
            "if(dim_name = 'centre' and last is not null, format_string('%04d', last), null) as annee_fin",
            *(
                f"if(dim_name = 'centre', null, {flag} is true) as {flag}"
                for flag in SYSTEM_FLAGS.values()
            ),
        )
    )


def star_append_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw tables and then each year's landed files into one warehouse, and summarize each operation."""
    warehouse_dir = new_run_folder(spark, "warehouse")
    loads = {None: WarehouseLoad.of_delivery(spark, data_dir, warehouse_dir)}
    files = read_landed(spark, data_dir)
    tables, deliveries = run_concurrently(
        spark, loads[None].run, lambda: yearly_deliveries(files, warehouse_dir)
    )
    for year, lines in deliveries.items():
        loads[year] = WarehouseLoad(lines, warehouse_dir)
        tables = loads[year].run()

    *_, latest_load = loads.values()
    operation_batches = (
        loads[year]
        .added(OPERATIONS)
        .withColumn("delivery_year", F.lit(year).cast("int"))
        for year in loads
    )
    stats = lookup(
        tables[f"fact_{STATS}"],
        latest_load.time().select("temps_id", *CALENDAR_KEY),
        ["temps_id"],
    )
    facts = {source: tables[f"fact_{source}"] for source in SOURCES} | {
        OPERATIONS: decode_labels(
            union_all(operation_batches), latest_load.labels(), ["centre", "evenement"]
        ),
        STATS: decode_labels(stats, latest_load.labels(), ["maree_port"]),
    }
    stats_columns = [*CALENDAR_KEY, "maree_port"]
    count_columns = ["n_flotteurs", "n_people_rows", "n_people"]
    summary = summarize_store(facts, stats_columns)
    return summary.select(
        OPERATION_KEY,
        "delivery_year",
        "centre",
        "evenement",
        ALERT_TIME,
        END_TIME,
        *count_columns,
        *stats_columns,
    )


def star_dimension_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the operations and vessel facts, and write five dimensions with the attributes derived from them."""
    warehouse_dir = new_run_folder(spark, "warehouse")
    load = WarehouseLoad.of_delivery(
        spark, data_dir, warehouse_dir, [OPERATIONS, VESSELS]
    )
    facts = load.fact(OPERATIONS), load.fact(VESSELS)
    enriched_labels = materialize(label_attributes(load.labels(), *facts), "attributes")

    def build_dimension(name: str) -> DataFrame:
        df = enriched_labels.filter(F.col("dim_name") == name)
        return df.selectExpr(
            f"dim_id as {name}_id", "libelle", "is_active", *_ATTRIBUTES[name]
        )

    write_tables(
        {f"dim_{name}": build_dimension(name) for name in _ATTRIBUTES}, warehouse_dir
    )
    return enriched_labels.select(*LABEL_KEY, *_YEAR_COLUMNS, *SYSTEM_FLAGS.values())
