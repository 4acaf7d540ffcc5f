"""Orchestrate the warehouse load: dimensions first, then the operations fact table, then its child tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seamark.domain.columns import (
    CALENDAR_KEY,
    CHILD_TABLES,
    OPERATION_KEY,
    LINE_NO,
    OPERATIONS,
    PEOPLE,
    SOURCES,
    STATS,
    VESSELS,
)
from seamark.domain.delivery import read_delivery
from seamark.domain.dimensions import ALL_DIMENSIONS, DIMENSIONS, read_labels
from seamark.domain.schemas import WAREHOUSE_SCHEMAS
from seamark.domain.store import to_ddl_schema
from seamark.operators.dimensions import LABEL_SCHEMA, decode_labels
from seamark.operators.joins import lookup
from seamark.operators.ordering import get_max_id
from seamark.operators.shape import row_counts, union_labelled
from seamark.plans.warehouse.dimensions import TIME_TABLE, load_labels, load_time
from seamark.plans.warehouse.facts import (
    FACT_ROW_IDS,
    SplitLines,
    build_fact_rows,
    fact_types,
    split_fact_lines,
)
from seamark.session import map_concurrently, shared, run_concurrently
from seamark.sources.batches import AppendOnlyTable
from seamark.sources.folders import new_run_folder
from seamark.sources.resumable import ResumableOutput
from seamark.sources.tables import content_digest, empty_table, table_path


class WarehouseLoad:
    """Append one delivery to a warehouse. Each table is written on demand, after the tables it references.

    The delivery is identified by a content digest and appends one batch with that id to each table. Loads are therefore
    idempotent: existing rows and ids are preserved, a rerun resumes an interrupted load, and a duplicate delivery is a
    no-op. Deliveries must be loaded one at a time.
    """

    def __init__(
        self,
        lines: Mapping[str, DataFrame],
        warehouse_dir: str,
        seed_labels: DataFrame | None = None,
    ):
        """`lines` holds the operations and any child sources. `seed_labels` initializes a new warehouse's labels."""
        self._spark = spark = lines[OPERATIONS].sparkSession
        self._lines = lines
        self.delivery = content_digest(lines)
        self._output = output = ResumableOutput(spark, warehouse_dir, self.delivery)
        seed_labels = (
            empty_table(spark, LABEL_SCHEMA) if seed_labels is None else seed_labels
        )
        self.labels = shared(lambda: load_labels(lines, seed_labels, output))
        self.time = shared(lambda: load_time(lines[STATS], output))
        self.quarantine = shared(self._write_quarantine)
        self._new_facts = shared(self._write_facts)
        self._sorted = shared(self._sort)

    @classmethod
    def of_delivery(
        cls,
        spark: SparkSession,
        delivery_dir: str,
        warehouse_dir: str,
        sources: Sequence[str] = SOURCES,
    ) -> "WarehouseLoad":
        """Create a load for the given sources of a delivery folder. Its `dim_labels`, if any, seeds a new warehouse."""
        lines = read_delivery(
            spark, delivery_dir, dict.fromkeys([OPERATIONS, *sources])
        )
        return cls(lines, warehouse_dir, read_labels(spark, delivery_dir))

    def run(self) -> dict[str, DataFrame]:
        """Load all 22 tables and return them by name."""
        spark = self._spark

        def load_dimensions_and_facts() -> dict[str, DataFrame]:
            dimensions, time_dimension = run_concurrently(
                spark,
                lambda: map_concurrently(spark, ALL_DIMENSIONS, self.dimension),
                self.time,
            )
            tables = {f"dim_{name}": df for name, df in dimensions.items()} | {
                TIME_TABLE: time_dimension
            }
            self._new_facts(OPERATIONS)
            map_concurrently(spark, CHILD_TABLES, self._new_facts)
            return tables | {
                f"fact_{source}": self._fact_table(source).read() for source in SOURCES
            }

        return run_concurrently(
            spark,
            load_dimensions_and_facts,
            lambda: map_concurrently(spark, SOURCES, self.quarantine),
        )[0]

    def quarantine_only(self) -> dict[str, DataFrame]:
        """Quarantine and return each source's rejected lines, without writing facts or keeping accepted values."""
        return map_concurrently(
            self._spark,
            self._lines,
            lambda source: self._write_quarantine(source, for_facts=False),
        )

    def dimension(self, name: str) -> DataFrame:
        """Write a label dimension to its own table and return it."""
        df = (
            self.labels()
            .filter(F.col("dim_name") == name)
            .selectExpr(f"dim_id as {name}_id", "libelle", "is_active")
        )
        return self._output.table(f"dim_{name}", lambda: df)

    def added(self, source: str) -> DataFrame:
        """Append and return this delivery's fact rows for a source, and quarantine its rejected lines."""
        return run_concurrently(
            self._spark,
            lambda: self._new_facts(source),
            lambda: self.quarantine(source),
        )[0]

    def fact(self, source: str) -> DataFrame:
        """Return a source's full fact table, after appending this delivery."""
        self.added(source)
        return self._fact_table(source).read()

    def labelled_fact(self, source: str) -> DataFrame:
        """Return a source's fact table with its dimension keys resolved to labels."""
        return decode_labels(self.fact(source), self.labels(), DIMENSIONS[source])

    def _fact_table(self, source: str) -> AppendOnlyTable:
        path = table_path(self._output.folder, f"fact_{source}")
        return AppendOnlyTable(self._spark, path, to_ddl_schema(fact_types(source)))

    def _sort(self, source: str, for_facts: bool) -> SplitLines:
        parent_keys = None
        if source != OPERATIONS:
            operations = self._fact_table(OPERATIONS).read(without=self.delivery)
            parent_keys = operations.select(OPERATION_KEY).union(
                self._sorted(OPERATIONS, for_facts).accepted.select(OPERATION_KEY)
            )
        existing = self._fact_table(source).read(without=self.delivery)
        return split_fact_lines(
            self._lines[source], source, parent_keys, existing, for_facts
        )

    def _write_facts(self, source: str) -> DataFrame:
        table = self._fact_table(source)
        dimension_loaders = (
            [self.labels, self.time] if source == STATS else [self.labels]
        )

        def build_batch() -> DataFrame:
            split_lines, labels, *_ = run_concurrently(
                self._spark, lambda: self._sorted(source, True), *dimension_loaders
            )
            id_offset = (
                get_max_id(table.read(), FACT_ROW_IDS[source])
                if source in FACT_ROW_IDS and table.batch_ids()
                else 0
            )
            return build_fact_rows(
                split_lines.accepted, source, labels, self._lines[source], id_offset
            )

        return table.add(self.delivery, build_batch)

    def _write_quarantine(self, source: str, for_facts: bool = True) -> DataFrame:
        schema = f"{self._lines[source].schema.toDDL()}, cause string, bad_columns string, delivery string"
        table = AppendOnlyTable(
            self._spark, table_path(self._output.folder, f"quarantine/{source}"), schema
        )

        def build_batch() -> DataFrame:
            return self._sorted(source, for_facts).refused.withColumn(
                "delivery", F.lit(self.delivery)
            )

        return table.add(self.delivery, build_batch)


def load_warehouse(
    spark: SparkSession, delivery_dir: str, warehouse_dir: str
) -> DataFrame:
    """Append a delivery to a new or existing warehouse and return the row counts of its 22 tables."""
    return row_counts(
        spark, WarehouseLoad.of_delivery(spark, delivery_dir, warehouse_dir).run()
    )


def star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a new warehouse from the delivery and return the row counts of its 22 tables."""
    return load_warehouse(spark, data_dir, new_run_folder(spark, "warehouse"))


def star_load_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a load after the operations, resume it, rerun it, and count operations and people per centre."""
    warehouse_dir = new_run_folder(spark, "warehouse")
    sources = [OPERATIONS, PEOPLE]
    for sources_to_write in ([OPERATIONS], sources, sources):
        load = WarehouseLoad.of_delivery(spark, data_dir, warehouse_dir, sources)
        facts = {source: load.fact(source) for source in sources_to_write}

    people_counts = (
        facts[PEOPLE]
        .groupBy(OPERATION_KEY)
        .agg(F.count("*").alias("n_rows"), F.sum("nombre").alias("n_people"))
    )
    centre_totals = (
        facts[OPERATIONS]
        .join(people_counts, OPERATION_KEY, "left")
        .groupBy("centre_id")
        .agg(
            F.count("*").alias("n_operations"),
            F.expr("coalesce(sum(n_rows), 0) as n_people_rows"),
            F.expr("coalesce(sum(n_people), 0) as n_people"),
        )
    )
    return decode_labels(centre_totals, load.labels(), ["centre"]).select(
        "centre", *centre_totals.columns[1:]
    )


def star_fact_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the operations fact table and return it with its eight labels resolved, plus the stored `centre_id`."""
    operations = _create_load(spark, data_dir, OPERATIONS).labelled_fact(OPERATIONS)
    return operations.selectExpr(*WAREHOUSE_SCHEMAS[OPERATIONS].types, "centre_id")


def star_fact_flotteurs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the vessel fact table and return it with its four labels resolved."""
    vessels = _create_load(spark, data_dir, VESSELS).labelled_fact(VESSELS)
    return vessels.selectExpr(
        LINE_NO, FACT_ROW_IDS[VESSELS], *WAREHOUSE_SCHEMAS[VESSELS].types
    )


def star_fact_resultats_humain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the people fact table and return it with its two labels resolved."""
    people = _create_load(spark, data_dir, PEOPLE).labelled_fact(PEOPLE)
    return people.selectExpr(
        LINE_NO, FACT_ROW_IDS[PEOPLE], *WAREHOUSE_SCHEMAS[PEOPLE].types
    )


def star_fact_operations_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the statistics fact table and return it with its three labels, date and phase of day resolved."""
    load = _create_load(spark, data_dir, STATS)
    stats = lookup(
        load.labelled_fact(STATS),
        load.time().select("temps_id", *CALENDAR_KEY),
        ["temps_id"],
    )
    return stats.selectExpr(*WAREHOUSE_SCHEMAS[STATS].present_in(stats))


def star_refused_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every line that the warehouse rejects and return the rejection reasons."""
    rejected = _create_load(spark, data_dir, *SOURCES).quarantine_only()
    reasons = {
        source: df.select(LINE_NO, OPERATION_KEY, "cause", "bad_columns")
        for source, df in rejected.items()
    }
    return union_labelled(reasons, "source_name")


def _create_load(spark: SparkSession, data_dir: str, *sources: str) -> WarehouseLoad:
    return WarehouseLoad.of_delivery(
        spark, data_dir, new_run_folder(spark, "warehouse"), sources
    )
