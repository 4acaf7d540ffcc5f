import pyarrow.csv
import pytest

from seamark.domain.columns import (
    ALERT_TIME,
    END_TIME,
    OPERATION_KEY,
    LINE_NO,
    OPERATIONS,
    PEOPLE,
    SOURCES,
    STATS,
    VESSELS,
)
from seamark.domain.delivery import get_raw_schema, read_delivery, read_source
from seamark.domain.dimensions import DIMENSIONS
from seamark.domain.schemas import WAREHOUSE_SCHEMAS
from seamark.operators.dimensions import LABEL_SCHEMA, encode_labels
from seamark.plans.warehouse import dimensions, duckdb_sql, facts, history, load
from seamark.sources.resumable import ResumableOutput
from tests.support.cases import parametrize_queries
from tests.support.plans import watching_writes
from tests.support.stops import stopping_before_finishing
from tests.support.tables import (
    Tables,
    assert_same_rows,
    create_df,
    write_table,
    to_dicts,
    to_sorted_tuples,
)


@parametrize_queries(
    duckdb_sql,
    dimensions.star_dimensions,
    dimensions.star_time_dimension,
    dimensions.star_unmapped_labels,
    load.star_load,
    load.star_load_restart,
    load.star_fact_operations,
    load.star_fact_flotteurs,
    load.star_fact_resultats_humain,
    load.star_fact_operations_stats,
    load.star_refused_lines,
    history.star_dimension_attributes,
)
def test_result(assert_matches_everywhere, query, sql):
    assert_matches_everywhere(query, sql)


def test_csv_load_preserves_referential_integrity_after_crash_and_rerun(
    small, tmp_path
):
    spark = small.spark
    delivery_dir = tmp_path / "delivery"
    warehouse = Tables(small.spark, tmp_path / "warehouse")
    write_table(delivery_dir, "dim_labels", LABEL_SCHEMA, small.rows("dim_labels"))
    for source in SOURCES:
        pyarrow.csv.write_csv(
            small.arrow(f"raw_{source}").drop_columns("line_no"),
            delivery_dir / f"{source}.csv",
        )

    with stopping_before_finishing(f"fact_{VESSELS}"):
        load.load_warehouse(spark, delivery_dir, warehouse.folder)
    counts = to_dicts(load.load_warehouse(spark, delivery_dir, warehouse.folder))
    assert_same_rows(counts, small.sql(duckdb_sql.STAR_LOAD))
    rows_by_table = {
        row["table_name"]: warehouse.rows(row["table_name"]) for row in counts
    }

    def get_ids(table, column):
        return {row[column] for row in rows_by_table[table]}

    assert get_ids(f"fact_{STATS}", "temps_id") <= get_ids("dim_temps", "temps_id")
    for source in SOURCES:
        assert get_ids(f"fact_{source}", "operation_id") <= get_ids(
            f"fact_{OPERATIONS}", "operation_id"
        )
        output_rows = rows_by_table[f"fact_{source}"] + warehouse.rows(
            f"quarantine/{source}"
        )
        assert len(output_rows) == len(small.rows(f"raw_{source}"))
        for name in DIMENSIONS[source]:
            assert get_ids(f"fact_{source}", f"{name}_id") <= get_ids(
                f"dim_{name}", f"{name}_id"
            ) | {None}

    load.load_warehouse(spark, delivery_dir, warehouse.folder)
    for table, rows in rows_by_table.items():
        assert_same_rows(warehouse.rows(table), rows)


def test_incremental_load_preserves_existing_rows_and_is_idempotent(small, tmp_path):
    raw_dfs = small.run(read_delivery)

    def load_batch(remainder):
        batch_dfs = {
            source: df.filter(f"pmod(hash(operation_id), 2) = {remainder}")
            for source, df in raw_dfs.items()
        }
        return {
            name: to_dicts(df)
            for name, df in load.WarehouseLoad(batch_dfs, tmp_path).run().items()
        }

    after_first = load_batch(0)
    after_second = load_batch(1)
    after_rerun = load_batch(0)
    expected_counts = {
        row["table_name"]: row["n_rows"]
        for row in to_dicts(small.sql(duckdb_sql.STAR_LOAD))
    }
    for name, rows in after_second.items():
        assert all(row in rows for row in after_first[name]) and (
            name.startswith("dim_") or len(rows) == expected_counts[name]
        )
        assert_same_rows(after_rerun[name], rows)
    assert (
        len({row["flotteur_id"] for row in after_second[f"fact_{VESSELS}"]})
        == expected_counts[f"fact_{VESSELS}"]
    )


def test_validation_scans_source_once_without_shuffling_by_line_number(rough):
    raw_df = rough.run(read_source, source=OPERATIONS)
    plan = (
        facts.validate_fact_lines(raw_df, OPERATIONS, None, raw_df.limit(0))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert (
        "partitioning(line_no" not in plan
        and plan.count("FileScan parquet [line_no") == 1
    )


def test_rejection_report_does_not_write_typed_columns(small):
    with watching_writes() as written_dfs:
        small.run(load.star_refused_lines)
    validation_columns = [df.columns for df in written_dfs if "line" in df.columns]
    assert validation_columns == [
        [LINE_NO, OPERATION_KEY, "reasons", "line", "cause"]
    ] * len(SOURCES)


@pytest.mark.parametrize("alone", [True, False], ids=["alone", "in a load"])
def test_quarantine_preserves_raw_values_of_rejected_rows(strained, tmp_path, alone):
    # These rows are synthetic, and most are intentionally invalid.
    valid_operation = {
        field.name: "x"
        for field in WAREHOUSE_SCHEMAS[OPERATIONS].fields
        if field.required
    }
    valid_operation |= {
        ALERT_TIME: "2024-01-01",
        END_TIME: "2024-01-02",
        "numero_sitrep": " 7.0",
        "departement": "",
        "latitude": "",
    }
    valid_crew = {
        "categorie_personne": "crew",
        "resultat_humain": "safe",
        "nombre": "+2",
        "dont_nombre_blesse": "0",
    }
    cases_by_source = {
        OPERATIONS: [
            (
                valid_operation
                | {OPERATION_KEY: 1, "centre": "", END_TIME: "2023-01-01"},
                "schema",
                f"centre,{END_TIME}",
            ),
            (valid_operation | {OPERATION_KEY: 1}, None, None),
            (valid_operation | {OPERATION_KEY: 1, "note": ""}, "duplicate", None),
            (valid_operation | {OPERATION_KEY: None}, "schema", OPERATION_KEY),
            (
                valid_operation | {OPERATION_KEY: None, "note": "Été"},
                "schema",
                OPERATION_KEY,
            ),
        ],
        PEOPLE: [
            (valid_crew | {OPERATION_KEY: 1}, None, None),
            (valid_crew | {OPERATION_KEY: 2}, "orphan", None),
            (
                valid_crew | {OPERATION_KEY: 2, "dont_nombre_blesse": "3"},
                "schema",
                "dont_nombre_blesse",
            ),
            (
                {},
                "schema",
                f"categorie_personne,dont_nombre_blesse,nombre,{OPERATION_KEY},resultat_humain",
            ),
        ],
        VESSELS: [],
    }
    raw_dfs = {}
    for source, cases in cases_by_source.items():
        numbered_rows = [
            row | {LINE_NO: line_no} for line_no, (row, *_) in enumerate(cases)
        ]
        raw_dfs[source] = create_df(
            strained, f"{get_raw_schema(source)}, note string", numbered_rows
        )
    loader = load.WarehouseLoad(raw_dfs, tmp_path)
    quarantine_dfs = (
        loader.quarantine_only()
        if alone
        else {source: loader.quarantine(source) for source in raw_dfs}
    )
    for source, cases in cases_by_source.items():
        metadata = [
            {"cause": cause, "bad_columns": bad_columns, "delivery": loader.delivery}
            for _, cause, bad_columns in cases
        ]
        expected = [row | metadata[row[LINE_NO]] for row in to_dicts(raw_dfs[source])]
        assert_same_rows(
            quarantine_dfs[source], [row for row in expected if row["cause"]]
        )


def test_new_labels_get_ids_above_existing_maximum(spark, tmp_path):
    initial_labels_df = create_df(
        spark,
        LABEL_SCHEMA,
        [(7, "type_flotteur", "Kayak", False), (-4, "pavillon", "Français", True)],
    )

    def load_vessel_types(*vessel_types):
        raw_df = create_df(
            spark,
            get_raw_schema(VESSELS),
            [{"line_no": 1, "type_flotteur": label} for label in vessel_types],
        )
        return dimensions.load_labels(
            {VESSELS: raw_df}, initial_labels_df, ResumableOutput(spark, tmp_path)
        )

    load_vessel_types("Yole", "Kayak", "", None)
    assert to_sorted_tuples(load_vessel_types("kayak", "NA", "Yole")) == [
        (-4, "pavillon", "Français", True),
        (1, "pavillon", "Étranger", True),
        (7, "type_flotteur", "Kayak", False),
        (8, "type_flotteur", "Yole", True),
        (9, "type_flotteur", "NA", True),
        (10, "type_flotteur", "kayak", True),
    ]


def test_duplicate_dimension_labels_do_not_fan_out_fact_rows(spark):
    labels = [
        (2, "flag", "blue", True),
        (1, "flag", "blue", True),
        (3, "hull", "blue", True),
    ]
    labels = create_df(spark, LABEL_SCHEMA, labels)
    fact_df = create_df(spark, "flag string", [("blue",), (None,)])
    assert to_sorted_tuples(encode_labels(fact_df, labels, ["flag"], like=fact_df)) == [
        (None,),
        (1,),
    ]
