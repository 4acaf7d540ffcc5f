"""The warehouse's 17 label dimensions, each named after its source column."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from seamark.domain.columns import OPERATIONS, PEOPLE, STATS, VESSELS
from seamark.domain.schemas import WAREHOUSE_SCHEMAS
from seamark.functions.sql_text import literals
from seamark.operators.dimensions import LABEL_SCHEMA
from seamark.sources.tables import empty_table, has_table, read_table

LABELS_TABLE = "dim_labels"

DIMENSIONS = {
    OPERATIONS: (
        "type_operation",
        "moyen_alerte",
        "qui_alerte",
        "centre",
        "evenement",
        "categorie_evenement",
        "vent_direction_categorie",
        "systeme_source",
    ),
    VESSELS: ("pavillon", "resultat_flotteur", "type_flotteur", "categorie_flotteur"),
    PEOPLE: ("categorie_personne", "resultat_humain"),
    STATS: ("maree_port", "maree_categorie", "prefecture_maritime"),
}
ALL_DIMENSIONS = tuple(
    dimension for dimensions in DIMENSIONS.values() for dimension in dimensions
)

# Dimensions that a source row must have to produce a fact row.
REQUIRED_DIMENSIONS = tuple(
    field.name
    for schema in WAREHOUSE_SCHEMAS.values()
    for field in schema.fields
    if field.required and field.name in ALL_DIMENSIONS
)

# Seed values for the `pavillon` (vessel flag) dimension, included even if no vessel references them.
STANDARD_FLAGS = ("Étranger", "Français")


def read_labels(
    spark: SparkSession, folder: str, dimensions: Iterable[str] = ALL_DIMENSIONS
) -> DataFrame:
    """Read the given dimensions from the label table in `folder`, or return an empty DataFrame if it does not exist."""
    if not has_table(spark, folder, LABELS_TABLE):
        return empty_table(spark, LABEL_SCHEMA)
    labels = read_table(spark, folder, LABELS_TABLE, LABEL_SCHEMA).select(
        "dim_id", "dim_name", "libelle", "is_active"
    )
    return labels.filter(f"dim_name in ({literals(dimensions)})")
