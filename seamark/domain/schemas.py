"""Validation schemas for the flat store and the warehouse.

The flat store validates cleaned text and requires coordinates for every operation. The warehouse validates raw text,
with narrower types and more required columns. The differences are intentional, so neither is derived from the other.
"""

from collections.abc import Iterable

from seamark.domain.columns import (
    ALERT_TIME,
    CALENDAR_DOMAINS,
    END_TIME,
    OPERATION_KEY,
    OPERATIONS,
    PEOPLE,
    PEOPLE_COUNTS,
    SOURCE_COLUMNS,
    STATS,
    VESSEL_COUNTS,
    VESSEL_DETAIL_COUNTS,
    VESSELS,
)
from seamark.functions.text import clean_text_columns
from seamark.operators.rules import Field, Rule, TableSchema, Unique

_UNIQUE_ID = Unique("unique", (OPERATION_KEY,), OPERATION_KEY)
_MIN_ALERT_DATE = Rule(
    "year", f"{ALERT_TIME} >= timestamp'2000-01-01T00:00:00Z'", ALERT_TIME
)
_END_AFTER_ALERT = Rule("order", f"{END_TIME} >= {ALERT_TIME}", END_TIME)
_INJURED_WITHIN_TOTAL = Rule(
    "injured", "dont_nombre_blesse <= nombre", "dont_nombre_blesse"
)


def _make_fields(
    names: Iterable[str], data_type: str = "string", **constraints
) -> list[Field]:
    return [Field(name, data_type, **constraints) for name in names]


def _build_source_fields(
    source: str, *overrides: Field, ignore: Iterable[str] = ()
) -> tuple[Field, ...]:
    """Return a source's fields in file order: the required ID, any overrides, and nullable strings for the rest."""
    by_name = {
        field.name: field
        for field in (Field(OPERATION_KEY, "bigint", required=True), *overrides)
    }
    return tuple(
        by_name.get(name, Field(name))
        for name in SOURCE_COLUMNS[source]
        if name not in ignore
    )


_FLAT_OPERATIONS = _build_source_fields(
    OPERATIONS,
    Field("est_metropolitain", "boolean"),
    Field("latitude", "double", required=True, low=-90, high=90),
    Field("longitude", "double", required=True, low=-180, high=180),
    Field("vent_direction", "double", low=0, high=360),
    *_make_fields(("vent_force", "mer_force"), "double", low=0),
    *_make_fields((ALERT_TIME, END_TIME), "timestamp", lenient=True),
)
_FLAT_VESSELS = _build_source_fields(VESSELS, Field("numero_ordre", "double"))
_FLAT_PEOPLE = _build_source_fields(
    PEOPLE, *_make_fields(("nombre", "dont_nombre_blesse"), "int", required=True, low=0)
)
_FLAT_STATS = _build_source_fields(
    STATS,
    Field("date_operation", "timestamp", lenient=True),
    Field("annee", "int", required=True, low=1900, high=2100),
    Field("mois", "int", required=True, low=1, high=12),
    Field("jour", "int", required=True, low=1, high=31),
    Field("semaine", "int", required=True, low=1, high=53),
    *_make_fields(
        ("est_weekend", "est_jour_ferie", "est_vacances_scolaires", "concerne_plongee"),
        "boolean",
    ),
    *_make_fields(
        ("implique_wingfoil", "avec_clandestins", "est_dans_stm", "est_dans_dst"),
        "boolean",
    ),
    Field("sans_flotteur_implique", "boolean"),
    *_make_fields(("distance_cote_metres", "distance_cote_milles"), "double", low=0),
    Field("maree_coefficient", "int", low=0, high=200),
    *_make_fields((*PEOPLE_COUNTS, *VESSEL_COUNTS), "int", low=0),
    ignore=(
        *VESSEL_DETAIL_COUNTS,
        "nombre_sans_clan_tous_deces",
        "nombre_sans_clan_deces_disp",
    ),
)

FLAT_SCHEMAS = {
    OPERATIONS: TableSchema(
        _FLAT_OPERATIONS, (_UNIQUE_ID, _MIN_ALERT_DATE), clean_text_columns
    ),
    VESSELS: TableSchema(_FLAT_VESSELS, (), clean_text_columns),
    PEOPLE: TableSchema(_FLAT_PEOPLE, (_INJURED_WITHIN_TOTAL,), clean_text_columns),
    STATS: TableSchema(_FLAT_STATS, (_UNIQUE_ID,), clean_text_columns),
}

_WAREHOUSE_OPERATIONS = _build_source_fields(
    OPERATIONS,
    *_make_fields(
        ("moyen_alerte", "qui_alerte", "categorie_qui_alerte", "centre", "evenement"),
        required=True,
    ),
    *_make_fields(
        (
            "categorie_evenement",
            "autorite",
            "zone_responsabilite",
            "cross_sitrep",
            "fuseau_horaire",
        ),
        required=True,
    ),
    Field("est_metropolitain", "boolean"),
    Field("latitude", "decimal(7,4)", low=-90, high=90),
    Field("longitude", "decimal(7,4)", low=-180, high=180),
    Field("vent_direction", "smallint", low=0, high=360),
    Field("vent_force", "smallint", low=0, high=12),
    Field("mer_force", "smallint", low=0, high=9),
    *_make_fields((ALERT_TIME, END_TIME), "timestamp", required=True),
    Field("numero_sitrep", "smallint", required=True, low=1),
)
_WAREHOUSE_VESSELS = _build_source_fields(
    VESSELS,
    Field("numero_ordre", "smallint"),
    *_make_fields(
        ("resultat_flotteur", "type_flotteur", "categorie_flotteur"), required=True
    ),
)
_WAREHOUSE_PEOPLE = _build_source_fields(
    PEOPLE,
    *_make_fields(("categorie_personne", "resultat_humain"), required=True),
    *_make_fields(("nombre", "dont_nombre_blesse"), "smallint", required=True, low=0),
)
_WAREHOUSE_STATS = _build_source_fields(
    STATS,
    Field("date_operation", "date", required=True),
    Field("annee", "smallint", required=True),
    Field("mois", "smallint", required=True, low=1, high=12),
    Field("jour", "smallint", required=True, low=1, high=31),
    Field("mois_texte", required=True, domain=CALENDAR_DOMAINS["mois_texte"]),
    Field("semaine", "smallint", required=True, low=1, high=53),
    Field("annee_semaine", required=True),
    Field("jour_semaine", required=True, domain=CALENDAR_DOMAINS["jour_semaine"]),
    Field("est_vacances_scolaires", "boolean"),
    Field("phase_journee", domain=CALENDAR_DOMAINS["phase_journee"]),
    *_make_fields(
        ("est_weekend", "est_jour_ferie", "concerne_plongee"), "boolean", required=True
    ),
    *_make_fields(
        ("est_dans_stm", "est_dans_dst", "sans_flotteur_implique"),
        "boolean",
        required=True,
    ),
    Field("distance_cote_metres", "int", low=0),
    Field("distance_cote_milles", "decimal(6,2)", low=0),
    Field("maree_coefficient", "smallint", low=20, high=120),
    *_make_fields(
        (*PEOPLE_COUNTS, *VESSEL_COUNTS, *VESSEL_DETAIL_COUNTS),
        "smallint",
        required=True,
    ),
    ignore=("implique_wingfoil", "avec_clandestins"),
)

WAREHOUSE_SCHEMAS = {
    OPERATIONS: TableSchema(_WAREHOUSE_OPERATIONS, (_END_AFTER_ALERT,)),
    VESSELS: TableSchema(_WAREHOUSE_VESSELS),
    PEOPLE: TableSchema(_WAREHOUSE_PEOPLE, (_INJURED_WITHIN_TOTAL,)),
    STATS: TableSchema(_WAREHOUSE_STATS),
}
