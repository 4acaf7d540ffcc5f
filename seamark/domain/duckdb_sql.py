"""DuckDB SQL builders for the domain logic: text cleaning, type parsing, validation, audit entries and row images.

Each package's `duckdb_sql` uses these to build reference queries, which the tests compare with the Spark results. Rules
are reimplemented here instead of derived from the Spark code, so that a bug in either implementation is caught.
"""

import unicodedata

from seamark.domain.columns import CALENDAR_DOMAINS, OPERATION_FIELDS, SOURCES
from seamark.domain.dimensions import DIMENSIONS
from seamark.domain.schemas import FLAT_SCHEMAS, WAREHOUSE_SCHEMAS
from seamark.domain.store import FIELD_TYPES
from seamark.functions.text import MISSING_MARKERS

OPERATION_FIELDS_SQL = ", ".join(OPERATION_FIELDS)

# DuckDB strips accents but lacks NFKD normalization, so it is emulated for Latin text, punctuation and fullwidth forms.
_UNICODE_BLOCKS = (
    range(0xA0, 0xC0),
    range(0x2000, 0x2070),
    range(0xFB00, 0xFB07),
    range(0xFF01, 0xFF5F),
)
_ASCII_REPLACEMENTS = {
    chr(codepoint): unicodedata.normalize("NFKD", chr(codepoint))
    .encode("ascii", "ignore")
    .decode()
    for block in _UNICODE_BLOCKS
    for codepoint in block
}

_JSON_TYPES = {
    "string": "'VARCHAR'",
    "timestamp": "'VARCHAR'",
    "boolean": "'BOOLEAN'",
    "double": "'DOUBLE', 'BIGINT', 'UBIGINT'",
}

# Each rule is (column name pattern, type, required, lower bound, upper bound).
_FLAT_RULES = """
    ('operation_id', 'text', true, null, null),
    ('latitude', 'double', true, -90, 90), ('longitude', 'double', true, -180, 180),
    ('vent_direction', 'double', false, 0, 360), ('(vent|mer)_force|distance_.*', 'double', false, 0, null),
    ('numero_ordre', 'double', false, null, null), ('nombre|dont_nombre_blesse', 'int', true, 0, null),
    ('annee', 'int', true, 1900, 2100), ('mois', 'int', true, 1, 12), ('jour', 'int', true, 1, 31),
    ('semaine', 'int', true, 1, 53), ('maree_coefficient', 'int', false, 0, 200), ('nombre_.*', 'int', false, 0, null),
    ('(est|concerne|implique|avec|sans)_.*', 'boolean', false, null, null)"""
_WAREHOUSE_RULES = """
    ('operation_id|moyen_alerte|(categorie_)?(qui_alerte|evenement)|centre|autorite', 'text', true, null, null),
    ('zone_responsabilite|cross_sitrep|fuseau_horaire|annee_semaine', 'text', true, null, null),
    ('(resultat|type|categorie)_flotteur|categorie_personne|resultat_humain', 'text', true, null, null),
    ('latitude', 'decimal(7,4)', false, -90, 90), ('longitude', 'decimal(7,4)', false, -180, 180),
    ('vent_direction', 'smallint', false, 0, 360), ('vent_force', 'smallint', false, 0, 12),
    ('mer_force', 'smallint', false, 0, 9), ('numero_sitrep', 'smallint', true, 1, null),
    ('date_.*', 'timestamp', true, null, null), ('numero_ordre', 'smallint', false, null, null),
    ('nombre|dont_nombre_blesse', 'smallint', true, 0, null), ('annee|nombre_.*', 'smallint', true, null, null),
    ('mois', 'smallint', true, 1, 12), ('jour', 'smallint', true, 1, 31), ('semaine', 'smallint', true, 1, 53),
    ('mois_texte', 'mois_texte', true, null, null), ('jour_semaine', 'jour_semaine', true, null, null),
    ('phase_journee', 'phase_journee', false, null, null), ('maree_coefficient', 'smallint', false, 20, 120),
    ('distance_cote_metres', 'int', false, 0, null), ('distance_cote_milles', 'decimal(6,2)', false, 0, null),
    ('est_(metropolitain|vacances_scolaires)', 'boolean', false, null, null),
    ('est_(weekend|jour_ferie|dans_.*)|(concerne|sans)_.*', 'boolean', true, null, null)"""


def quote_literals(*values: str) -> str:
    """Format the values as comma-separated SQL string literals."""
    return ", ".join("'" + value.replace("'", "''") + "'" for value in values)


def normalize_text(text: str) -> str:
    """Return an expression that ASCII-folds, lowercases and trims `text`."""
    char_map = {
        char: replacement
        for char, replacement in _ASCII_REPLACEMENTS.items()
        if len(replacement) == 1
    }
    ascii_expr = f"translate({text}, {quote_literals(''.join(char_map), ''.join(char_map.values()))})"
    for char, replacement in _ASCII_REPLACEMENTS.items():
        if len(replacement) > 1:
            ascii_expr = f"replace({ascii_expr}, {quote_literals(char, replacement)})"
    ascii_expr = (
        rf"regexp_replace(strip_accents({ascii_expr}), '[^\x00-\x7F]', '', 'g')"
    )
    ascii_expr = f"if(strlen({text}) = length({text}), {text}, {ascii_expr})"
    return rf"regexp_replace(lower({ascii_expr}), '^[\t-\r\x1C- ]+|[\t-\r\x1C- ]+$', '', 'g')"


def clean(text: str) -> str:
    """Return an expression that normalizes `text` and replaces missing-value markers with null."""
    markers = quote_literals(*MISSING_MARKERS)
    return f"if({text} in ({markers}), null, list_filter([{normalize_text(text)}], lambda folded: folded not in ({markers}))[1])"


def parse_as(text: str, data_type: str) -> str:
    """Return an expression that parses `text` as the given Spark type, yielding null if it is invalid."""
    if data_type == "string":
        return text
    normalized = f"upper(trim({text}, ' '))"
    if data_type == "boolean":
        boolean_literals = (
            "'true', 't', 'yes', 'y', 'on', '1', 'false', 'f', 'no', 'n', 'off', '0'"
        )
        return f"(list_position([{boolean_literals}], lower(trim({text}, ' '))) <= 6)"
    if data_type in ("timestamp", "date"):
        time_pattern = r"[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]((0\d|1[0-3])(:[0-5]\d)?|14(:00)?))?"
        timestamp_pattern = rf"(19\d\d|20\d\d|2100)-\d\d-\d\d({time_pattern})?"
        timestamp_expr = f"if(regexp_full_match({normalized}, '{timestamp_pattern}'), try_cast({normalized} as timestamptz), null)"
        return timestamp_expr if data_type == "timestamp" else f"{timestamp_expr}::date"
    numeric_text = rf"if(regexp_full_match({normalized}, '[+-]?\d{{1,18}}(\.\d{{1,18}})?'), {normalized}, null)"
    if data_type == "double":
        return f"{numeric_text}::double"
    decimal_expr = f"{numeric_text}::decimal(38, 18)"
    cast_expr = f"try_cast({decimal_expr} as {data_type})"
    return (
        cast_expr
        if "decimal" in data_type
        else f"if({decimal_expr} % 1 = 0, {cast_expr}, null)"
    )


def union_sources(build_query, sources=SOURCES) -> str:
    """Return SQL that unions `build_query(source)` over the sources, with a leading `source_name` column."""
    queries = (
        f"select '{source}' as source_name, * from ({build_query(source)})"
        for source in sources
    )
    return "\nunion all by name\n".join(queries)


def select_cleaned(source: str) -> str:
    """Return SQL for a source's rows with all string columns cleaned."""
    return _select_transformed(source, clean)


def unpivot_columns(relation: str) -> str:
    """Return SQL that unpivots `relation` into `line_no`, `column_name` and a string `value`."""
    value_columns = "columns(* exclude (line_no))"
    return f"""(
        from (select line_no, {value_columns}::varchar from {relation})
        unpivot include nulls (value for column_name in ({value_columns})))"""


def select_flat_typed(source: str) -> str:
    """Return SQL for all of a source's rows, cast to the flat schema."""
    return _select_typed(select_cleaned(source), FLAT_SCHEMAS[source].types)


def select_flat_failures(source: str) -> str:
    """Return SQL for the `line_no`, `column_name` and `rule_name` of each flat schema validation failure."""
    is_duplicate = (
        "operation_id is not null and count(*) over (partition by operation_id) > 1"
    )
    extra_checks = {
        "operations": {
            "operation_id:unique": is_duplicate,
            "date_heure_reception_alerte:year": "year(date_heure_reception_alerte) < 2000",
        },
        "resultats_humain": {
            "dont_nombre_blesse:injured": "dont_nombre_blesse > nombre"
        },
        "operations_stats": {"operation_id:unique": is_duplicate},
    }
    return _select_failures(
        select_cleaned(source),
        FLAT_SCHEMAS[source].types,
        _FLAT_RULES,
        extra_checks.get(source, {}),
    )


def select_flat_rejection_reasons(source: str) -> str:
    """Return SQL for the `line_no` and `reasons` of each rejected row."""
    reason = "column_name || ':' || rule_name"
    return f"""(
        select line_no, string_agg({reason}, ',' order by {reason}) as reasons
        from {select_flat_failures(source)} group by 1)"""


def valid(source: str) -> str:
    """Return SQL for a source's typed rows that pass flat schema validation."""
    return f"(from {select_flat_typed(source)} anti join {select_flat_failures(source)} using (line_no))"


def select_loadable(source: str) -> str:
    """Return SQL for a source's valid rows whose operation is also valid."""
    if source == "operations":
        return valid(source)
    return (
        f"(from {valid(source)} semi join {valid('operations')} using (operation_id))"
    )


def select_warehouse_typed(source: str) -> str:
    """Return SQL for all of a source's rows, cast to the warehouse schema."""
    return _select_typed(_select_raw(source), WAREHOUSE_SCHEMAS[source].types)


def select_warehouse_failures(source: str) -> str:
    """Return SQL for the `line_no`, `column_name` and `rule_name` of each warehouse schema validation failure."""
    extra_checks = {
        "operations": {
            "date_heure_fin_operation:order": "date_heure_fin_operation < date_heure_reception_alerte"
        },
        "resultats_humain": {
            "dont_nombre_blesse:injured": "dont_nombre_blesse > nombre"
        },
    }
    return _select_failures(
        _select_raw(source),
        WAREHOUSE_SCHEMAS[source].types,
        _WAREHOUSE_RULES,
        extra_checks.get(source, {}),
    )


def select_conforming(source: str) -> str:
    """Return SQL for a source's typed rows that pass warehouse schema validation."""
    return f"(from {select_warehouse_typed(source)} anti join {select_warehouse_failures(source)} using (line_no))"


def parse_row_image(text: str) -> str:
    """Return an expression that parses a JSON row image into a struct of typed fields."""
    fields = []
    for field, data_type in FIELD_TYPES.items():
        raw_value = f"json_extract_string(object, '$.{field}')"
        value = (
            parse_as(raw_value, data_type)
            if data_type in ("string", "timestamp")
            else f"try_cast({raw_value} as {data_type})"
        )
        fields.append(
            f"{field} := if(json_type(object, '$.{field}') in ({_JSON_TYPES[data_type]}), {value}, null)"
        )
    safe_json = f"if({is_json_object(text)}, {text}, '{{}}')"
    return f"list_transform([{safe_json}], lambda object: struct_pack({', '.join(fields)}))[1]"


def is_json_object(text: str) -> str:
    """Return a predicate that checks whether `text` is a JSON object."""
    return (
        f"coalesce(json_type(if(json_valid({text}), {text}, null)) = 'OBJECT', false)"
    )


def select_latest_entries(condition: str = "true") -> str:
    """Return SQL for each operation's latest valid audit entry among those matching `condition`."""
    is_latest = "row_number() over (partition by operation_id order by changed_at desc, audit_id desc) = 1"
    return f"(from {VALID_AUDIT_ENTRIES} where {condition} qualify {is_latest})"


def replay_audit_log(condition: str = "true") -> str:
    """Return SQL that rebuilds operations from entries matching `condition`, with the latest `audit_id` and `changed_at`."""
    return f"""(
        select operation_id, unnest({parse_row_image("new_row")}), audit_id, changed_at
        from {select_latest_entries(condition)} where audit_action != 'DELETE')"""


def _select_transformed(source: str, transform) -> str:
    return f"(select line_no, operation_id, {transform('columns(* exclude (line_no, operation_id))')} from raw_{source})"


def _select_raw(source: str) -> str:
    return _select_transformed(source, "nullif({}, '')".format)


def _select_typed(relation: str, types: dict[str, str]) -> str:
    column_exprs = [
        f"{parse_as(f'line.{column}', data_type)} as {column}"
        for column, data_type in types.items()
    ][1:]
    return f"(select line_no, operation_id, {', '.join(column_exprs)} from {relation} line)"


def _select_failures(
    relation: str, types: dict[str, str], rules: str, extra_checks: dict[str, str]
) -> str:
    data_types = (
        "double",
        "int",
        "smallint",
        "decimal(7,4)",
        "decimal(6,2)",
        "boolean",
    )
    numeric_exprs = {
        data_type: parse_as("value", data_type) for data_type in data_types
    }
    numeric_exprs["timestamp"] = f"epoch({parse_as('value', 'timestamp')})"
    numeric_exprs |= {
        column: f"list_position([{quote_literals(*labels)}], value)"
        for column, labels in CALENDAR_DOMAINS.items()
    }
    when_clauses = " ".join(
        f"when '{data_type}' then {expr}::double"
        for data_type, expr in numeric_exprs.items()
    )
    extra_failures = "".join(
        f"""
        union all select line_no, {quote_literals(*label.split(":"))}
        from (select line_no, {failure_condition} as broken from typed) where broken"""
        for label, failure_condition in extra_checks.items()
    )
    return f"""(
        with lines as materialized (select line_no, {", ".join(types)} from {relation}),
        typed as {_select_typed("lines", types)},
        rules (pattern, kind, is_required, low, high) as (values {rules}),
        declared as (from (select unnest([{quote_literals(*types)}]) as column_name)
            join rules on column_name similar to pattern),
        judged as (
            select *, case kind {when_clauses} else 0 end as number,
                case when value is null then if(is_required, 'required', null)
                     when number is null then 'type'
                     when number < low or number > high then 'range' end as rule_name
            from {unpivot_columns("lines")} join declared using (column_name))
        select line_no, column_name, rule_name from judged where rule_name is not null
        {extra_failures})"""


VALID_AUDIT_ENTRIES = "(from audit_operations where operation_id is not null and audit_action in ('INSERT', 'UPDATE', 'DELETE'))"

SOURCE_LABELS = f"""(
    select line_no, column_name as dim_name, value as libelle
    from ({union_sources(lambda source: unpivot_columns(f"(select line_no, {', '.join(DIMENSIONS[source])} from raw_{source})"))})
    where value != '')"""
