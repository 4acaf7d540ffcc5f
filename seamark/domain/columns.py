"""The four sources and their columns, in file order."""

OPERATIONS = "operations"
VESSELS = "flotteurs"
PEOPLE = "resultats_humain"
STATS = "operations_stats"
CHILD_TABLES = (VESSELS, PEOPLE, STATS)
SOURCES = (OPERATIONS, *CHILD_TABLES)

LINE_NO = "line_no"
OPERATION_KEY = "operation_id"
ALERT_TIME = "date_heure_reception_alerte"
END_TIME = "date_heure_fin_operation"

OPERATION_FIELDS = (
    "type_operation",
    "pourquoi_alerte",
    "moyen_alerte",
    "qui_alerte",
    "categorie_qui_alerte",
    "centre",
    "departement",
    "est_metropolitain",
    "evenement",
    "categorie_evenement",
    "autorite",
    "seconde_autorite",
    "zone_responsabilite",
    "latitude",
    "longitude",
    "vent_direction",
    "vent_direction_categorie",
    "vent_force",
    "mer_force",
    ALERT_TIME,
    END_TIME,
    "numero_sitrep",
    "cross_sitrep",
    "fuseau_horaire",
    "systeme_source",
)
VESSEL_FIELDS = (
    "numero_ordre",
    "pavillon",
    "resultat_flotteur",
    "type_flotteur",
    "categorie_flotteur",
    "numero_immatriculation",
)
PEOPLE_FIELDS = (
    "categorie_personne",
    "resultat_humain",
    "nombre",
    "dont_nombre_blesse",
)

CALENDAR_KEY = ("date_operation", "phase_journee")
CALENDAR_ATTRIBUTES = (
    "annee",
    "mois",
    "jour",
    "mois_texte",
    "semaine",
    "annee_semaine",
    "jour_semaine",
    "est_weekend",
    "est_jour_ferie",
    "est_vacances_scolaires",
)
_CIRCUMSTANCE_FIELDS = (
    "concerne_plongee",
    "implique_wingfoil",
    "avec_clandestins",
    "distance_cote_metres",
    "distance_cote_milles",
    "est_dans_stm",
    "nom_stm",
    "est_dans_dst",
    "nom_dst",
    "prefecture_maritime",
    "maree_port",
    "maree_coefficient",
    "maree_categorie",
)
_PEOPLE_OUTCOMES = (
    "blessees",
    "assistees",
    "secourues",
    "autonomes",
    "sans_objet",
    "retrouvees",
    "disparues",
    "decedees",
    "deces_acc",
    "deces_nat",
    "tous_deces",
    "deces_disp",
    "impliquees",
)
PEOPLE_COUNTS = tuple(
    f"nombre_{group}_{outcome}"
    for group in ("personnes", "sans_clan")
    for outcome in _PEOPLE_OUTCOMES
)
VESSEL_COUNTS = (
    "nombre_flotteurs_commerce",
    "nombre_flotteurs_peche",
    "nombre_flotteurs_plaisance",
    "nombre_flotteurs_loisirs",
    "nombre_aeronefs_impliques",
    "nombre_flotteurs_autre",
)
VESSEL_DETAIL_COUNTS = (
    "nombre_moteur_moins_8m",
    "nombre_plaisance_a_voile",
    "nombre_moteur_plus_8m",
    "nombre_annexe",
    "nombre_voile_legere",
    "nombre_kitesurf",
    "nombre_planche_a_voile",
    "nombre_canoe_kayak_aviron",
    "nombre_surf",
    "nombre_vehicule_nautique",
    "nombre_engin_de_plage",
    "nombre_ski_nautique",
    "nombre_autre_loisir",
)
STATS_FIELDS = (
    "date_operation",
    *CALENDAR_ATTRIBUTES,
    "phase_journee",
    *_CIRCUMSTANCE_FIELDS,
    *PEOPLE_COUNTS,
    *VESSEL_COUNTS,
    *VESSEL_DETAIL_COUNTS,
    "sans_flotteur_implique",
)

SOURCE_COLUMNS = {
    OPERATIONS: (OPERATION_KEY, *OPERATION_FIELDS),
    VESSELS: (OPERATION_KEY, *VESSEL_FIELDS),
    PEOPLE: (OPERATION_KEY, *PEOPLE_FIELDS),
    STATS: (OPERATION_KEY, *STATS_FIELDS),
}

# Allowed values of each calendar label column, in chronological order.
CALENDAR_DOMAINS = {
    "mois_texte": (
        "Janvier",
        "Février",
        "Mars",
        "Avril",
        "Mai",
        "Juin",
        "Juillet",
        "Août",
        "Septembre",
        "Octobre",
        "Novembre",
        "Décembre",
    ),
    "jour_semaine": (
        "Lundi",
        "Mardi",
        "Mercredi",
        "Jeudi",
        "Vendredi",
        "Samedi",
        "Dimanche",
    ),
    "phase_journee": ("matinée", "déjeuner", "après-midi", "nuit"),
}

# String columns grouped by their maximum length, in characters, in a relational copy of the store.
_COLUMNS_BY_WIDTH = {
    20: ("mois_texte", "annee_semaine", "jour_semaine"),
    50: (
        "type_operation",
        "centre",
        "departement",
        "vent_direction_categorie",
        "numero_sitrep",
        "cross_sitrep",
        "fuseau_horaire",
        "systeme_source",
        "pavillon",
        "phase_journee",
        "nom_stm",
        "nom_dst",
        "maree_categorie",
    ),
    100: (
        "autorite",
        "seconde_autorite",
        "zone_responsabilite",
        "maree_port",
        "prefecture_maritime",
    ),
    255: (
        "pourquoi_alerte",
        "moyen_alerte",
        "qui_alerte",
        "categorie_qui_alerte",
        "evenement",
        "categorie_evenement",
        "resultat_flotteur",
        "type_flotteur",
        "categorie_flotteur",
        "numero_immatriculation",
        "categorie_personne",
        "resultat_humain",
    ),
}
TEXT_WIDTHS = {
    column: width for width, columns in _COLUMNS_BY_WIDTH.items() for column in columns
}

# The publisher's original names for columns that are abbreviated in this project.
_LONG_OUTCOMES = {
    "autonomes": "tirees_daffaire_seule",
    "sans_objet": "impliquees_dans_fausse_alerte",
    "deces_acc": "decedees_accidentellement",
    "deces_nat": "decedees_naturellement",
    "deces_disp": "tous_deces_ou_disparues",
}
_LONG_VESSEL_KINDS = {
    "loisirs": "loisirs_nautiques",
    "moteur_moins_8m": "plaisance_a_moteur_moins_8m",
    "moteur_plus_8m": "plaisance_a_moteur_plus_8m",
    "voile_legere": "plaisance_voile_legere",
    "vehicule_nautique": "vehicule_nautique_a_moteur",
    "autre_loisir": "autre_loisir_nautique",
}
_VESSEL_KINDS = {
    column.removeprefix("nombre_").removeprefix("flotteurs_"): column
    for column in (*VESSEL_COUNTS, *VESSEL_DETAIL_COUNTS)
    if column != "nombre_aeronefs_impliques"
}
COLUMN_ALIASES = {
    "cross": "centre",
    "date": "date_operation",
    "distance_cote_milles_nautiques": "distance_cote_milles",
    **{
        f"nombre_personnes_{_LONG_OUTCOMES.get(outcome, outcome)}{suffix}": f"nombre_{group}_{outcome}"
        for group, suffix in (("personnes", ""), ("sans_clan", "_sans_clandestins"))
        for outcome in _PEOPLE_OUTCOMES
    },
    **{
        f"nombre_flotteurs_{_LONG_VESSEL_KINDS.get(kind, kind)}_impliques": column
        for kind, column in _VESSEL_KINDS.items()
    },
}

# A suffix that some extracts append to their column names.
HEADER_TAG = "_m999"

# Per-source mapping from the legacy `date_operation` column to its name in current files.
FILE_RENAMES = {
    OPERATIONS: {"date_operation": ALERT_TIME},
    VESSELS: {},
    PEOPLE: {},
    STATS: {"date_operation": "date"},
}
