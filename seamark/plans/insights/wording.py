"""Harmonize label variants across source systems, such as "Fracture (grave)" for "Fracture, cas aggravé".

Text similarity alone is not enough, since "en direct" and "en différé" are similar too, so variants are identified by
provenance. A label is standard if it exists in the warehouse or is used by the main source system or by several
systems. Any other label with a token absent from all standard labels is a system-specific variant. Its remaining words
must match those of a standard label, omitting at most two, and it is mapped to the unambiguous best match.
Candidates are joined on blocking keys that identify a single standard label, which avoids an all-pairs comparison.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seamark.domain.columns import OPERATIONS
from seamark.domain.delivery import read_source
from seamark.domain.dimensions import DIMENSIONS, read_labels
from seamark.functions.text import clean_text_columns
from seamark.operators.dedupe import first_per_key
from seamark.operators.dimensions import LABEL_KEY, extract_labels
from seamark.operators.joins import lookup
from seamark.operators.shape import union_all
from seamark.sources.tables import materialize

SYSTEM = "systeme_source"

# Minimum fraction of each label's character trigrams that must appear in the other.
MIN_OVERLAP = 0.5

# Maps nautical terms to the everyday French equivalents used in the warehouse.
SEAFARING_SYNONYMS = {"machine": "moteur"}

_LABEL = ["dim_name", "label"]
_WORD = ["dim_name", "word"]
_CLUE = ["dim_name", "stem", "clue"]
_TRIPLES = "array_distinct(regexp_extract_all({}, '(?=([a-z0-9]{{3}}))', 1))"


def harmonize(
    lines: DataFrame,
    known_labels_df: DataFrame,
    dimensions: Sequence[str],
    synonyms: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return one row per dimension and cleaned label in `lines`, with its harmonized label.

    `status` is 'standard', 'reworded' or 'unmatched'; only reworded labels have a different `harmonized_label` and a
    `similarity` score. `dim_id` is the harmonized label's id in `known_labels_df`. `source_system` is set only when
    exactly one system uses the label.

    String similarity cannot detect synonyms, so `synonyms` maps cleaned words to their standard equivalents. It is
    applied to non-standard labels before matching.
    """
    labels = _describe_labels(lines, known_labels_df, dimensions).withColumn(
        "meant", _apply_synonyms(synonyms or {})
    )
    labels = materialize(labels, "labels")
    candidates_df = (
        _find_candidates(labels.withColumn("label", F.col("meant")))
        .drop("key")
        .distinct()
    )
    exact_match_exprs = "label as target", "dim_id as target_id", "1d as similarity"
    exact_matches_df = labels.filter("is_standard").selectExpr(
        *_LABEL, *exact_match_exprs
    )
    fuzzy_matches_df = _best_matches(candidates_df).select(exact_matches_df.columns)
    matches_df = (
        exact_matches_df.union(fuzzy_matches_df)
        .withColumnRenamed("label", "meant")
        .withColumn("is_standard", F.lit(False))
    )
    return (
        labels.filter("n_lines > 0")
        .join(matches_df, ["dim_name", "meant", "is_standard"], "left")
        .selectExpr(
            *_LABEL,
            "coalesce(target, label) as harmonized_label",
            "if(target is null, dim_id, target_id) as dim_id",
            "case when is_standard then 'standard' when target is null then 'unmatched' else 'reworded' end as status",
            "similarity",
            "source_system",
            "n_lines",
        )
    )


def harmonize_label_wording(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each label in the delivered operations to its harmonized label."""
    dimensions = [
        dimension for dimension in DIMENSIONS[OPERATIONS] if dimension != SYSTEM
    ]
    known_labels_df = read_labels(spark, data_dir, dimensions)
    return harmonize(
        read_source(spark, data_dir, OPERATIONS),
        known_labels_df,
        dimensions,
        SEAFARING_SYNONYMS,
    )


def _apply_synonyms(synonyms: Mapping[str, str]) -> Column:
    normalized_label = F.col("label")
    for word, replacement in synonyms.items():
        normalized_label = F.regexp_replace(
            normalized_label, rf"\b\Q{word}\E\b", replacement
        )
    return F.when(F.col("is_standard"), F.col("label")).otherwise(normalized_label)


def _describe_labels(
    lines: DataFrame, known_labels_df: DataFrame, dimensions: Sequence[str]
) -> DataFrame:
    label_counts_df = (
        extract_labels(lines, dimensions, [SYSTEM])
        .groupBy(SYSTEM, *LABEL_KEY)
        .agg(F.count("*").alias("n"))
    )
    usage_df = clean_text_columns(
        union_all([label_counts_df, known_labels_df.drop("is_active")])
    ).withColumnRenamed("libelle", "label")
    usage_df = materialize(usage_df.filter("label is not null"), "label_usage")
    system_counts_df = (
        usage_df.filter(f"{SYSTEM} is not null")
        .groupBy(SYSTEM)
        .agg(F.sum("n").alias("n"))
    )
    main_system = system_counts_df.selectExpr(
        f"max_by({SYSTEM}, (n, {SYSTEM}))"
    ).scalar()
    labels = usage_df.groupBy(_LABEL).agg(
        F.min("dim_id").alias("dim_id"),
        F.sum("n").alias("n_lines"),
        F.expr(f"min({SYSTEM}) != max({SYSTEM}) as is_shared"),
        F.expr(
            f"if(min({SYSTEM}) = max({SYSTEM}), min({SYSTEM}), null) as source_system"
        ),
    )
    is_standard = (
        F.col("dim_id").isNotNull()
        | F.col("is_shared")
        | (F.col("source_system") == main_system)
    )
    return labels.withColumns(
        {
            "is_standard": F.coalesce(is_standard, F.lit(False)),
            "key": F.xxhash64(*_LABEL),
        }
    )


def _find_candidates(labels: DataFrame) -> DataFrame:
    """Pair each variant with standard labels, blocking on its `stem` and its out-of-vocabulary words.

    `stem` fingerprints a set of words of three or more characters. It XORs their hashes, so a word is easy to remove.
    """
    tokenize_sql = "explode(array_distinct(regexp_extract_all(label, '[a-z0-9]+|[^ ]', 0))) as word"
    tokens_df = labels.selectExpr("dim_name", "key", "is_standard", tokenize_sql)
    vocabulary_df = (
        tokens_df.filter("is_standard")
        .selectExpr(*_WORD, "true as is_known")
        .distinct()
    )
    variants_df = (
        lookup(tokens_df.filter("not is_standard"), vocabulary_df, _WORD)
        .groupBy("dim_name", "key")
        .agg(
            F.expr(
                "bit_xor(xxhash64(word)) filter (where is_known and length(word) >= 3) as stem"
            ),
            F.expr(
                "array_join(collect_list(word) filter (where is_known is null), ' ') as own_words"
            ),
        )
    )
    blocking_tokens_sql = (
        f"explode(concat(array('any', 'none'), {_TRIPLES.format('own_words')})) as clue"
    )
    variants_df = variants_df.filter("own_words != ''").selectExpr(
        "dim_name", "key", "stem", blocking_tokens_sql
    )
    # Force a sort-merge join: Spark's size estimates ignore the explodes, so neither side is safe to broadcast.
    blocking_index_df = _build_blocking_index(labels.filter("is_standard")).hint(
        "merge"
    )
    pairs_df = (
        variants_df.join(blocking_index_df, _CLUE)
        .select("key", "target_key")
        .distinct()
    )
    targets_df = labels.selectExpr(
        "key as target_key", "label as target", "dim_id as target_id"
    )
    return pairs_df.join(labels.select("key", *_LABEL), "key").join(
        targets_df, "target_key"
    )


def _build_blocking_index(standard_df: DataFrame) -> DataFrame:
    """Return the (`stem`, `clue`) blocking keys that identify exactly one standard label in a dimension.

    Each label has a `stem` for all its words, with `clue` 'none', and one for each omitted word or adjacent word pair,
    with the omitted words' trigrams as `clue` values. Every `stem` is also paired with `clue` 'any'.
    """
    words_sql = "array_distinct(regexp_extract_all(label, '[a-z0-9]{3,}', 0)) as words"
    fingerprint_template = "reduce({}, {}, (stem, word) -> stem ^ xxhash64(word))"
    omitted_words_sql = "flatten(transform(words, (word, n) -> transform(array(0, 1, 2), size -> slice(words, n + 1, size))))"
    blocking_tokens_sql = (
        f"if(array_size(gap) = 0, array('none'), {_TRIPLES.format('string(gap)')})"
    )
    labels = standard_df.selectExpr("dim_name", "key", words_sql).withColumn(
        "whole", F.expr(fingerprint_template.format("words", "0L"))
    )
    labels = labels.selectExpr(
        "dim_name",
        "key",
        "whole",
        f"explode(array_distinct({omitted_words_sql})) as gap",
    ).selectExpr(
        "*",
        f"{fingerprint_template.format('gap', 'whole')} as stem",
        f"explode(array_append({blocking_tokens_sql}, 'any')) as clue",
    )
    targets_df = labels.groupBy(_CLUE).agg(
        F.min("key").alias("target_key"), F.max("key").alias("rival_key")
    )
    return targets_df.filter("target_key = rival_key")


def _best_matches(candidates_df: DataFrame) -> DataFrame:
    """Pick each label's best target by trigram coverage of the label, then of the target; drop ties and weak matches."""
    label_trigrams = _TRIPLES.format("label")
    target_trigrams = _TRIPLES.format("target")
    overlap_sql = f"array_size(array_intersect({label_trigrams}, {target_trigrams}))"
    scored_df = candidates_df.selectExpr(
        "*",
        f"{overlap_sql} / array_size({label_trigrams}) as of_label",
        f"{overlap_sql} / array_size({target_trigrams}) as of_target",
    )
    ranked_df = scored_df.groupBy(
        *_LABEL, F.expr("struct(-of_label, -of_target) as rank")
    ).agg(
        F.count("*").alias("n_targets"),
        F.min("target").alias("target"),
        F.min("target_id").alias("target_id"),
        F.expr("min(least(of_label, of_target)) as similarity"),
    )
    return first_per_key(ranked_df, _LABEL, ["rank"]).filter(
        f"n_targets = 1 and similarity >= {MIN_OVERLAP}"
    )
