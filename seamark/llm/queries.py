"""Reports that each run one operator, with its production settings, on the `documents` table in a data directory.

Reports contain digests instead of full texts, so two runs can be compared without storing another copy of the corpus.
"""

import hashlib
from collections.abc import Iterator
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from seamark.llm import quality, toxicity
from seamark.llm.chat import INSTRUCTION_TEMPLATE, ChatTemplate, format_turns, unescape
from seamark.llm.decontamination import find_contamination
from seamark.llm.line_templates import drop_template_lines
from seamark.llm.minhash import signature_similarity, cluster_near_duplicates, signature
from seamark.llm.mixing import mix_sources
from seamark.llm.personal_data import find_personal_data
from seamark.llm.personal_patterns import DETECTORS
from seamark.llm.simhash import group_near_duplicates
from seamark.llm.substrings import remove_repeated_passages
from seamark.sources.tables import read_table, materialize, materialize_with_cleanup

SOURCE_WEIGHTS = (3, 1, 2)

_CONVERSATIONS_PER_BATCH = 4096
_ROUND_TRIP_SCHEMA = """conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string,
    formatted_chars bigint, first_problem string"""


def is_held_out() -> Column:
    """Return a predicate for the holdout split: the third of documents whose labels are excluded from training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap passages in the `benchmark` table, and which items match."""
    contamination = find_contamination(
        _read_document_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) as n_items",
        "sha2(array_join(item_ids, ','), 256) as items_sha256",
        "n_hit > 0 as contaminated",
    )


def boilerplate_free_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with recurring template lines removed, along with the number of lines removed."""
    return drop_template_lines(_read_document_texts(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on the `labels` table, excluding the holdout split."""
    docs = _read_document_texts(spark, data_dir)
    model = toxicity.train_toxicity_model(
        docs, read_table(spark, data_dir, "labels").where(~is_held_out())
    )
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
        "log_ratio",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a weakly supervised model, and flag those that meet the threshold."""
    docs = _read_document_texts(spark, data_dir)
    scored = quality.score_quality(docs, quality.train_quality_model(docs))
    return scored.selectExpr(
        "doc_id",
        "quality as score",
        f"quality >= {quality.THRESHOLD} as keep",
        "weak_label",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of words sampled from each document, along with its source's size and target."""
    mixed = mix_sources(
        read_table(spark, data_dir, "documents").select("doc_id", "text", "source"),
        SOURCE_WEIGHTS,
    )
    return mixed.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies as taken",
        "copies",
        "rate",
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's base span counts by kind, its base span digest, and all spans as `kind:start:end`."""

    def format_spans(spans_sql: str) -> str:
        return f"array_join(transform({spans_sql}, it -> concat_ws(':', it.kind, it.start, it.end)), ',')"

    base_kinds = [detector.kind for detector in DETECTORS if detector.is_base]
    return find_personal_data(_read_document_texts(spark, data_dir)).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(spans, it -> it.is_base and it.kind = '{kind}'))) as n_{kind}"
            for kind in base_kinds
        ),
        f"sha2({format_spans('filter(spans, it -> it.is_base)')}, 256) as base_sha256",
        f"{format_spans('spans')} as spans",
    )


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words removed from each document as duplicates of earlier documents, and a digest of the rest."""
    normalized_text = F.regexp_replace(
        F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
    )
    deduplicated = remove_repeated_passages(_read_document_texts(spark, data_dir))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(F.trim(normalized_text), 256).alias("kept_sha256"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash in hexadecimal, and the smallest id in its near-duplicate group."""
    grouped = group_near_duplicates(_read_document_texts(spark, data_dir))
    return grouped.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) as fingerprint",
        "component_id",
    )


def compare_revisions(docs: DataFrame, revisions: DataFrame) -> DataFrame:
    """Compare each document's MinHash signature with those of its `edited_text` and `next_id` in `revisions`.

    `class_id` identifies its cluster of verified near-duplicates. Only signatures are shuffled for the comparison.
    """

    def compute_edit_signatures() -> DataFrame:
        # Materialize first so that computing the revisions does not compete with hashing for task memory.
        edits = materialize(revisions, "revisions").withColumn(
            "edited_sha256", F.sha2("edited_text", 256)
        )
        return edits.select(
            "doc_id",
            "next_id",
            "edited_sha256",
            signature("edited_text").alias("edited"),
        )

    edits = materialize_with_cleanup(
        docs.sparkSession, compute_edit_signatures, "edits"
    )
    clusters = materialize_with_cleanup(
        docs.sparkSession, lambda: cluster_near_duplicates(docs), "classes"
    )
    signatures = materialize(
        docs.select(
            "doc_id", F.length("text").alias("n_chars"), signature().alias("own")
        ),
        "signed",
    )
    joined = edits.join(
        signatures.selectExpr("doc_id as next_id", "own as next"), "next_id"
    ).join(signatures, "doc_id")
    return joined.join(clusters, "doc_id").select(
        "doc_id",
        F.col("n_chars").cast("bigint"),
        "edited_sha256",
        F.lower(F.hex("own")).alias("fingerprint"),
        F.lower(F.hex("edited")).alias("edited_fingerprint"),
        signature_similarity("own", "edited").alias("near_edited"),
        signature_similarity("own", "next").alias("near_next"),
        "class_id",
    )


def round_trip_chat(
    turns: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> DataFrame:
    """Format conversations, parse them back, and hash the parsed turns and the text selected by the loss mask.

    Digests depend on turn order, so each conversation is streamed through a single task, one batch at a time.
    """
    schema = to_arrow_schema(StructType.fromDDL(_ROUND_TRIP_SCHEMA))

    def digest_conversations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        conversations = groupby(
            (turn for batch in batches for turn in batch.to_pylist()),
            lambda turn: turn["conv_id"],
        )
        digests = (
            {"conv_id": conv_id, **_digest_turns(conv_turns, template)}
            for conv_id, conv_turns in conversations
        )
        return (
            pa.RecordBatch.from_pylist(list(rows), schema)
            for rows in batched(digests, _CONVERSATIONS_PER_BATCH)
        )

    formatted = format_turns(turns, template).select(
        "conv_id", "position", "segments", "problem"
    )
    sorted_turns = formatted.repartition("conv_id").sortWithinPartitions(
        "conv_id", "position"
    )
    return sorted_turns.mapInArrow(digest_conversations, _ROUND_TRIP_SCHEMA)


def _digest_turns(turns: Iterator[dict], template: ChatTemplate) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    totals = {
        "n_turns": 0,
        "loss_chars": 0,
        "formatted_chars": 0,
        "first_problem": None,
    }
    for turn in turns:
        formatted = "".join(segment["text"] for segment in turn["segments"])
        for role, text in template.parse(formatted):
            turns_hash.update(f"{role}\n{text}\n".encode())
            totals["n_turns"] += 1
        loss_text = "".join(
            unescape(segment["text"]) for segment in turn["segments"] if segment["loss"]
        )
        loss_hash.update(loss_text.encode())
        totals["loss_chars"] += len(loss_text)
        totals["formatted_chars"] += len(formatted)
        totals["first_problem"] = totals["first_problem"] or turn["problem"]
    return {
        **totals,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }


def _read_document_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")
