"""Build a training mix from raw documents: drop toxic documents, boilerplate lines, near-duplicates and
benchmark-contaminated documents, then apply source weights.

Each stage takes the session, the previous stage's output, and the directory with the auxiliary tables `labels` and
`benchmark`. Its output is materialized as Parquet, so losing an executor recomputes at most one stage.
Extra columns pass through all stages, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seamark.llm.columns import WORD_PATTERN, unwrap_rows, wrap_rows
from seamark.llm.decontamination import drop_contaminated
from seamark.llm.line_templates import drop_template_lines
from seamark.llm.mixing import mix_sources, explode_copies
from seamark.llm.queries import SOURCE_WEIGHTS, is_held_out
from seamark.llm.simhash import drop_near_duplicates
from seamark.llm.toxicity import drop_toxic, train_toxicity_model
from seamark.session import build_session
from seamark.sources.tables import read_table, materialize, write_table


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labelled documents and drop every row it flags. Rows are scored independently."""
    labels = read_table(spark, sf_dir, "labels").filter(~is_held_out())
    return drop_toxic(docs, train_toxicity_model(docs, labels))


def dedupe_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each recurring line template only in its first document, and recompute `n_chars` for modified documents.

    Documents that lose all their words are dropped; those that had none, including nulls, are unchanged.
    Near-duplicates keep the long lines they share with the original, so that the next stage can still detect them.
    """
    wrapped_df = wrap_rows(docs, doc_id=F.col("doc_id"), text=F.col("text"))
    cleaned_df = drop_template_lines(
        wrapped_df, keep_first=True, spare_near_copies=True
    )
    is_unchanged = F.col("n_dropped") == 0
    column_updates = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        column_updates["n_chars"] = F.when(
            is_unchanged, F.col("row.n_chars")
        ).otherwise(F.length("text"))
    return unwrap_rows(
        cleaned_df.filter(is_unchanged | F.col("text").rlike(WORD_PATTERN)),
        column_updates,
    )


def dedupe_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id in each SimHash cluster. Texts with no words, including nulls, form one cluster."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a benchmark passage. Rows are checked independently; those with no words are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, numbering repeats in `copy`. Drop texts with no words, including nulls."""
    wrapped_df = wrap_rows(
        docs, **{column: F.col(column) for column in ("doc_id", "text", "source")}
    )
    return unwrap_rows(
        explode_copies(mix_sources(wrapped_df, SOURCE_WEIGHTS)), {"copy": F.col("copy")}
    )


STAGES = [
    ("toxicity", filter_toxicity),
    ("line_dedup", dedupe_lines),
    ("simhash_near_dedup", dedupe_documents),
    ("decontamination", decontaminate),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "data_dir", help="the folder with the tables documents, labels and benchmark"
    )
    parser.add_argument(
        "output_dir", help="the folder in which to write the table training_mix"
    )
    options = parser.parse_args()
    write_table(
        run(build_session(), options.data_dir), options.output_dir, "training_mix"
    )


if __name__ == "__main__":
    main()
