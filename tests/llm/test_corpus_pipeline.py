import random

import pytest

import corpus_pipeline
from seamark.sources.tables import materialize
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    make_edge_case_documents,
    generate_text,
    with_clashing_columns,
)
from tests.support.tables import create_df, write_table, to_dicts

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
RNG = random.Random(12)
BENCHMARK_PASSAGE = generate_text(RNG, 20, 10**6)
CLEAN_DOCS = {doc_id: generate_text(RNG, 60) for doc_id in range(100, 300)}
# The insult is made up for the test.
TOXIC_DOCS = {
    doc_id: f"{generate_text(RNG, 60)} grubnak grubnaks" for doc_id in range(300, 350)
}
DOCS_WITH_FOOTER = {
    doc_id: f"{generate_text(RNG, 60)}\nPage {doc_id} of our archive"
    for doc_id in range(400, 410)
}
DUPLICATE_DOCS = {
    500: CLEAN_DOCS[100],
    501: CLEAN_DOCS[101].replace("ka", "KA"),
} | dict.fromkeys(range(510, 520), CLEAN_DOCS[102])
CONTAMINATED_DOCS = {600: f"{generate_text(RNG, 40)} {BENCHMARK_PASSAGE}"}


@pytest.fixture
def folder(tmp_path):
    labels = [
        {"doc_id": doc_id, "toxic": int(doc_id in TOXIC_DOCS)}
        for doc_id in CLEAN_DOCS | TOXIC_DOCS
    ]
    write_table(tmp_path, "labels", "doc_id bigint, toxic int", labels)
    write_table(
        tmp_path,
        "benchmark",
        "item_id bigint, text string",
        [{"item_id": 1, "text": BENCHMARK_PASSAGE}],
    )
    return tmp_path


def run_pipeline_stages(spark, rows, data_dir):
    """Run the stages in order and return their output rows, keyed by stage name."""
    docs = with_clashing_columns(create_df(spark, DOCUMENTS_SCHEMA, rows))
    input_dtypes, results = docs.dtypes, {}
    for name, stage_fn in corpus_pipeline.STAGES:
        docs = materialize(stage_fn(spark, docs, str(data_dir)), name)
        assert docs.dtypes == input_dtypes + [("copy", "bigint")] * (
            name == "source_mixing"
        )
        results[name] = to_dicts(docs)
        assert_clashing_columns_preserved(results[name])
    return results


def test_each_stage_removes_only_expected_documents(spark, folder):
    texts = (
        CLEAN_DOCS | TOXIC_DOCS | DOCS_WITH_FOOTER | DUPLICATE_DOCS | CONTAMINATED_DOCS
    )
    results = run_pipeline_stages(
        spark,
        [
            (doc_id, text, "en", f"s{doc_id % 3}", len(text))
            for doc_id, text in texts.items()
        ],
        folder,
    )
    remaining_ids = set(texts)
    removed_by_stage = dict(
        zip(results, [TOXIC_DOCS, range(510, 520), DUPLICATE_DOCS, CONTAMINATED_DOCS])
    )
    for name, ids in removed_by_stage.items():
        remaining_ids -= set(ids)
        assert sorted(row["doc_id"] for row in results[name]) == sorted(remaining_ids)
    assert [
        row["doc_id"] for row in results["decontamination"] if "archive" in row["text"]
    ] == [400]
    assert all(row["n_chars"] == len(row["text"]) for row in results["source_mixing"])
    n_words_before, n_words_after = (
        sum(len(row["text"].split()) for row in results[name])
        for name in list(results)[-2:]
    )
    assert n_words_after == pytest.approx(1.5 * n_words_before, rel=0.01)
    assert {row["copy"] for row in results["source_mixing"]} == {1, 2}


def test_all_stages_handle_edge_case_rows(spark, folder):
    rows = [
        (doc_id, text, None, None, None) for doc_id, text in make_edge_case_documents()
    ]
    results = run_pipeline_stages(spark, rows, folder)
    assert [len(stage_rows) for stage_rows in results.values()][:4] == [
        len(rows),
        len(rows),
        8,
        8,
    ]
    texts_before, texts_after = (
        {row["text"] for row in results[name]}
        for name in ("decontamination", "source_mixing")
    )
    assert texts_after == texts_before - {None}


def test_empty_corpus_returns_no_rows(spark, folder):
    write_table(folder, "documents", DOCUMENTS_SCHEMA, [])
    assert to_dicts(corpus_pipeline.run(spark, str(folder))) == []
