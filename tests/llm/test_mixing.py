import math
import random
from collections import Counter

import pytest

from seamark.llm import queries
from seamark.llm.mixing import mix_sources, explode_copies
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    make_edge_case_documents,
    with_clashing_columns,
    words_of,
)
from tests.support.tables import assert_same_rows, create_df, to_dicts, to_sorted_tuples

DOCUMENTS_WITH_SOURCE_SCHEMA = "doc_id bigint, text string, source string"


def compute_reference_targets(source_sizes: Counter, budget: float = 1.5) -> dict:
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights, capped = {
        source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)
    }, {}
    while True:
        scale = (budget * source_sizes.total() - sum(capped.values())) / sum(
            weights[source] for source in source_sizes - Counter(capped)
        )
        targets = {
            source: capped.get(source, scale * weights[source])
            for source in source_sizes
        }
        newly_capped = {
            source: 2 * size
            for source, size in source_sizes.items()
            if targets[source] > 2 * size
        }
        if not newly_capped:
            return targets
        capped |= newly_capped


def test_sampled_size_per_source_is_close_to_target(ordinary):
    docs = {row["doc_id"]: row for row in ordinary.rows("documents")}
    source_sizes, sampled_sizes = Counter(), Counter()
    for doc in docs.values():
        source_sizes[doc["source"]] += len(words_of(doc["text"]))
    targets = compute_reference_targets(source_sizes)
    rows = to_dicts(ordinary.run(queries.source_mix))
    assert len(rows) == len(docs)
    for row in rows:
        source = docs[row["doc_id"]]["source"]
        size = len(words_of(docs[row["doc_id"]]["text"]))
        assert (row["size"], row["source_size"], row["target"]) == (
            size,
            source_sizes[source],
            pytest.approx(targets[source]),
        )
        assert row["taken"] in (0, size, 2 * size)
        sampled_sizes[source] += row["taken"]
    assert sampled_sizes == pytest.approx(targets, rel=0.03)


def test_rates_are_exponentially_tilted_and_independent_of_partitioning(
    spark, strained
):
    rng = random.Random(9)
    sources = ["hot"] * 5 + ["é", "Z", "", None]
    rows = [
        (doc_id, "w " * int(rng.lognormvariate(3, 1) + 1), rng.choice(sources))
        for doc_id in range(900)
    ]
    mixed_rows = to_dicts(
        mix_sources(
            create_df(strained, DOCUMENTS_WITH_SOURCE_SCHEMA, rows).repartition(7),
            (3, 1, 2),
            budget=1.0,
        )
    )
    assert_same_rows(
        mixed_rows,
        mix_sources(
            create_df(spark, DOCUMENTS_WITH_SOURCE_SCHEMA, rows), (3, 1, 2), budget=1.0
        ),
    )
    targets = compute_reference_targets(
        Counter({row["source"]: row["source_size"] for row in mixed_rows}), budget=1.0
    )
    for source, target in targets.items():
        source_rows = [row for row in mixed_rows if row["source"] == source]
        tilts = [
            math.log(row["rate"]) / row["size"]
            for row in source_rows
            if row["rate"] < 2
        ]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))
        assert sum(row["rate"] * row["size"] for row in source_rows) == pytest.approx(
            target, rel=2e-4
        )
        assert sum(row["copies"] * row["size"] for row in source_rows) == pytest.approx(
            target, rel=0.005
        )
        assert all(abs(row["copies"] - row["rate"]) < 1 for row in source_rows)


def test_accepts_weights_dataframe_and_explodes_copies(spark):
    docs = create_df(
        spark,
        DOCUMENTS_WITH_SOURCE_SCHEMA,
        [(1, "a b", "x"), (2, "c d", None), (3, "e f", "unlisted")],
    )
    weights_df = create_df(
        spark,
        "source string, weight double",
        [("x", 2.0), (None, 1.0), ("absent", 5.0)],
    )
    copies_df = explode_copies(
        mix_sources(docs, weights_df, budget=1.0, max_copies=4)
    ).select("doc_id", "copy")
    assert to_sorted_tuples(copies_df) == [(1, 1), (1, 2), (2, 1)]


def test_edge_case_rows_are_mixed_and_blank_texts_get_zero_copies(spark):
    rows = [
        (doc_id, text, "wordless" if doc_id in (1, 2) else None)
        for doc_id, text in make_edge_case_documents()
    ]
    mixed_rows = to_dicts(
        mix_sources(
            with_clashing_columns(create_df(spark, DOCUMENTS_WITH_SOURCE_SCHEMA, rows)),
            (3, 1, 2),
        )
    )
    assert_clashing_columns_preserved(mixed_rows)
    assert len(mixed_rows) == len(rows)
    for row in mixed_rows:
        assert row["size"] == len(words_of(row["text"])) and row[
            "target"
        ] == pytest.approx(1.5 * row["source_size"])
        assert row["copies"] in ((1, 2) if row["size"] else (0,))


def test_empty_input_returns_no_rows(spark):
    assert (
        to_dicts(
            mix_sources(create_df(spark, DOCUMENTS_WITH_SOURCE_SCHEMA, []), (3, 1, 2))
        )
        == []
    )
