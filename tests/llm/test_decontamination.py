import random
import re

import numpy as np
import pyarrow as pa
import pytest

from seamark.llm import decontamination, duckdb_sql, queries
from seamark.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from seamark.llm.words import Words
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    with_clashing_columns,
)
from tests.support.tables import create_df, to_dicts, to_sorted_tuples

RNG = random.Random(1)
BENCHMARK_PASSAGE = generate_text(RNG, 25)
BENCHMARK_ITEMS = [
    (9, BENCHMARK_PASSAGE),
    (10, BENCHMARK_PASSAGE),
    (10, BENCHMARK_PASSAGE),
    (11, "Short, ÉTÉ item"),
    (12, None),
    (13, "?!"),
    (None, "no id at all"),
    (14, "item and its end"),
    *((20 + i, generate_text(RNG, 14)) for i in range(6)),
]
CONTAMINATED_DOCS = [
    (100, f"before {BENCHMARK_PASSAGE.replace(' ', ' - ').replace('ka', 'KA')} after"),
    (101, " ".join(BENCHMARK_PASSAGE.split()[3:12])),
    (102, "a SHORT ÉTÉ item and its end; short été item; no id at all"),
    (
        103,
        f"{BENCHMARK_ITEMS[-1][1]} between {BENCHMARK_ITEMS[-2][1]} {BENCHMARK_ITEMS[-3][1]}",
    ),
]


def create_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return create_df(spark, "item_id bigint, text string", items)


def tokenize(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(text):
    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in BENCHMARK_ITEMS:
        item = tokenize(item)
        ngram_size = min(len(item), 10)
        ngrams = {
            tuple(item[start : start + ngram_size])
            for start in range(len(item) - ngram_size + 1)
        } - {()}
        for start in range(len(words) - ngram_size + 1):
            if tuple(words[start : start + ngram_size]) in ngrams:
                hit_positions.update(range(start, start + ngram_size))
                matched_ids.add(item_id)
    return len(words), sorted(hit_positions), sorted(map(str, matched_ids - {None}))


@pytest.mark.parametrize(
    "broadcast_bytes", [10**6, 400], ids=["one shard", "several shards"]
)
def test_hits_match_brute_force_search(spark, broadcast_bytes):
    docs = with_clashing_columns(
        create_documents_df(spark, make_edge_case_documents() + CONTAMINATED_DOCS)
    ).selectExpr("*", "'stale' as N_HIT")
    rows = to_dicts(
        find_contamination(
            docs, create_benchmark_df(spark), broadcast_bytes=broadcast_bytes
        )
    )
    assert len(rows) == docs.count() and sum(row["n_hit"] > 0 for row in rows) == 3
    assert_clashing_columns_preserved(rows)
    for row in rows:
        hit_positions = [
            position
            for span in row["hit_spans"]
            for position in range(span["start"], span["end"])
        ]
        assert (
            row["n_words"],
            hit_positions,
            row["item_ids"],
        ) == brute_force_contamination(row["text"]) and row["n_hit"] == len(
            hit_positions
        )


def test_hash_collision_does_not_cause_false_positive(spark, monkeypatch):
    monkeypatch.setattr(
        Words,
        "window_hashes",
        lambda self, starts, length: np.zeros(len(starts), np.uint64),
    )
    index = decontamination._build_index(
        pa.table({"item_id": ["1"], "text": ["two words"]}), 10
    )
    result = decontamination._scan_texts(
        spark.sparkContext.broadcast(index), pa.array(["other words", "just two words"])
    )
    assert result["item_ids"].to_pylist() == [[], ["1"]]


def test_removes_contaminated_documents_or_spans(spark):
    docs = create_documents_df(
        spark,
        [(1, None), (2, ""), (3, "Keep: short ÉTÉ item! And this."), (4, "clean")],
    )
    assert to_sorted_tuples(drop_contaminated(docs, create_benchmark_df(spark))) == [
        (1, None),
        (2, ""),
        (4, "clean"),
    ]
    expected = [(1, None), (2, ""), (3, "Keep: ! And this."), (4, "clean")]
    assert (
        to_sorted_tuples(remove_contaminated_spans(docs, create_benchmark_df(spark)))
        == expected
    )


def test_handles_empty_documents_or_benchmark(spark):
    assert find_contamination(
        create_documents_df(spark, []), create_benchmark_df(spark)
    ).isEmpty()
    assert drop_contaminated(
        create_documents_df(spark, CONTAMINATED_DOCS), create_benchmark_df(spark, [])
    ).count() == len(CONTAMINATED_DOCS)


def test_contamination_report_matches_reference_sql(ordinary):
    ordinary.assert_matches(
        queries.contamination_report, duckdb_sql.CONTAMINATION_REPORT
    )
