import math
import random

import pytest

from seamark.llm import duckdb_sql, queries
from seamark.llm.substrings import level_lengths, remove_repeated_passages
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    with_clashing_columns,
    words_of,
)
from tests.support.tables import to_dicts, to_sorted_tuples


def compute_expected_retained_words(rows, window):
    def extract_ngrams(text):
        words = words_of(text)
        return [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]

    ranked_rows = [
        (math.inf if doc_id is None else doc_id, doc_id, text) for doc_id, text in rows
    ]
    min_rank_by_ngram, retained_words = {}, {}
    for rank, _, text in ranked_rows:
        for ngram in extract_ngrams(text):
            min_rank_by_ngram[ngram] = min(min_rank_by_ngram.get(ngram, rank), rank)
    for rank, doc_id, text in ranked_rows:
        duplicate_starts = [
            start
            for start, ngram in enumerate(extract_ngrams(text))
            if min_rank_by_ngram[ngram] < rank
        ]
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(window)
        }
        retained_words[doc_id, text] = [
            word
            for position, word in enumerate(words_of(text))
            if position not in removed_positions
        ]
    return retained_words


@pytest.mark.parametrize("window, first_level", [(13, 4), (13, 1), (8, 4), (3, 4)])
def test_passage_removal_matches_brute_force_reference(strained, window, first_level):
    rng = random.Random(window)
    passages = [
        generate_text(rng, length) for length in (window - 1, window, window + 1, 60)
    ]
    rows = [
        (
            10 + n,
            f"{generate_text(rng, 9)}\n{rng.choice(passages)}\t{generate_text(rng, rng.randrange(9))}",
        )
        for n in range(60)
    ]
    rows += [
        (100 + n, generate_text(rng, 80, vocabulary=3)) for n in range(10)
    ] + make_edge_case_documents()
    rng.shuffle(rows)
    docs = with_clashing_columns(create_documents_df(strained, rows))
    result_rows = to_dicts(remove_repeated_passages(docs, window, first_level, 100_000))
    expected_words = compute_expected_retained_words(rows, window)
    assert len(result_rows) == len(rows) and any(
        row["n_removed"] for row in result_rows
    )
    assert_clashing_columns_preserved(result_rows)
    actual = [
        (row["doc_id"], row["n_words"], row["n_removed"], words_of(row["text"]))
        for row in result_rows
    ]
    word_counts = {row: len(words_of(row[1])) for row in rows}
    expected = [
        (
            row[0],
            word_counts[row],
            word_counts[row] - len(expected_words[row]),
            expected_words[row],
        )
        for row in rows
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_preserves_surrounding_whitespace_and_null_text(spark):
    docs = create_documents_df(
        spark, [(1, "a b c a b c"), (2, "x\n\na  b c\ty\n"), (3, None)]
    )
    actual = to_sorted_tuples(remove_repeated_passages(docs, window=3))
    assert actual == [
        (1, "a b c a b c", 6, 0),
        (2, "x\n\n\ty\n", 5, 3),
        (3, None, 0, 0),
    ]


def test_level_lengths_double_up_to_window_size():
    assert level_lengths(4, 13) == [4, 8, 13] and level_lengths(4, 50) == [
        4,
        8,
        16,
        32,
        50,
    ]


def test_texts_are_shuffled_once_for_all_levels(small):
    report_df = small.run(queries.repeated_passage_report)
    report_df.collect()
    plan = (
        report_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    assert plan.count("FileScan") == 1


def test_empty_input_returns_no_rows(spark):
    assert to_dicts(remove_repeated_passages(create_documents_df(spark, []))) == []


def test_report_matches_reference_sql(ordinary):
    ordinary.assert_matches(
        queries.repeated_passage_report, duckdb_sql.REPEATED_PASSAGE_REPORT
    )
