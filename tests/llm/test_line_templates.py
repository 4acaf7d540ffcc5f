import random

import pytest

from seamark.llm import queries
from seamark.llm.line_templates import (
    TemplateRules,
    drop_template_lines,
    find_recurring_templates,
)
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    with_clashing_columns,
)
from tests.support.tables import to_dicts, to_sorted_tuples


def generate_pages():
    """Yield (doc_id, body, page), where the page is the body wrapped in synthetic boilerplate."""
    rng = random.Random(5)
    for doc_id in range(10, 50):
        body = f"{generate_text(rng, 12)}\n\n{generate_text(rng, 30)}"
        author = "".join(rng.choices("abcdefgh", k=8))
        header = f"Article written by {author} for the  weekly letter"
        yield doc_id, body, f"{header}\n{body}\n{doc_id} views since 2024-01-{doc_id}\r\n\tAll rights reserved."


def test_templates_generalise_variable_fields(strained):
    docs = create_documents_df(
        strained, [(doc_id, page) for doc_id, _, page in generate_pages()]
    )
    assert to_sorted_tuples(find_recurring_templates(docs)) == [
        ("<*> views since <*>", 40),
        ("All rights reserved.", 40),
        ("Article written by <*> for the weekly letter", 40),
    ]
    assert to_sorted_tuples(drop_template_lines(docs)) == [
        (doc_id, body, 6, 3) for doc_id, body, _ in generate_pages()
    ]


def field(rng, frequent_value="", probability=0.0):
    """Return `frequent_value` with the given probability, otherwise a random word."""
    return (
        frequent_value
        if rng.random() < probability
        else "".join(rng.choices("abcdefgh", k=10))
    )


@pytest.mark.parametrize("shares", [(0.6, 0, 0), (0.997, 0, 0), (0.6, 0.6, 0.6)])
def test_frequent_field_values_do_not_split_template(spark, shares):
    rng = random.Random(1)
    template = "Article written by {} in {} for the {} weekly letter"
    rows = [
        (doc_id, template.format(*(field(rng, "admin", share) for share in shares)))
        for doc_id in range(1000)
    ]
    assert to_sorted_tuples(
        find_recurring_templates(create_documents_df(spark, rows))
    ) == [(template.format(*["<*>"] * 3), 1000)]


def test_templates_in_same_leaf_can_share_frequent_values(spark):
    rng = random.Random(2)
    templates = [
        "Written by {} {} and checked with great care",
        "Written by {} {} for the new weekly letter",
    ]
    rows = [
        (
            doc_id,
            templates[doc_id % 2].format(
                field(rng, "site", 0.6), field(rng, "admin", 0.6)
            ),
        )
        for doc_id in range(1000)
    ]
    assert to_sorted_tuples(
        find_recurring_templates(create_documents_df(spark, rows))
    ) == [(template.format("<*>", "<*>"), 500) for template in templates]


def test_keep_first_preserves_template_lines_in_first_document(spark):
    docs = create_documents_df(
        spark,
        [
            (None, "All rights reserved."),
            *((doc_id, page) for doc_id, _, page in generate_pages()),
        ],
    )
    dropped_counts = dict(
        to_sorted_tuples(
            drop_template_lines(docs, keep_first=True).select("doc_id", "n_dropped")
        )
    )
    assert dropped_counts == {None: 1, 10: 0} | dict.fromkeys(range(11, 50), 3)


@pytest.mark.parametrize("keep_first", [False, True])
def test_long_line_shared_by_few_documents_is_kept_only_in_first(spark, keep_first):
    rng = random.Random(3)
    passage = generate_text(rng, 60)
    sentence = generate_text(rng, 6)
    bodies = [f"{generate_text(rng, 30)}\nThank you." for _ in range(4)]
    rows = [
        (1, f"{bodies[0]}\n{passage}"),
        (2, f"{passage}\r\n{bodies[1]}\n{sentence}"),
        (3, f"{bodies[2]}\n{passage}"),
    ]
    docs = create_documents_df(
        spark, [*rows, (None, f"{sentence}\n{bodies[3]}\n{passage}")]
    )
    cleaned_texts = dict(
        to_sorted_tuples(
            drop_template_lines(docs, keep_first=keep_first).select("doc_id", "text")
        )
    )
    assert cleaned_texts == {
        1: rows[0][1],
        2: f"{bodies[1]}\n{sentence}",
        3: bodies[2],
        None: bodies[3],
    }


def test_spare_near_copies_preserves_long_lines_in_near_duplicates(strained):
    rng = random.Random(4)
    passage = generate_text(rng, 60)
    body = generate_text(rng, 30)
    docs = create_documents_df(
        strained,
        enumerate(
            f"{passage}\n{suffix}"
            for suffix in (body, f"{body} indeed", generate_text(rng, 30))
        ),
    )
    dropped_counts_df = drop_template_lines(docs, spare_near_copies=True).select(
        "doc_id", "n_dropped"
    )
    assert to_sorted_tuples(dropped_counts_df) == [(0, 0), (1, 0), (2, 1)]


def test_drops_short_template_lines_but_keeps_short_prose(strained):
    rng = random.Random(7)
    bylines = [
        f"Posted by {field(rng, 'admin', 0.6)}{suffix}"
        for suffix in ("", " today")
        for _ in range(40)
    ]
    sentences = sorted(
        {generate_text(rng, 3 + i % 2) for i in range(20_000)}
        | {"Posted by mistake, sorry"}
    )
    remaining_df = drop_template_lines(
        create_documents_df(strained, enumerate(bylines + sentences))
    ).filter("text != ''")
    assert sorted(row["text"] for row in to_dicts(remaining_df)) == sentences


def test_keeps_prose_that_shares_a_leaf_or_repeats_within_a_document(spark):
    rng = random.Random(6)
    rows = [(doc_id, f"Of the {generate_text(rng, 8)}") for doc_id in range(3000)] + [
        (-1, "again and again\n" * 50)
    ]
    assert (
        drop_template_lines(create_documents_df(spark, rows))
        .filter("n_dropped > 0")
        .count()
        == 0
    )


def test_edge_case_rows_keep_text_and_duplicate_rows_count_once(spark):
    docs = with_clashing_columns(
        create_documents_df(spark, make_edge_case_documents())
    ).selectExpr("*", "text as before")
    rows = to_dicts(drop_template_lines(docs, TemplateRules(min_documents=4)))
    assert_clashing_columns_preserved(rows)
    assert len(rows) == len(make_edge_case_documents())
    for row in rows:
        line_count = len(row["before"].split("\n")) if row["before"] else 0
        assert (row["text"], row["n_lines"], row["n_dropped"]) == (
            row["before"],
            line_count,
            0,
        )
    emptied_df = drop_template_lines(docs, TemplateRules(min_documents=3)).filter(
        "n_dropped = 1 and text = ''"
    )
    assert to_sorted_tuples(emptied_df.select("doc_id")) == [(None,), (4,), (4,), (5,)]


def test_empty_input_returns_no_rows(spark):
    assert to_dicts(drop_template_lines(create_documents_df(spark, []))) == []


def test_drops_all_recurring_lines_and_keeps_nearly_all_unique_lines(ordinary):
    texts = {row["doc_id"]: row["text"] for row in ordinary.rows("documents")}
    doc_ids_by_line = {}
    for doc_id, text in texts.items():
        for line in filter(str.strip, text.split("\n")):
            doc_ids_by_line.setdefault(line, set()).add(doc_id)
    remaining_lines = {
        line
        for row in to_dicts(ordinary.run(queries.boilerplate_free_texts))
        for line in row["text"].split("\n")
    }
    recurring_lines = {line for line, ids in doc_ids_by_line.items() if len(ids) >= 5}
    unique_lines = {line for line, ids in doc_ids_by_line.items() if len(ids) == 1}
    assert (
        recurring_lines
        and not recurring_lines & remaining_lines
        and len(unique_lines - remaining_lines) < 0.005 * len(unique_lines)
    )
