import math
import random
from collections import Counter, defaultdict

import pytest

from seamark.llm import queries
from seamark.llm.toxicity import (
    DISCOUNT,
    drop_toxic,
    score_toxicity,
    train_toxicity_model,
)
from seamark.session import using
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    with_clashing_columns,
)
from tests.support.tables import (
    Tables,
    create_df,
    write_table,
    to_dicts,
    to_sorted_tuples,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"

# Invented words that stand in for real insults.
INSULTS = ["grubnak", "grubnakish", "grubnaks", "zorkle"]


def generate_labelled_examples():
    rng = random.Random(7)
    for doc_id in range(200):
        words = generate_text(rng, 60).replace(".", "").replace(",", "").split()
        words += rng.choices(INSULTS, k=3 * (doc_id % 5 == 0))
        yield doc_id, " ".join(rng.sample(words, len(words))), int(doc_id % 5 == 0)


@pytest.fixture(scope="module")
def model(strained):
    rows = list(generate_labelled_examples())
    docs = create_documents_df(
        strained,
        [row[:2] for row in rows] + [(1000 + n, rows[0][1]) for n in range(50)],
    )
    labels = [(doc_id, toxic) for doc_id, _, toxic in rows] + [
        (1000 + n, 1) for n in range(50)
    ]
    labels = create_df(
        strained, LABELS_SCHEMA, [*labels, (0, 0), (None, 1), (1, None), (5000, 1)]
    )
    # Disable codegen fallback so generated code that is too large to compile fails instead of taking a slower path.
    with using(strained, {"spark.sql.codegen.fallback": "false"}):
        return train_toxicity_model(docs, labels)


def ngrams(text):
    return [
        (word + b" ")[max(end - 10, 0) : end + 1]
        for word in text.encode().split()
        for end in range(len(word) + 1)
    ]


def compute_reference_log_ratios():
    """Compute each n-gram's toxic/non-toxic log ratio in plain Python, directly from the model definitions."""
    term_freqs = [Counter(), Counter()]
    doc_freqs = [Counter(), Counter()]
    for _, text, toxic in generate_labelled_examples():
        term_freqs[toxic].update(ngrams(text))
        doc_freqs[toxic].update(set(ngrams(text)))
    pooled_counts = term_freqs[0] + term_freqs[1]
    class_shares = [
        (freqs.total() + 1) / (doc_freqs[0].total() + doc_freqs[1].total() + 2)
        for freqs in doc_freqs
    ]
    continuations = {3: Counter(gram.rjust(3, b"\0")[-3:] for gram in pooled_counts)}
    for order in (2, 1):
        continuations[order] = Counter(gram[1:] for gram in continuations[order + 1])

    def compute_backoff_prob(suffix):
        if not suffix:
            return 1 / 256
        context_counts = [
            count
            for other, count in continuations[len(suffix)].items()
            if other[:-1] == suffix[:-1]
        ]
        discounted_count = continuations[len(suffix)][suffix] - DISCOUNT
        return (
            discounted_count
            + DISCOUNT * len(context_counts) * compute_backoff_prob(suffix[1:])
        ) / sum(context_counts)

    def compute_class_factors(grams):
        doc_counts, term_counts = (
            [sum(freqs[gram] for gram in grams) for freqs in freqs_by_class]
            for freqs_by_class in (doc_freqs, term_freqs)
        )
        rates = [
            count / share / sum(term_counts)
            for count, share in zip(term_counts, class_shares)
        ]
        g_statistic = 2 * sum(
            count * math.log(count / share / sum(doc_counts))
            for count, share in zip(doc_counts, class_shares)
            if count
        )
        return (
            rates
            if sum(doc_counts) >= 3
            and g_statistic >= 10.83
            and max(rates) >= 4 * min(rates)
            else None
        )

    grams_by_context = defaultdict(list)
    log_ratios = {}
    for gram in pooled_counts:
        grams_by_context[gram[:-1]].append(gram)
    for grams in grams_by_context.values():
        factors = [
            compute_class_factors([gram]) or compute_class_factors(grams) or [1, 1]
            for gram in grams
        ]
        backoff_weight = (
            DISCOUNT * len(grams) / sum(pooled_counts[gram] for gram in grams)
        )
        class_counts = [
            [
                (pooled_counts[gram] - DISCOUNT) * factor[label]
                for gram, factor in zip(grams, factors)
            ]
            for label in (0, 1)
        ]
        class_counts = [
            (
                counts
                if sum(counts)
                else [pooled_counts[gram] - DISCOUNT for gram in grams]
            )
            for counts in class_counts
        ]
        for i, gram in enumerate(grams):
            backoff_term = backoff_weight * compute_backoff_prob(
                gram.rjust(3, b"\0")[-3:]
            )
            non_toxic, toxic = (
                (1 - backoff_weight) * counts[i] / sum(counts) + backoff_term
                for counts in class_counts
            )
            log_ratios[gram] = math.log(toxic / non_toxic)
    return log_ratios


@pytest.mark.parametrize(
    "broadcast_ngrams", [10**6, 8], ids=["one shard", "several shards"]
)
def test_log_ratios_match_reference_kneser_ney_models(
    strained, model, broadcast_ngrams
):
    log_ratios = compute_reference_log_ratios()
    docs = create_documents_df(
        strained,
        [row[:2] for row in generate_labelled_examples()][:20]
        + [(-1, "never seen grubnakful")],
    )
    for row in to_dicts(score_toxicity(docs, model, broadcast_ngrams)):
        grams = ngrams(row["text"])
        assert row["log_ratio"] == pytest.approx(
            sum(log_ratios.get(gram, 0) for gram in grams) / len(grams), abs=1e-5
        )


def test_drops_document_with_unseen_insult_variants(strained, model):
    text = generate_text(random.Random(8), 30)
    docs = create_documents_df(
        strained, [(1, text), (2, f"{text} GRUBNAKKERY, zorkled!")]
    )
    assert to_sorted_tuples(drop_toxic(docs, model)) == [(1, text)]


def test_edge_case_rows_are_scored_and_blank_texts_get_class_prior(strained, model):
    rows = to_dicts(
        score_toxicity(
            with_clashing_columns(
                create_documents_df(strained, make_edge_case_documents())
            ),
            model,
        )
    )
    assert_clashing_columns_preserved(rows)
    assert len(rows) == len(make_edge_case_documents()) and all(
        0 <= row["toxicity"] < 0.5 for row in rows
    )
    assert [
        row["toxicity"] for row in rows if row["doc_id"] in (1, 2, 3)
    ] == pytest.approx([41 / 202] * 3)


@pytest.mark.parametrize(
    "labels, score",
    [([], 1 / 2), ([(1, 0), (2, 0)], 1 / 4)],
    ids=["no labels", "one class"],
)
def test_scores_are_constant_when_a_class_is_missing(spark, labels, score):
    docs = create_documents_df(spark, [(1, "some text"), (2, None), (3, "zorkle")])
    prior_only_model = train_toxicity_model(
        docs, create_df(spark, LABELS_SCHEMA, labels)
    )
    assert [
        row["toxicity"] for row in to_dicts(score_toxicity(docs, prior_only_model))
    ] == pytest.approx([score] * 3)
    assert (
        to_dicts(score_toxicity(create_documents_df(spark, []), prior_only_model)) == []
    )


def test_classifies_held_out_documents_without_label_leakage(
    spark, data_root, tmp_path
):
    large_tables = Tables(spark, data_root / "sf0.1")
    true_labels = {row["doc_id"]: row["toxic"] for row in large_tables.rows("labels")}
    held_out_df = (
        spark.range(max(true_labels) + 1).toDF("doc_id").filter(queries.is_held_out())
    )
    corrupted_labels = true_labels | {
        doc_id: 1 - true_labels[doc_id]
        for (doc_id,) in to_sorted_tuples(held_out_df)
        if doc_id in true_labels
    }
    write_table(
        tmp_path,
        "labels",
        LABELS_SCHEMA,
        [
            {"doc_id": doc_id, "toxic": toxic}
            for doc_id, toxic in corrupted_labels.items()
        ],
    )
    (tmp_path / "documents.parquet").symlink_to(
        data_root / "sf0.1" / "documents.parquet"
    )
    rows = to_dicts(queries.toxicity_scores(spark, str(tmp_path)).filter("held_out"))
    confusion_matrix = Counter(
        (true_labels[row["doc_id"]], row["predicted"])
        for row in rows
        if row["doc_id"] in true_labels
    )
    assert (
        confusion_matrix[1, 1]
        > 0.85 * (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        and confusion_matrix[0, 1] < 0.01 * confusion_matrix[0, 0]
    )
