import random
from collections import Counter

import pytest

from seamark.llm import minhash
from seamark.llm.minhash import (
    signature_similarity,
    cluster_near_duplicates,
    signature,
    with_class_id,
)
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    replace_random_words,
    brute_force_connected_components,
    with_clashing_columns,
    words_of,
)
from tests.support.tables import create_df, to_dicts, to_sorted_tuples


def shingles(text):
    words = words_of(text, lower=True)
    return {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}


def jaccard(left, right):
    return len(left & right) / len(left | right)


def test_signature_similarity_estimates_jaccard_similarity(spark):
    rng = random.Random(3)
    pairs = [
        (text := generate_text(rng, 300), replace_random_words(rng, text, n_changes))
        for n_changes in range(0, 120, 3)
    ]
    pairs += [
        (None, ""),
        ("", "word"),
        ("A  b", "a b\n"),
        (generate_text(rng, 100_000), "short"),
    ]
    pairs_df = create_df(spark, "one string, other string", pairs)
    rows = to_dicts(
        pairs_df.withColumn(
            "near", signature_similarity(signature("one"), signature("other"))
        )
    )
    errors = [
        row["near"] - jaccard(shingles(row["one"]), shingles(row["other"]))
        for row in rows
    ]
    assert max(map(abs, errors)) < 0.16 and sum(errors) / len(errors) == pytest.approx(
        0, abs=0.02
    )


def test_clusters_match_brute_force_comparison(strained):
    rng, texts = random.Random(4), []
    for _ in range(4):
        texts.append(generate_text(rng, 150))
        for _ in range(12):
            texts.append(replace_random_words(rng, texts[-1], rng.randint(0, 4)))
    base_text = generate_text(rng, 120)
    passage = generate_text(rng, 100)
    texts += [
        replace_random_words(rng, base_text, rng.randint(0, 4)) for _ in range(80)
    ]
    texts += [f"{passage} {generate_text(rng, 20)}" for _ in range(30)] + [
        generate_text(rng, 50) for _ in range(30)
    ]
    rng.shuffle(texts)
    shingle_sets = dict(enumerate(map(shingles, texts)))
    expected = brute_force_connected_components(
        shingle_sets,
        lambda left, right: jaccard(shingle_sets[left], shingle_sets[right]) >= 0.8,
    )
    assert (
        dict(
            to_sorted_tuples(
                cluster_near_duplicates(
                    create_documents_df(strained, enumerate(texts)), tile_texts=8
                )
            )
        )
        == expected
    )


def make_distinct_words(prefix, count):
    return " ".join(f"{prefix}-{i}" for i in range(count))


def test_texts_sharing_only_a_long_passage_skip_pairwise_comparison(spark, monkeypatch):
    pair_counts = []
    original_verified_links = minhash._verified_links

    def count_and_verify_pairs(*args):
        side_counts = Counter(to_sorted_tuples(args[-1].select("crowd", "is_probe")))
        pair_counts.extend(
            count * side_counts[group, False]
            for (group, is_probe), count in side_counts.items()
            if is_probe
        )
        return original_verified_links(*args)

    monkeypatch.setattr(minhash, "_verified_links", count_and_verify_pairs)
    texts = [
        f"{make_distinct_words('passage', 100)} {make_distinct_words(doc_id, 20)}"
        for doc_id in range(2000)
    ]
    clusters_df = cluster_near_duplicates(
        create_documents_df(spark, enumerate([*texts, f"{texts[1500]} more"]))
    )
    assert to_sorted_tuples(clusters_df) == [
        *((doc_id, doc_id) for doc_id in range(2000)),
        (2000, 1500),
    ]
    assert sum(pair_counts) < minhash.BANDS * len(texts)


def test_candidate_pruning_in_skewed_bucket_preserves_all_edges(spark):
    suffix_lengths = [0, 2, 5, 30, 12, 12, 13, 20, 22, 24, 25, 40]
    texts = [
        f"{make_distinct_words('passage', 100)} {make_distinct_words(node, length)}"
        for node, length in enumerate(suffix_lengths)
    ]
    component_ids = [0, 0, 0, 0, *range(4, len(texts))]
    bucket_df = create_df(
        spark,
        "bucket bigint, node bigint, part bigint",
        [(7, *member) for member in enumerate(component_ids)],
    )
    assignments = to_sorted_tuples(
        minhash._plan_bucket_comparisons(
            bucket_df,
            create_documents_df(spark, enumerate(texts)).toDF("node", "text"),
            5,
            0.8,
            2,
        )
    )
    probes, candidates = (
        [(group, node) for group, node, _, is_probe in assignments if is_probe == side]
        for side in (True, False)
    )
    candidate_pairs = {
        frozenset((probe, node))
        for group, probe in probes
        for candidate_group, node in candidates
        if candidate_group == group
    }
    cross_component_pairs = [
        (left, right)
        for left in range(len(texts))
        for right in range(left)
        if component_ids[left] != component_ids[right]
    ]
    expected_edges = {
        frozenset(pair)
        for pair in cross_component_pairs
        if jaccard(*(shingles(texts[node]) for node in pair)) >= 0.8
    }
    assert {frozenset((0, 9)), frozenset((4, 5))} <= expected_edges <= candidate_pairs
    assert not {frozenset((7, 8)), frozenset((0, 10))} & candidate_pairs


def test_edge_case_rows_get_class_id_unless_doc_id_is_null(spark):
    docs = with_clashing_columns(create_documents_df(spark, make_edge_case_documents()))
    rows = to_dicts(with_class_id(docs, cluster_near_duplicates(docs)))
    assert_clashing_columns_preserved(rows)
    assert len(rows) == len(make_edge_case_documents())
    assert all(
        row["class_id"] == {2: 1, 3: 1, 5: 4}.get(row["doc_id"], row["doc_id"])
        for row in rows
    )


def test_empty_input_returns_no_clusters(spark):
    assert to_dicts(cluster_near_duplicates(create_documents_df(spark, []))) == []
