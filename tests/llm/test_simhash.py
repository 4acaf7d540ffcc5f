import random

import pytest
import xxhash

from seamark.llm import queries
from seamark.llm.simhash import (
    drop_near_duplicates,
    build_fingerprint_edges,
    group_near_duplicates,
)
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    create_documents_df,
    make_edge_case_documents,
    brute_force_connected_components,
    with_clashing_columns,
    words_of,
)
from tests.support.tables import create_df, to_dicts, to_sorted_tuples


def simhash(text):
    words = words_of(text, lower=True)
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    bit_columns = zip(
        *(f"{xxhash.xxh64_intdigest(shingle, 42):064b}" for shingle in shingles)
    )
    return int(
        "0"
        + "".join(
            "01"[2 * column.count("1") > len(shingles)] for column in bit_columns
        ),
        2,
    )


def test_groups_match_brute_force_comparison(ordinary):
    fingerprints = {
        row["doc_id"]: simhash(row["text"]) for row in ordinary.rows("documents")
    }
    component_ids = brute_force_connected_components(
        fingerprints,
        lambda left, right: (fingerprints[left] ^ fingerprints[right]).bit_count() <= 2,
    )
    expected = sorted(
        (doc_id, f"{bits:016x}", component_ids[doc_id])
        for doc_id, bits in fingerprints.items()
    )
    assert to_sorted_tuples(ordinary.run(queries.simhash_groups)) == expected


@pytest.mark.parametrize("radius, tile_size", [(2, 1024), (2, 4), (3, 1), (0, 8)])
def test_tile_pair_pruning_preserves_connected_components(strained, radius, tile_size):
    rng = random.Random(radius)
    fingerprints = {0, 2**64 - 1}
    for _ in range(40):
        bits = rng.getrandbits(64)
        for _ in range(rng.randrange(25)):
            fingerprints.add(
                bits := bits
                ^ sum(
                    1 << position
                    for position in rng.sample(range(64), rng.randint(1, 4))
                )
            )
    signed_rows = [(bits - 2**64 * (bits >= 2**63),) for bits in fingerprints]
    edges = to_sorted_tuples(
        build_fingerprint_edges(
            create_df(strained, "bits bigint", signed_rows), radius, tile_size
        )
    )
    edges = {frozenset(node % 2**64 for node in edge) for edge in edges}
    actual = brute_force_connected_components(
        fingerprints, lambda *nodes: frozenset(nodes) in edges
    )
    assert actual == brute_force_connected_components(
        fingerprints, lambda left, right: (left ^ right).bit_count() <= radius
    )


def test_edge_case_rows_are_grouped_and_deduplicated(strained):
    rows = make_edge_case_documents()
    docs = with_clashing_columns(create_documents_df(strained, rows))
    grouped = to_dicts(group_near_duplicates(docs))
    deduplicated = to_dicts(drop_near_duplicates(docs))
    assert_clashing_columns_preserved(grouped + deduplicated)
    assert len(grouped) == len(rows) and list(deduplicated[0]) == docs.columns
    fingerprints = {text: simhash(text) for _, text in rows}
    for row in grouped:
        ids = [
            doc_id
            for doc_id, text in rows
            if fingerprints[text] == fingerprints[row["text"]] and doc_id is not None
        ]
        assert (row["fingerprint"] % 2**64, row["component_id"]) == (
            fingerprints[row["text"]],
            min(ids, default=None),
        )
    groups = {(row["fingerprint"] % 2**64, row["component_id"]) for row in grouped}
    assert (
        len(deduplicated) == len(groups)
        and {(fingerprints[row["text"]], row["doc_id"]) for row in deduplicated}
        == groups
    )


def test_empty_input_returns_no_rows(spark):
    assert to_dicts(group_near_duplicates(create_documents_df(spark, []))) == []
