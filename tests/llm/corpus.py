"""Small test corpora. All texts are synthetic."""

import random

from tests.support.tables import create_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

# Names that collide with the operators' internal or output columns, and names that need quoting.
CLASHING_COLUMNS = (
    "row",
    "result",
    "identity",
    "block",
    "found",
    "lines",
    "dropped",
    "bits",
    "first",
    "group",
    "draw",
    "tilt",
    "node",
    "state",
    "detector",
    "has_digit",
    "is_toxic",
    "_salt",
    "_slice",
    "_key_hash",
    "_sieve_word",
    "a.b",
    "c`d",
)


def generate_text(rng: random.Random, n_words: int, vocabulary: int = 3000) -> str:
    """Generate sentences of synthetic words with a skewed frequency distribution."""
    syllables = ["ka", "to", "mi", "ré", "sun", "del", "or", "pa", "ül", "ne"]
    word_ids = (int(vocabulary ** rng.random()) for _ in range(n_words))
    words = [
        "".join(syllables[int(digit)] for digit in str(word_id)) for word_id in word_ids
    ]
    return " ".join(word + rng.choice([".", ",", *[""] * 10]) for word in words)


def replace_random_words(rng: random.Random, text: str, n_replacements: int) -> str:
    words = text.split(" ")
    for _ in range(n_replacements):
        words[rng.randrange(len(words))] = generate_text(rng, 1)
    return " ".join(words)


def make_edge_case_documents() -> list[tuple]:
    """Return rows covering nulls, blank texts, duplicate IDs and rows, a very long text and a very long word."""
    rng = random.Random(0)
    duplicate_text = generate_text(rng, 40)
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c"),
        (None, generate_text(rng, 30)),
        (None, None),
        (4, duplicate_text),
        (4, duplicate_text),
        (4, generate_text(rng, 40)),
        (5, duplicate_text),
        (None, duplicate_text),
        (-(2**63), "\x00 \U0001f600   É"),
        (2**62, "one"),
        (6, generate_text(rng, 200_000, 10**6)),
        (7, "x" * 300_000 + " 7" * 20_000),
    ]


def create_documents_df(spark, rows):
    return create_df(spark, DOCUMENTS_SCHEMA, rows)


def with_clashing_columns(docs):
    return docs.selectExpr(
        "*", *(f"'kept' as `{name.replace('`', '``')}`" for name in CLASHING_COLUMNS)
    )


def assert_clashing_columns_preserved(rows: list[dict]) -> None:
    assert rows and all(
        row[name] == "kept" for row in rows for name in CLASHING_COLUMNS
    )


def words_of(text: str | None, lower: bool = False) -> list[bytes]:
    encoded = (text or "").encode()
    return (encoded.lower() if lower else encoded).split()


def brute_force_connected_components(nodes, has_edge) -> dict:
    """Map each node to the smallest node in its connected component, using pairwise comparison."""
    component_by_node = {}
    for start in sorted(nodes):
        queue = [] if start in component_by_node else [start]
        component_by_node.setdefault(start, start)
        for node in queue:
            for other in nodes:
                if other not in component_by_node and has_edge(node, other):
                    component_by_node[other] = start
                    queue.append(other)
    return component_by_node
