"""Small synthetic corpora for the tests."""

import hashlib
import random

from shelfpick.session import create_local_df

DOCS_SCHEMA = "doc_id bigint, text string"
# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = "size score kept digest node doc rank copies target component_id n_shingles stays key row part _salt".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "One  TWO\nthree",
    "one two three",
    "nul\x00inside and a\u00a0space that is no blank",
    "Ünï cödé 漢字 🙂 e\u0301 \u2028 \x1c \x85",
    "it's 12,345.67!\n\nThey'll say: <|endoftext|>  done ",
]


def generate_words(seed, count):
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnoprstué", k=rng.randint(2, 8)))
        for _ in range(count)
    ]


def generate_text(seed, count):
    return " ".join(generate_words(seed, count))


def replace_random_words(words, n_edits, rng):
    """Replace `n_edits` randomly chosen words and return the result as a string."""
    edited_words = list(words)
    for index in rng.sample(range(len(edited_words)), n_edits):
        edited_words[index] = f"x{rng.randrange(3)}"
    return " ".join(edited_words)


def create_test_df(spark, rows, schema=DOCS_SCHEMA):
    """Create a multi-partition DataFrame with extra columns whose names collide with those the operators use."""
    extra_cols = [f"'extra' AS {name}" for name in CONFLICTING_COLUMNS]
    return (
        create_local_df(spark, rows, schema).selectExpr("*", *extra_cols).repartition(3)
    )


def sha256(content):
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def find_connected_components(nodes, edges):
    """Map each node to the smallest node in its component by propagating labels until convergence."""
    labels = {node: node for node in nodes}
    while mismatched_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in mismatched_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
