"""Small synthetic corpora and brute-force reference helpers."""

import random
import string
from collections.abc import Iterable

from marginfold.runtime import create_small_dataframe

# Passthrough column names that collide with the operators' internal columns or are hard to quote.
CLASHING_COLUMNS = [
    "key",
    "doc",
    "lines",
    "item",
    "ids",
    "new",
    "worst",
    "both",
    "removed",
    "_0",
    "_salt",
    "count",
    "a.b",
]


def generate_vocabulary(n_words: int, seed: int = 0) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 8)))
        for _ in range(n_words)
    ]


WORDS = generate_vocabulary(5000)


def generate_text(n_words: int, seed: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n_words))


def replace_random_words(text: str, n_replacements: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_replacements):
        words[index] = rng.choice(WORDS)
    return " ".join(words)


def create_documents_df(spark, rows: Iterable[tuple]):
    return create_small_dataframe(
        spark, rows, "doc_id bigint, text string"
    ).repartition(3)


def with_clashing_columns(docs_df, *extra_columns: str):
    return docs_df.selectExpr(
        "*", *(f"'theirs' AS `{name}`" for name in (*CLASHING_COLUMNS, *extra_columns))
    )


def assert_clashing_columns_preserved(rows) -> None:
    assert rows and {row[name] for row in rows for name in CLASHING_COLUMNS} == {
        "theirs"
    }


def find_component_roots(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parents[max_root] = min_root
    return {node: find_root(node) for node in parents}
