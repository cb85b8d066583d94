"""Helpers for building small synthetic corpora and embedding tables."""

import random

import pyarrow as pa

_DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Syllables for three synthetic languages.
SYLLABLES = {
    "ka": "ka ki to ra mi no su te".split(),
    "ül": "ül sch ber ung ie ach tz ra".split(),
    "éo": "éo eau que ier oi ment è te".split(),
}


def generate_text(rng: random.Random, n_words: int, lang: str = "ka") -> str:
    """Generate `n_words` random words in a synthetic language."""
    syllables = SYLLABLES[lang]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(words)


def documents(spark, rows):
    """Build a documents DataFrame from texts (IDs start at 0) or tuples of leading columns."""
    tuples = (
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    )
    table = pa.Table.from_pylist(
        [dict(zip(_DOCUMENTS_SCHEMA.names, row)) for row in tuples], _DOCUMENTS_SCHEMA
    )
    return spark.createDataFrame(table).coalesce(3)


def embeddings(spark, rows):
    """Build an embeddings DataFrame from (id, vector) pairs."""
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).coalesce(3)


def with_conflicting_columns(df, *names):
    """Add columns whose names collide with those used by the operator under test."""
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in (*names, "a.b")))


def reference_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find, edge))
        parent[high] = low
    return {node: find(node) for node in nodes}
