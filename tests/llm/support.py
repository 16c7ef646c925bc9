"""Synthetic documents, edge cases and reference implementations for operator tests."""

from random import Random

from tests.support import make_df

# Column names that collide with those the operators add or use internally.
CONFLICTING_COLUMNS = (
    *(
        "id",
        "row",
        "rows",
        "bytes",
        "address",
        "size",
        "hash",
        "count",
        "group",
        "number",
    ),
    *(
        "document",
        "entities",
        "words",
        "item",
        "label",
        "language",
        "statistics",
        "host",
        "rule",
    ),
    *(
        "piece",
        "start",
        "length",
        "ids",
        "offset",
        "sequence_id",
        "component_id",
        "kept",
    ),
    *(
        "shard_id",
        "spans",
        "score",
        "lang_pred",
        "n_tokens",
        "n_bytes",
        "verdict",
        "vector",
    ),
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "12 34",
    "naïve Straße 東京 😀",
    "nul\0inside",
]


def random_text(seed, num_words, letters="abcdefghijklmnopqrstuvwxyz"):
    """Generate `num_words` random words, deterministically for a given seed."""
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 9))) for _ in range(num_words)
    )


def with_conflicting_columns(df):
    """Add each conflicting column that `df` lacks, set to the literal 'mine'."""
    missing = (name for name in CONFLICTING_COLUMNS if name not in df.columns)
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in missing))


def documents(spark, rows):
    """Create a DataFrame from (doc_id, text) rows and add the conflicting columns."""
    return with_conflicting_columns(
        make_df(spark, "doc_id bigint, text string", rows).coalesce(3)
    )


def reference_components(ids, edges):
    """Map each id to the smallest id in its connected component, treating edges as undirected."""
    component_ids = {node: node for node in ids}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids
