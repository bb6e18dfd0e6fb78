"""Synthetic texts and small corpus tables for the tests."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillbook.llm.jobs import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "array<float>": pa.list_(pa.float32()),
}
_SYLLABLES = "ka re mu to sha ven di pol é ñu bra kin".split()
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "key row label size score kept rows copies draw tile it bucket weight content".split()


def words(seed, num_words):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def generate_text(seed, num_words=80):
    return " ".join(words(seed, num_words))


def replace_random_words(text, seed, num_replacements):
    """Return the text with ``num_replacements`` randomly chosen words replaced."""
    rng, tokens = random.Random(seed), text.split()
    for index in rng.sample(range(len(tokens)), num_replacements):
        tokens[index] = f"new{rng.getrandbits(32)}"
    return " ".join(tokens)


def build_arrow_table(name, columns, rows):
    records = [dict(zip(columns.split(), row)) for row in rows]
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in SCHEMAS[name].items()}
    )
    return pa.Table.from_pylist(records, schema)


def create_corpus_df(spark, name, columns, rows):
    """Create a multi-partition corpus DataFrame with extra columns to expose name collisions."""
    table = build_arrow_table(name, columns, rows)
    for column in CONFLICTING_COLUMNS:
        table = table.append_column(
            column, pa.array([column] * len(table), pa.string())
        )
    return spark.createDataFrame(table).repartition(3)


def documents(spark, rows):
    return create_corpus_df(spark, "documents", "doc_id text source", rows)


def write_corpus(data_dir, **tables):
    """Write all corpus tables, empty unless given as (columns, rows), and return the directory."""
    for name in SCHEMAS:
        table = build_arrow_table(name, *tables.get(name, ("", [])))
        pq.write_table(table, Path(data_dir) / f"{name}.parquet")
    return str(data_dir)


def reference_connected_components(nodes, edges):
    """Map each node to the smallest node in its component, using naive label propagation."""
    roots = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots
