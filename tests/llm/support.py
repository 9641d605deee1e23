"""Small test corpora and brute-force reference helpers. All test texts are synthetic."""

import random
import string
from itertools import combinations

import duckdb
import pyarrow as pa
from pyspark.sql import functions as F

from starcast.definitions import render_sql
from starcast.sources.tables import table_path

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "one",
    "One",
    "two  words",
    "\0 nul\0byte \0",
    "ÉCOLE école 日本語 \U0001f600 no\u00a0break",
    "x" * 30_000,
    " ".join(f"w{number}" for number in range(60_000)),
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    id root size place first block score spans kept vector usable address leader count lines
    _place _doc _gone _lines _count _fields __FIELDS _findings _verdict _text _salt""".split()


def create_df(spark, rows, schema):
    """Create a DataFrame with a small number of partitions from the given rows."""
    empty_df = spark.createDataFrame([], schema)
    if not rows:
        return empty_df
    column_names = empty_df.columns
    return spark.createDataFrame(
        pa.table(list(zip(*rows)), names=column_names), schema
    ).coalesce(3)


def documents(spark, texts):
    """Create a (doc_id, text) DataFrame with IDs starting at 0."""
    return create_df(spark, list(enumerate(texts)), "doc_id long, text string")


def with_conflicting_columns(df):
    """Add map-typed columns whose names collide with the operators' internal columns."""
    return df.withColumns(
        {name: F.create_map(F.lit(name), F.lit(1)) for name in CONFLICTING_COLUMN_NAMES}
    )


def collect_sorted_by_id(df):
    """Collect a DataFrame as a list of dicts, sorted by its first column."""
    table = df.toArrow()
    return table.sort_by(table.column_names[0]).to_pylist()


def words(rng: random.Random, n: int) -> list[str]:
    """Generate ``n`` random words, nearly all distinct."""
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 12)))
        for _ in range(n)
    ]


def replace_random_words(
    rng: random.Random, original: list[str], n_edits: int
) -> list[str]:
    """Return a copy of ``original`` with ``n_edits`` words replaced at random."""
    edited = list(original)
    for index in rng.sample(range(len(edited)), n_edits):
        edited[index] = words(rng, 1)[0]
    return edited


def find_component_roots(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            smaller, larger = sorted((components[src], components[dst]), key=len)
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return {node: min(component) for node, component in components.items()}


def make_shingles(tokens, width) -> set:
    """Return the set of shingles (n-grams) of a token sequence."""
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width, 0) + 1)
    } - {()}


def jaccard_components(sets: dict, threshold_percent: int) -> dict:
    """Find connected components by thresholding the Jaccard similarity of all pairs of sets."""
    overlaps = ((a, b, len(sets[a] & sets[b])) for a, b in combinations(sets, 2))
    return find_component_roots(
        sets,
        (
            (a, b)
            for a, b, n_common in overlaps
            if n_common
            and 100 * n_common
            >= threshold_percent * (len(sets[a]) + len(sets[b]) - n_common)
        ),
    )


def run_sql_definition(data_dir, name):
    """Run a job's SQL definition against the corpus tables in DuckDB."""
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(table_path(data_dir, table)).create_view(table)
        return pa.table(connection.sql(render_sql(name)))
