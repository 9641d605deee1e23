"""DataFrame helpers for adding columns, broadcasting models and materialising intermediate results.

Operators read only the columns they name. An added column replaces any input column of the same
name, and all other columns pass through unchanged, regardless of their names.
"""

import pickle
from collections.abc import Callable, Iterator, Mapping
from typing import Any

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from starcast.llm.text import SLICE_BYTES, iter_text_slices
from starcast.session import session_settings
from starcast.sources.storage import materialize

FINGERPRINT_COLUMNS = ("print_a", "print_b")


def fingerprint(value: Column | str) -> list[Column]:
    """Return a 128-bit hash as two columns, wide enough to avoid collisions across a corpus."""
    return [F.xxhash64(F.lit(name), value).alias(name) for name in FINGERPRINT_COLUMNS]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with one or more underscores until it matches no column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while (name := f"_{name}") in existing_names:
        pass
    return name


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add every field of a struct as a top-level column."""
    struct_col = unique_column_name(df, "fields")
    df = df.withColumn(struct_col, struct)
    field_names = df.schema[struct_col].dataType.names
    return df.drop(*field_names).select("*", f"{struct_col}.*").drop(struct_col)


def make_text_udf(
    batch_fn: Callable[..., Mapping[str, Any]],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[..., Column]:
    """Build an Arrow UDF that maps a text and optional extra columns to a struct of ``schema``.

    ``batch_fn`` receives the rows as Arrow arrays, one slice of bounded size at a time, and returns
    an array or list for each field.
    """
    struct_type = StructType.fromDDL(schema)
    arrow_fields = list(to_arrow_type(struct_type))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts, *extra_arrays = batch.flatten()
            offset = 0
            for text_slice in iter_text_slices(texts, slice_bytes):
                result = batch_fn(
                    text_slice,
                    *(array.slice(offset, len(text_slice)) for array in extra_arrays),
                )
                arrays = [
                    pa.array(result[field.name], field.type) for field in arrow_fields
                ]
                yield pa.StructArray.from_arrays(arrays, fields=arrow_fields)
                offset += len(text_slice)

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on a struct field.
    udf = F.arrow_udf(process_batches, struct_type).asNondeterministic()
    return lambda text, *extra_cols: udf(
        F.struct(F.make_valid_utf8(text).alias("text"), *extra_cols)
    )


class _PickleWithClasses:
    """Wrapper that cloudpickles a value with the classes it needs and unpickles to that value."""

    def __init__(self, value: Any):
        self.value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast a model of bounded size so that each executor receives it once."""
    return spark.sparkContext.broadcast(_PickleWithClasses(model))


def store(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to a scratch table in shared storage and clean up its shuffle files."""
    cleanup_conf = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    with session_settings(df.sparkSession, cleanup_conf):
        return materialize(df)


def replace_text(docs: DataFrame, new_text: Column) -> DataFrame:
    """Replace the ``text`` column and, if ``n_chars`` exists, update it where the text changed."""
    temp_col = unique_column_name(docs, "text")
    updates = {"text": F.col(temp_col)}
    if "n_chars" in docs.columns:
        length = F.length(temp_col).cast(docs.schema["n_chars"].dataType)
        updates["n_chars"] = F.coalesce(
            F.when(F.col(temp_col) != F.col("text"), length), "n_chars"
        )
    return docs.withColumn(temp_col, new_text).withColumns(updates).drop(temp_col)
