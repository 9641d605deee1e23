"""Loaders for a delivery: eight raw files, either in a folder or stored as lines in two tables."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import partial, reduce
from itertools import compress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.operators.ordering import running_totals
from starcast.session import run_concurrently
from starcast.sources import storage
from starcast.sources.file_order import in_file_order
from starcast.sources.layouts import (
    DROPPED,
    LAYOUTS,
    QUARANTINED,
    CsvLayout,
    JsonLayout,
    Layout,
    count_field_states,
)
from starcast.sources.tables import Inputs, read_table


def read_stored_lines(
    spark: SparkSession, data_dir: str, *layouts: Layout
) -> DataFrame:
    """Read the stored delivery's lines for the given layouts as (line_no, file_name, raw_line)."""
    files_by_table = defaultdict(list)
    for layout in layouts:
        table = "csv_lines" if isinstance(layout, CsvLayout) else "json_lines"
        files_by_table[table].append(layout.file_name)
    scans = (
        read_table(spark, data_dir, table).filter(F.col("file_name").isin(file_names))
        for table, file_names in files_by_table.items()
    )
    return reduce(DataFrame.union, scans)


def _parse_and_classify(layout: Layout, lines: DataFrame) -> DataFrame:
    quarantined_line = F.when(F.col("status") == QUARANTINED, F.col("raw_line")).alias(
        "raw_line"
    )
    return layout.parse(lines).select(
        "line_no", *layout.fields.names, quarantined_line, "status"
    )


def _publish_records(layout: Layout, parsed: DataFrame, store: str) -> DataFrame:
    spark = parsed.sparkSession
    with storage.new_version(spark, store) as folder:
        parsed.filter(F.col("status") != DROPPED).write.partitionBy("status").parquet(
            folder
        )
    return layout.records(spark.read.schema(parsed.schema).parquet(folder))


def load_stored(
    spark: SparkSession, data_dir: str, layout: Layout, store: str
) -> DataFrame:
    """Load one file of the stored delivery as a new version in ``store``, and return its records.

    A single pass writes typed records to the ``status=accepted`` partition and malformed lines,
    with their ``line_no`` and raw text, to ``status=quarantined``.
    """
    return _publish_records(
        layout,
        _parse_and_classify(layout, read_stored_lines(spark, data_dir, layout)),
        store,
    )


def _read_raw_lines(spark: SparkSession, path: str) -> DataFrame:
    text = F.col("value")
    line = F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(text)
    return spark.read.text(path, lineSep="\n").select(line.alias("raw_line"))


def load_file(spark: SparkSession, path: str, layout: Layout, store: str) -> DataFrame:
    """Like :func:`load_stored`, for a raw file or a folder of part files. Accepts LF or CRLF."""
    lines = in_file_order(
        _read_raw_lines(spark, path), partial(_parse_and_classify, layout)
    )
    return _publish_records(layout, lines, store)


def _has_empty_column(records: DataFrame) -> bool:
    return not all(records.agg(*map(F.count, records.columns)).first())


def find_missing_fields(
    spark: SparkSession,
    input_dir: str,
    layouts: Mapping[str, Layout] = LAYOUTS,
    loaded_inputs: Inputs | None = None,
) -> list[str]:
    """Return the required keys absent from every line of their JSON file, each as "KEY in FILE".

    A non-null value proves that its key exists. If ``loaded_inputs`` from these files are given,
    only files with an all-null column are parsed again, to distinguish absent keys from null values.
    """
    names = [name for name, layout in layouts.items() if isinstance(layout, JsonLayout)]
    if loaded_inputs is not None:
        checks = [
            partial(_has_empty_column, records) for records in loaded_inputs.pick(names)
        ]
        names = list(compress(names, run_concurrently(spark, checks)))
    file_names = [layouts[name].file_name for name in names]
    if not file_names:
        return []
    scans = (
        _read_raw_lines(spark, f"{input_dir}/{name}").withColumn(
            "file_name", F.lit(name)
        )
        for name in file_names
    )
    missing = count_field_states(
        reduce(DataFrame.union, scans), layouts.values()
    ).filter("is_missing")
    return [f"{row.field} in {row.file_name}" for row in sorted(missing.collect())]


def read_quarantine(spark: SparkSession, store: str) -> DataFrame:
    """Read the lines quarantined by the latest load into ``store`` as (line_no, raw_line)."""
    reader = spark.read.schema("line_no bigint, raw_line string, status string")
    lines = reader.parquet(storage.require_version(spark, store))
    return lines.filter(F.col("status") == QUARANTINED).drop("status")


def load_stored_delivery(
    spark: SparkSession, data_dir: str, names: Sequence[str], folder: str
) -> list[DataFrame]:
    """Load each named input from the stored delivery into its own subfolder of ``folder``."""
    load_tasks = [
        partial(load_stored, spark, data_dir, LAYOUTS[name], f"{folder}/{name}")
        for name in names
    ]
    return run_concurrently(spark, load_tasks)


def load_inputs(
    spark: SparkSession,
    input_dir: str,
    pairs_file: str,
    folder: str,
    layouts: Mapping[str, Layout] = LAYOUTS,
) -> Inputs:
    """Load seven files from ``input_dir`` and the pairs to score into subfolders of ``folder``."""
    paths = {
        name: f"{input_dir}/{layout.file_name}" for name, layout in layouts.items()
    }
    paths["holdout_pairs"] = pairs_file
    load_tasks = [
        partial(load_file, spark, paths[name], layout, f"{folder}/{name}")
        for name, layout in layouts.items()
    ]
    return Inputs(**dict(zip(layouts, run_concurrently(spark, load_tasks))))


def unpack_delivery(spark: SparkSession, data_dir: str, folder: str) -> None:
    """Export each file of the stored delivery as a folder of part files in line order."""

    def export_file(layout: Layout) -> None:
        lines = (
            read_stored_lines(spark, data_dir, layout)
            .orderBy("line_no")
            .select("raw_line")
        )
        lines.write.text(f"{folder}/{layout.file_name}", lineSep="\r\n")

    run_concurrently(
        spark, [partial(export_file, layout) for layout in LAYOUTS.values()]
    )


def compute_delivery_id(
    spark: SparkSession, data_dir: str, names: Sequence[str]
) -> str:
    """Compute a content-based id for the named inputs, used to detect duplicate deliveries.

    The id depends on each file's lines and their order, not on the stored ``line_no`` values.
    """
    lines = read_stored_lines(spark, data_dir, *(LAYOUTS[name] for name in names))
    hashed = lines.select("file_name", "line_no", F.xxhash64("raw_line").alias("text"))
    ranked = running_totals(hashed, ["file_name"], ["line_no"], {"rank": F.lit(1)})
    checksum = F.hex(F.zeroifnull(F.bit_xor(F.xxhash64("file_name", "rank", "text"))))
    n_lines, digest = ranked.agg(F.count("*"), checksum).first()
    return f"delivery-{n_lines}-{digest}"
