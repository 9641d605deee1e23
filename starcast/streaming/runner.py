"""Read stored tables as streams, and write streams with exactly-once semantics."""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from starcast.session import session_settings
from starcast.sources import storage
from starcast.sources.keyed_table import KeyedTable
from starcast.sources.tables import read_table, table_path

# Process all available data, then stop. Pass {"processingTime": "1 minute"} to keep running.
AVAILABLE_NOW_TRIGGER: Mapping[str, object] = {"availableNow": True}

MIN_BATCHES = 3
MAX_FILES_PER_BATCH = 10_000
MAX_BYTES_PER_BATCH = 64 << 30

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_STATE_CONF = {
    _STATE_STORE_SETTING: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class TableStreams:
    """Streaming reader for the tables in ``data_dir``, with ``folder`` as the job's working folder.

    A long-running stream reads up to ``batch_bytes`` of new data per micro-batch. An available-now
    stream reads about a third of the files per micro-batch, up to ``MAX_FILES_PER_BATCH``.
    """

    spark: SparkSession
    data_dir: str
    folder: str
    trigger: Mapping
    batch_bytes: int

    def read(self, name: str, columns: Sequence[str] = ("*",)) -> DataFrame:
        """Read the given columns of a table as a stream.

        A table stored as a folder is read in place, and files added later are picked up. A
        single-file table is split only once, so that a restarted stream sees the same part files.
        """
        table_df = read_table(self.spark, self.data_dir, name).select(*columns)
        source_path = table_path(self.data_dir, name)
        if storage.is_file(self.spark, source_path):
            source_path = self._pieces(
                table_df, source_path, f"{self.folder}/input/{name}"
            )
        reader = self.spark.readStream.schema(table_df.schema)
        if self.trigger != AVAILABLE_NOW_TRIGGER:
            return reader.option("maxBytesPerTrigger", self.batch_bytes).parquet(
                source_path
            )
        n_files = len(
            self.spark.read.schema(table_df.schema).parquet(source_path).inputFiles()
        )
        files_per_batch = min(
            max(math.ceil(n_files / MIN_BATCHES), 1), MAX_FILES_PER_BATCH
        )
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(source_path)

    def _pieces(self, table_df: DataFrame, source_path: str, store: str) -> str:
        source_metadata = list(storage.get_size_and_mtime(self.spark, source_path))

        def write_parts(target_dir: str) -> None:
            records_per_file = math.ceil(table_df.count() / MIN_BATCHES)
            table_df.write.option("maxRecordsPerFile", records_per_file).parquet(
                target_dir
            )
            storage.publish_json(
                self.spark, f"{target_dir}/_source.json", source_metadata
            )

        parts_dir = storage.get_or_create_version(self.spark, store, write_parts)
        if (
            storage.read_json(self.spark, f"{parts_dir}/_source.json")
            != source_metadata
        ):
            raise RuntimeError(
                f"{source_path} has been replaced, and a stream cannot take back rows. "
                "Use a new output folder, or make the table a folder that files are added to."
            )
        return parts_dir


def deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch.

    Streaming ``dropDuplicates`` shuffles every copy, so a heavily duplicated row would overload
    a single task.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate, df.schema)


def start(writer: DataStreamWriter, folder: str, trigger: Mapping) -> StreamingQuery:
    """Start or resume a query, storing its checkpoint next to its output in ``folder``."""
    return (
        writer.option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(**trigger)
        .start()
    )


def _get_state_store_conf(spark: SparkSession) -> Mapping[str, str]:
    """Return the RocksDB state store settings, unless the session already sets a provider.

    Rows can arrive arbitrarily late, so no watermark can expire state, and it must be able to grow
    beyond executor memory.
    """
    return {} if spark.conf.get(_STATE_STORE_SETTING, None) else _ROCKSDB_STATE_CONF


def start_upsert_stream(
    table: KeyedTable,
    updates_df: DataFrame,
    trigger: Mapping = AVAILABLE_NOW_TRIGGER,
    transform_batch: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
) -> StreamingQuery:
    """Upsert a streaming aggregate into ``table``, writing only the keys changed in each batch.

    If the table already exists, ``transform_batch`` can map a batch of updates to its new rows.
    """
    table.create(updates_df.schema)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        change_id = f"batch-{batch_id}"
        if table.has(change_id):
            # A batch replayed after a restart must still run so that the query commits its state.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.upsert(transform_batch(batch_df), change_id)

    writer = updates_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
    with session_settings(table.spark, _get_state_store_conf(table.spark)):
        return start(writer, table.folder, trigger)


def start_append_stream(
    folder: str, df: DataFrame, trigger: Mapping = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Append a stream to the Parquet table ``folder/rows``, writing each row exactly once."""
    writer = df.writeStream.format("parquet").option("path", f"{folder}/rows")
    return start(writer, folder, trigger)


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for the queries to terminate. If one fails or the wait is interrupted, stop the rest."""
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
