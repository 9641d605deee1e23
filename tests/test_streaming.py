"""Tests for streaming state and the handling of late-arriving or replaced source files."""

import pyarrow.parquet as pq
import pytest
from starcast.streaming import errors, runner
from tests.support import (
    to_arrow_table,
    run_sql_definition,
    with_line_numbers,
    collect_rows,
    write_tables,
)


def test_pairs_share_state_rows_and_later_records_retract_errors(spark, tmp_path):
    def make_rows(*values):
        return with_line_numbers(
            (f"u{n}", "b", value) for value in values for n in range(200)
        )

    data_dir = write_tables(
        tmp_path / "data",
        outside_scores=make_rows(1.0, 4.5),
        holdout_pairs=make_rows(5.0),
    )
    streams = runner.TableStreams(
        spark,
        data_dir,
        str(tmp_path),
        runner.AVAILABLE_NOW_TRIGGER,
        runner.MAX_BYTES_PER_BATCH,
    )
    changes_df = errors.error_changes(
        streams.read("outside_scores"), streams.read("holdout_pairs"), 4
    )
    emitted = []
    writer = changes_df.writeStream.outputMode("update")
    writer = writer.foreachBatch(
        lambda batch_df, _: emitted.extend(collect_rows(batch_df))
    )
    query = runner.start(writer, str(tmp_path), runner.AVAILABLE_NOW_TRIGGER)
    runner.await_queries(query)
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 4
    assert emitted.count((-4.0, 1)) == emitted.count((-4.0, -1)) > 0
    assert [change for change in emitted if change[0] != -4.0] == [(-0.5, 1)] * 200


def test_stream_reads_burst_of_new_files_in_one_micro_batch(spark, tmp_path):
    def write_files(*file_ids):
        (tmp_path / "tips.parquet").mkdir(exist_ok=True)
        for file_id in file_ids:
            pq.write_table(
                to_arrow_table("tips", [("u", "b")]),
                tmp_path / "tips.parquet" / str(file_id),
            )

    write_files(0)
    trigger = {"processingTime": "1 second"}
    batch_sizes = []
    tips_df = runner.TableStreams(
        spark, str(tmp_path), str(tmp_path), trigger, 1 << 20
    ).read("tips")
    write_files(*range(1, 10))
    writer = tips_df.writeStream.foreachBatch(
        lambda batch_df, _: batch_sizes.append(batch_df.count())
    )
    query = runner.start(writer, str(tmp_path), trigger)
    query.processAllAvailable()
    query.stop()
    assert batch_sizes == [10]


def test_read_raises_when_single_file_source_is_replaced(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", tips=[("u", "b")])
    streams = runner.TableStreams(
        spark,
        data_dir,
        str(tmp_path),
        runner.AVAILABLE_NOW_TRIGGER,
        runner.MAX_BYTES_PER_BATCH,
    )
    streams.read("tips")
    write_tables(tmp_path / "data", tips=[("someone else", "b")])
    with pytest.raises(RuntimeError, match="has been replaced"):
        streams.read("tips")
