"""Test that streaming output is independent of arrival order, batching and restarts."""

from collections import Counter
from datetime import date
from functools import partial
from pathlib import Path

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import udf

from rankcast.operators.scoring import predict
from rankcast.plans import live, live_sql
from rankcast.sources.tables import create_small_dataframe, stream_table
from rankcast.streaming import stores
from rankcast.streaming.ingest import ExportLoader
from rankcast.streaming.labels import LiveLabels
from rankcast.streaming.predictions import DailyHitRates
from tests.compare import assert_same_rows, assert_same_table, connect, collect_records
from tests.made_up import HEADER, VALID_CSV_LINE, TWO_TREE_MODEL
from tests.plain import expected_lines


def deliver(
    source_dir: str, landing_dir: Path, parts_by_table: dict[str, list[int]]
) -> None:
    """Copy the selected Parquet part files of each table into the landing directory."""
    for table_name, part_numbers in parts_by_table.items():
        (landing_dir / f"{table_name}.parquet").mkdir(parents=True, exist_ok=True)
        for file in (
            f"{table_name}.parquet/part-{number}.parquet" for number in part_numbers
        ):
            (landing_dir / file).write_bytes((Path(source_dir) / file).read_bytes())


def predict_and_block(blocker: Path, cards, model):
    touch_blocker_udf = udf(lambda label: blocker.touch() or label, "int")
    return predict(cards, model).withColumn(
        "pred_label", touch_blocker_udf("pred_label")
    )


def run_with_crash_recovery(
    spark, query, source_dir, work_dir, monkeypatch, tables, last_written
):
    """Process an initial set of files, crash between write and commit on the rest, then restart twice."""
    landing_dir = work_dir / "in"
    output_dir = str(work_dir / "out")
    deliver(
        source_dir,
        landing_dir,
        {"model_packages": [0, 1, 2], "tree_nodes": [0, 1, 2]}
        | dict.fromkeys(tables, [1]),
    )
    query(spark, str(landing_dir), output_dir)
    deliver(source_dir, landing_dir, dict.fromkeys(tables, [0, 2]))
    commit = stores.write_text

    def failing_commit(session, path, content):
        if f"/{last_written}/" in path:
            raise ConnectionError("the application was stopped")
        commit(session, path, content)

    if last_written:
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="was stopped"
        ):
            patch.setattr(stores, "write_text", failing_commit)
            query(spark, str(landing_dir), output_dir)
    else:
        # Creating the commit log file mid-batch makes Spark's own commit fail after the sink has written the batch.
        blocker = Path(output_dir, "progress", "commits", "1")
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(
                "rankcast.streaming.predictions.predict",
                partial(predict_and_block, blocker),
            )
            query(spark, str(landing_dir), output_dir)
        blocker.unlink()
    query(spark, str(landing_dir), output_dir)
    return query(spark, str(landing_dir), output_dir)


@pytest.mark.parametrize(
    ("query", "statement", "tables", "last_written"),
    [
        (live.stream_predict, live_sql.PREDICTION_LOG, ["race_cards"], None),
        (
            live.stream_prediction_upsert,
            live_sql.CURRENT_PREDICTIONS,
            ["race_cards"],
            "predictions",
        ),
        (
            live.stream_settled_predictions,
            live_sql.DAILY_HIT_RATES,
            ["race_cards", "card_results"],
            "entries",
        ),
        (live.stream_daily_confusion, live_sql.DAILY_CONFUSION, ["score_log"], "days"),
        (live.stream_soft_label, live_sql.LIVE_LABELS, ["race_runs"], "labels"),
    ],
    ids=["log", "current", "hit rates", "confusion", "labels"],
)
def test_restarts_do_not_lose_or_duplicate_rows(
    spark, awkward_dir, tmp_path, monkeypatch, query, statement, tables, last_written
):
    result_df = run_with_crash_recovery(
        spark, query, awkward_dir, tmp_path, monkeypatch, tables, last_written
    )
    assert_same_table(
        result_df.toArrow(), connect(awkward_dir).sql(statement).to_arrow_table()
    )


def test_backlog_is_processed_in_bounded_micro_batches(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr("rankcast.sources.tables.BATCH_BYTES_PER_CORE", 1)
    monkeypatch.setattr(stores, "MAX_VERSIONS", 2)
    labels_df = live.stream_soft_label(spark, awkward_dir, str(tmp_path))
    assert len(list((tmp_path / "labels").glob("batch=*"))) == 3
    assert_same_table(
        labels_df.toArrow(),
        connect(awkward_dir).sql(live_sql.LIVE_LABELS).to_arrow_table(),
    )


def test_small_batch_reads_and_rewrites_only_affected_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stores, "MAX_VERSIONS", 1)
    job = LiveLabels(spark, str(tmp_path / "out"), ids_per_range=100)

    def ingest_runs(ids_df, race_id_expr, margin):
        runs_df = ids_df.selectExpr(
            "id AS row_id",
            f"{race_id_expr} AS race_id",
            "2 AS finish_pos",
            f"{margin}D AS margin",
        )
        runs_df.coalesce(1).write.parquet(
            str(tmp_path / "race_runs.parquet"), mode="append"
        )
        query = job.start(stream_table(spark, str(tmp_path), "race_runs"))
        query.awaitTermination()

    ingest_runs(spark.range(10_000), "id DIV 10", 1)
    output_files = (tmp_path / "out").rglob("*.parquet")
    unaffected_files = {
        file: file.read_bytes() for file in output_files if "range=3" not in file.parts
    }
    # Corrupt the unaffected files so that reading any of them would fail the batch.
    for file in unaffected_files:
        file.write_bytes(b"unreadable")
    ingest_runs(spark.range(-1, 0), "345L", 0.25)
    for file, content in unaffected_files.items():
        file.write_bytes(content)
    assert {path.name for path in (tmp_path / "out").glob("*/batch=1/range=*")} == {
        "range=3"
    } and len(unaffected_files) >= 18
    assert Counter(row.gap for row in job.read().collect()) == {0: 9991, 0.75: 10}


def test_prediction_upsert_uses_rocksdb_state_store(spark, tiny_dir, tmp_path):
    live.stream_prediction_upsert(spark, tiny_dir, str(tmp_path))
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "progress" / "offsets" / "0").read_text()
    )


def test_exports_are_ingested_exactly_once_across_restarts(
    spark, awkward_dir, tmp_path, monkeypatch
):
    query = live.stream_export_ingest
    summary_df = run_with_crash_recovery(
        spark, query, awkward_dir, tmp_path, monkeypatch, ["run_exports"], "runs"
    )
    expected = []
    for name, files in pd.read_parquet(f"{awkward_dir}/run_exports.parquet").groupby(
        "file_name"
    ):
        lines = expected_lines(dict(enumerate(set(files.file_bytes))))
        valid_lines = [line for line in lines if line["status"] == "ok"]
        non_winners = [line for line in valid_lines if (line["finish_pos"] or 0) > 1]
        counts = (
            name,
            len(files),
            len(valid_lines),
            len(non_winners),
            len(lines) - len(valid_lines),
        )
        expected.append(dict(zip(summary_df.columns, counts)))
    assert_same_rows(collect_records(summary_df), expected)
    loader = ExportLoader(spark, str(tmp_path / "out"))
    assert loader.runs.read().count() == sum(row["loaded_lines"] for row in expected)
    assert loader.quarantine.read().count() == sum(
        row["quarantined_lines"] for row in expected
    )


def test_loader_deduplicates_files_by_name_and_content(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("rankcast.sources.exports.WHOLE_FILE_BYTES", 250)
    loader = ExportLoader(spark, str(tmp_path / "out"))
    content = f"{HEADER}\n{VALID_CSV_LINE}\n{VALID_CSV_LINE}\nword\n"
    later_files = {
        "2/a.csv": content,
        "2 [再]/b.csv": content,
        "3/a.csv": f"{HEADER}\n{VALID_CSV_LINE}",
    }
    for files in ({"1/a.csv": content}, {"empty.csv": ""}, later_files):
        for name, text in files.items():
            (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
            (tmp_path / "in" / name).write_bytes(text.encode("cp932"))
        loader.watch(str(tmp_path / "in")).awaitTermination()
    assert sorted(map(tuple, loader.summary().collect())) == [
        ("a.csv", 3, 3, 3, 1),
        ("b.csv", 1, 2, 2, 1),
    ]


def test_hit_rates_update_when_entry_is_rescheduled_then_retracted(spark, tmp_path):
    job = DailyHitRates(spark, str(tmp_path / "out"))
    saturday = date(2024, 1, 6)
    sunday = date(2024, 1, 7)
    for name in ("race_cards", "card_results"):
        (tmp_path / f"{name}.parquet").mkdir()
    card_result = pa.table({"entry_id": [1], "next_top3": pa.array([1], pa.int32())})
    pq.write_table(card_result, tmp_path / "card_results.parquet" / "early.parquet")

    def process_card(revision: int, card_date: date, position: int) -> list[tuple]:
        finish_pos = pa.array([position], pa.int32())
        card = {
            "entry_id": [1],
            "revision": [revision],
            "card_date": [card_date],
            "finish_pos": finish_pos,
        }
        pq.write_table(
            pa.table(card), tmp_path / "race_cards.parquet" / f"{revision}.parquet"
        )
        streams = (
            stream_table(spark, str(tmp_path), name)
            for name in ("race_cards", "card_results")
        )
        job.start(*streams, TWO_TREE_MODEL).awaitTermination()
        return list(map(tuple, job.read().collect()))

    assert process_card(1, saturday, 2) == [(saturday, 1, 1, 1, 1, 1.0)]
    assert process_card(2, sunday, 2) == [(sunday, 1, 1, 1, 1, 1.0)]
    assert process_card(4, sunday, 1) == []
    assert process_card(3, sunday, 2) == []


def test_keyed_table_reads_are_consistent_across_snapshots(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stores, "MAX_VERSIONS", 3)
    table = stores.KeyedTable(
        spark, str(tmp_path), "values", "key int, value int", ["key"], "key DIV 5"
    )
    expected = {}
    assert table.read().collect() == []
    for batch_id in range(7):
        changes = [
            (key, batch_id, (key + batch_id) % 4 == 0)
            for key in range(batch_id % 3, 12, batch_id + 1)
        ]
        for _ in range(2):
            table.upsert(
                create_small_dataframe(
                    spark, changes, "key int, value int, deleted boolean"
                ),
                batch_id,
            )
        expected |= {key: None if deleted else value for key, value, deleted in changes}
        active_rows = [item for item in expected.items() if item[1] is not None]
        assert Counter(map(tuple, table.read().collect())) == Counter(active_rows)
