"""Tests that streaming results match batch results regardless of input order, batch boundaries and restarts."""

import os
import time
from datetime import timedelta
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from mailsift.models.classifier import TextClassifier
from mailsift.queries import streams
from mailsift.queries.entities import APPLICATION_STATUS_SQL
from mailsift.queries.exports import CSV_LOAD_AUDIT_SQL
from mailsift.queries.text import read_cleaned
from mailsift.queries.zero_shot import HYBRID_LABELS_SQL
from mailsift.sources.tables import read_phrases, stream_mail
from mailsift.streaming.deliveries import enrich_deliveries
from mailsift.streaming.exports import quarantine_table
from tests.helpers import assert_same_rows, run_sql, stopping

AT_LEAST_ONCE_TABLES = ("email_feed", "email_logits")


class FileArrivalSimulator:
    """Deliver `streamed_tables` to a data directory as shuffled part files, duplicating rows of at-least-once tables."""

    def __init__(
        self, source_dir: str, folder: Path, streamed_tables: list[str], parts: int
    ):
        self.folder = folder
        self._parts = {}
        folder.mkdir()
        for path in Path(source_dir).glob("*.parquet"):
            if path.stem not in streamed_tables:
                (folder / path.name).symlink_to(path)
                continue
            (folder / path.name).mkdir()
            table = pq.read_table(path)
            indices = np.random.default_rng(0).permutation(
                table.num_rows * (1 + (path.stem in AT_LEAST_ONCE_TABLES))
            )
            self._parts[path.name] = [
                table.take(part % table.num_rows)
                for part in np.array_split(indices, parts)
            ]

    def deliver(self, part_idx: int) -> None:
        """Write one part file per streamed table. Later parts get older modification times to simulate a backfill."""
        mtime = time.time() - part_idx * timedelta(days=90).total_seconds()
        for name, parts in self._parts.items():
            path = self.folder / name / f"part-{part_idx}.parquet"
            pq.write_table(parts[part_idx], path)
            os.utime(path, (mtime, mtime))


def run_with_restart(spark, query, source_dir, tmp_path, streamed_tables):
    """Run `query` on two batches of files, restarting after the second is written but before it is acknowledged."""
    simulator = FileArrivalSimulator(
        source_dir, tmp_path / "data", streamed_tables, parts=2
    )
    args = (spark, str(simulator.folder), str(tmp_path / "job"))
    simulator.deliver(0)
    query(*args)
    simulator.deliver(1)
    with stopping(after_marker=True):
        query(*args)
    return query(*args)


JOBS = {
    streams.stream_enrich_emails: (["email_feed"], streams.DELIVERY_FINDINGS_SQL),
    streams.stream_daily_label_counts: (["email_feed"], streams.DAILY_LABEL_COUNTS_SQL),
    streams.stream_application_status: (["emails"], APPLICATION_STATUS_SQL),
    streams.stream_hybrid_labels: (["emails", "email_logits"], HYBRID_LABELS_SQL),
    streams.stream_agreement_alarm: (["email_logits"], streams.DAILY_AGREEMENT_SQL),
}


@pytest.mark.parametrize("query", JOBS)
def test_restart_does_not_lose_or_duplicate_rows(spark, odd_dir, tmp_path, query):
    streamed_tables, sql = JOBS[query]
    assert_same_rows(
        run_with_restart(spark, query, odd_dir, tmp_path, streamed_tables),
        run_sql(odd_dir, sql),
    )


def test_exports_and_quarantine_stay_consistent_after_restart(spark, odd_dir, tmp_path):
    counts_df = run_with_restart(
        spark, streams.stream_csv_exports, odd_dir, tmp_path, ["email_files"]
    )
    assert_same_rows(counts_df, run_sql(odd_dir, streams.EXPORT_LABEL_COUNTS_SQL))

    quarantine_counts_df = (
        quarantine_table(spark, str(tmp_path / "job")).read().groupBy("file_id").count()
    )
    audit_sql = f"SELECT file_id, n_malformed AS count FROM ({CSV_LOAD_AUDIT_SQL}) WHERE n_malformed > 0"
    assert_same_rows(quarantine_counts_df, run_sql(odd_dir, audit_sql))


def test_stream_predictions_match_batch_with_single_saved_model(
    spark, odd_dir, tmp_path
):
    streamed_df = run_with_restart(
        spark, streams.stream_predict_emails, odd_dir, tmp_path, ["email_feed"]
    )
    model = TextClassifier.load(spark, str(tmp_path / "job/stream_model"))
    batch_df = model.predict(read_cleaned(spark, odd_dir, "email_feed")).select(
        "delivery_id", "email_id", "prediction"
    )

    assert len(list((tmp_path / "job/stream_model").glob("0*"))) == 1
    assert_same_rows(streamed_df.drop("rule_label"), batch_df.distinct())
    rule_labels_sql = f"SELECT delivery_id, email_id, rule_label FROM ({streams.DELIVERY_FINDINGS_SQL})"
    assert_same_rows(streamed_df.drop("prediction"), run_sql(odd_dir, rule_labels_sql))


def test_deduplication_does_not_send_email_bodies_to_python(
    spark, small_dir, tmp_path, capsys
):
    job = enrich_deliveries(
        stream_mail(spark, small_dir, "email_feed"),
        read_phrases(spark, small_dir),
        str(tmp_path),
    )
    job.stream.explain()
    (python_operator,) = (
        line for line in capsys.readouterr().out.splitlines() if "MapInArrow" in line
    )
    assert "body" not in python_operator
