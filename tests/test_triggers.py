"""Retention triggers: equal to a plain replay of the log, however it is split into micro-batches."""

import datetime as dt
import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from retention.streaming import triggers
from retention.streaming.triggers import retention_triggers_stream


def replay(rows: list[dict]) -> list[tuple]:
    state, seen, found = {}, set(), []
    for row in sorted(rows, key=lambda row: (row["created_at"], row["id"])):
        key, score = row["customer_id"], row["churn_probability"]
        if key is None or score is None or row["id"] in seen:
            continue
        seen.add(row["id"])
        last, high, count = state.get(key, (row["ts"], False, 0))
        if row["ts"] < last:
            continue
        if score >= 0.7 and not high:
            count += 1
            found.append((row["id"], key, score, count))
        state[key] = (row["ts"], score >= 0.7, count)
    return sorted(found)


def write_parts(table: pa.Table, folder: str, parts: int) -> str:
    os.makedirs(folder)
    step = -(-table.num_rows // parts)
    for k in range(parts):
        path = os.path.join(folder, f"part-{k:03d}.parquet")
        pq.write_table(table.slice(k * step, step), path)
        os.utime(path, (1_000_000 + k, 1_000_000 + k))
    return folder


def found_triggers(frame) -> list[tuple]:
    return sorted((row.id, row.customer_id, row.churn_probability, row.trigger) for row in frame.collect())


@pytest.mark.parametrize("parts", [1, 5])
def test_triggers_of_a_log_equal_its_replay(spark, sf001, tmp_path, parts):
    table = pq.read_table(f"{sf001}/prediction_log.parquet").sort_by([("created_at", "ascending"), ("id", "ascending")])
    source = write_parts(table, str(tmp_path / "log"), parts)
    wanted = replay(table.to_pylist())
    assert wanted
    for _ in range(2):  # the second run finds nothing new
        assert found_triggers(retention_triggers_stream(spark, source, str(tmp_path / "state"), max_files=1)) == wanted


def test_ties_copies_and_late_rows_across_snapshots(spark, tmp_path, monkeypatch):
    # Made-up log: few instants, so many rows tie; copies arrive one batch after their row.
    monkeypatch.setattr(triggers, "SNAPSHOT", 3)
    rng = random.Random(8)
    start = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    rows = [{"id": k, "customer_id": rng.choice([1, 2, 3, None]), "ts": start + dt.timedelta(hours=6 * (k // 12 + rng.randrange(-2, 2))),
             "created_at": start + dt.timedelta(hours=k), "churn_probability": rng.choice([0.2, 0.7, 0.9, None])} for k in range(160)]
    sent = []
    for place in range(0, len(rows), 20):
        sent += rows[place : place + 20] + [rows[place + k] if place < 20 else rows[place + k - 20] for k in (17, 18, 19)]
    schema = pa.schema([("id", pa.int64()), ("customer_id", pa.int64()), ("ts", pa.timestamp("us", "UTC")), ("created_at", pa.timestamp("us", "UTC")),
                        ("churn_probability", pa.float64())])
    source = write_parts(pa.Table.from_pylist(sent, schema), str(tmp_path / "log"), 8)
    assert found_triggers(retention_triggers_stream(spark, source, str(tmp_path / "state"), max_files=1)) == replay(rows)


def test_a_repeated_batch_raises_the_same_triggers(spark, tmp_path):
    at = dt.datetime(2026, 1, 1)
    batch = spark.createDataFrame([(1, 7, at, at, 0.8), (2, 7, at, at, 0.1), (3, 7, at, at, 0.9)], "id long, customer_id long, ts timestamp, created_at timestamp, churn_probability double")
    handle = triggers.triggers_batch(str(tmp_path))
    for _ in range(2):
        handle(batch, 0)
    found = spark.read.parquet(f"{tmp_path}/triggers")
    assert sorted((row.id, row.trigger) for row in found.collect()) == [(1, 1), (3, 2)]
