"""The compacted change log: current rows, compaction and replayed batches."""

import datetime as dt

from pyspark.sql import types as T

from tunelake.session import new_run_dir
from tunelake.sources import snapshots
from tunelake.streaming import changelog, plays

SCHEMA = T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.LongType())])


def test_reads_give_the_newest_rows_however_often_the_log_was_compacted(spark):
    path = new_run_dir(spark, "test_changelog")
    log = changelog.ChangeLog(path, SCHEMA, changelog.newest_per(["key"]), batches_per_part=3)
    assert log.read(spark).count() == 0
    write, want = log.append(), {}
    for batch in range(11):
        rows = [(f"k{j}", 100 * batch + j) for j in range(batch % 4 + 1)]
        want |= dict(rows)
        for _ in range(1 + batch % 2):  # every other batch is replayed
            write(spark.createDataFrame(rows, SCHEMA), batch)
        got = [tuple(r) for r in log.read(spark).collect()]
        assert len(got) == len(want) and dict(got) == want
    snapshot, covered = snapshots.latest_entry(spark, f"{path}/snapshots")
    assert covered == "3" and spark.read.parquet(snapshot).count() == 4


def test_captures_add_up_over_compactions_and_replays(spark):
    log = changelog.ChangeLog(new_run_dir(spark, "test_captures"), plays.CAPTURES, plays._merged_batches, batches_per_part=2)
    write = log.append(plays._merged_captures)
    for batch in range(7):
        day = f"2024-07-0{9 - batch}"
        rows = spark.sql(f"SELECT 1L user_id, timestamp'2024-07-01 10:00:00' played_ts, 't' track_id, 'text {batch}' played_at, timestamp'{day}' fetched_at")
        for _ in range(2):
            write(rows.unionByName(rows), batch)
    (row,) = log.read(spark).collect()
    assert row.captures == 14 and row.first.played_at == "text 6"


def test_batches_of_plays_meet_in_one_shuffle(spark):
    schema = T.StructType([*plays.CAPTURES.fields, T.StructField(changelog.BATCH, T.LongType())])
    at = dt.datetime(2024, 7, 1)
    log = spark.createDataFrame([(1, at, "a", (at, "2024-07-01T00:00:00"), 1, 0)], schema)
    plan = plays._merged_batches(log)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
