"""Upserts, schema evolution, day replacement and compaction on small hand-made tables."""

import datetime

import pytest
from pyspark.sql import functions as F

from pitchlake.operators.merge import guarded_upsert, upsert, upsert_evolving
from pitchlake.session import work_dir
from pitchlake.sources import sinks
from tests.conftest import spark_rows

D1, D2 = datetime.date(2024, 1, 1), datetime.date(2024, 1, 2)


def test_upsert_takes_source_nulls_and_keeps_others(spark):
    target = spark.createDataFrame([(1, "a", 5), (2, "b", 6)], "k int, s string, v int")
    source = spark.createDataFrame([(1, None, None), (3, "c", 7)], "k int, s string, v int")
    got = sorted(tuple(r) for r in upsert(target, source, "k").collect())
    assert got == [(1, None, None), (2, "b", 6), (3, "c", 7)]


def test_guarded_upsert_never_takes_an_older_row(spark):
    target = spark.createDataFrame([(1, 10, "new"), (2, 10, "old")], "k int, ts int, s string")
    source = spark.createDataFrame([(1, 5, "stale"), (2, 10, "same-ts")], "k int, ts int, s string")
    got = sorted(tuple(r) for r in guarded_upsert(target, source, "k", "ts").collect())
    assert got == [(1, 10, "new"), (2, 10, "same-ts")]


def test_schema_evolution(spark):
    target = spark.createDataFrame([(1, "x", "keep"), (2, "y", "t2")], "k int, a string, gone string")
    source = spark.createDataFrame([(1, None, 9), (3, "z", 8)], "k int, a string, added bigint")
    got = {r.k: tuple(r) for r in upsert_evolving(target, source, "k").collect()}
    assert list(upsert_evolving(target, source, "k").columns) == ["k", "a", "gone", "added"]
    assert got == {1: (1, None, "keep", 9), 2: (2, "y", "t2", None), 3: (3, "z", None, 8)}


def gold(spark, rows):
    return spark.createDataFrame(rows, "league_name string, match_day date, total_matches bigint")


@pytest.mark.parametrize("staged", [True, False])
def test_replace_day_keeps_other_days_and_clears_on_empty(spark, staged):
    path = work_dir(spark, "test-gold")
    sinks.compact_write(gold(spark, [("A", D1, 1), (None, D1, 2), ("A", D2, 3)]), path, "match_day")
    sinks.replace_day(spark, gold(spark, [("B", D1, 9), (None, D1, 4)]), path, D1, staged=staged)
    got = sorted(spark_rows(sinks.read_back(spark, path).select("league_name", "match_day", "total_matches")), key=repr)
    assert got == sorted([("B", datetime.datetime(2024, 1, 1), 9), (None, datetime.datetime(2024, 1, 1), 4),
                          ("A", datetime.datetime(2024, 1, 2), 3)], key=repr)
    sinks.replace_day(spark, gold(spark, []), path, D1, staged=staged)
    left = sinks.read_back(spark, path)
    assert left.filter(F.col("match_day") == D1).count() == 0
    assert left.filter(F.col("match_day") == D2).count() == 1


@pytest.mark.parametrize("staged", [True, False])
def test_replace_day_rejects_rows_of_another_day(spark, staged):
    path = work_dir(spark, "test-gold-reject")
    sinks.compact_write(gold(spark, [("A", D1, 1)]), path, "match_day")
    with pytest.raises(ValueError):
        sinks.replace_day(spark, gold(spark, [("A", D2, 9)]), path, D1, staged=staged)
    assert sinks.read_back(spark, path).count() == 1


def test_compact_write_gives_one_file_per_partition(spark):
    path = work_dir(spark, "test-compact")
    rows = [("L%d" % (i % 7), D1 + datetime.timedelta(days=i % 5), i) for i in range(200)]
    sinks.compact_write(gold(spark, rows).repartition(16), path, "match_day")
    files = (spark.read.parquet(path).select(F.col("_metadata.file_path").alias("f"), "match_day")
             .groupBy("match_day").agg(F.countDistinct("f").alias("n")).collect())
    assert len(files) == 5 and all(r.n == 1 for r in files)


def test_overwrite_staged_may_read_its_own_target(spark):
    path = work_dir(spark, "test-staged")
    sinks.compact_write(gold(spark, [("A", D1, 1), ("B", D2, 2)]), path, "match_day")
    current = sinks.read_back(spark, path)
    sinks.overwrite_staged(spark, current.withColumn("total_matches", F.col("total_matches") * 10)
                           .select("league_name", "match_day", "total_matches"), path, "match_day")
    assert sorted(r.total_matches for r in sinks.read_back(spark, path).collect()) == [10, 20]


def test_staged_rows_are_shuffled_once(spark, monkeypatch):
    """Large tables were once dealt out by partition twice: into the staging copy, and from there into the table."""
    dealt, deal = [], sinks._routed
    monkeypatch.setattr(sinks, "_routed", lambda *args: dealt.append(args) or deal(*args))
    path = work_dir(spark, "test-one-shuffle")
    rows = spark.createDataFrame([(1, D1), (2, D2)], "id int, day date")
    sinks.replace_partitions(spark, rows, path, "day", [D1, D2], one_file=False)
    assert len(dealt) == 1
    assert spark_rows(sinks.read_back(spark, path).select("id")) == [(1,), (2,)]
