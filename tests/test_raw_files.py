"""Raw poll files: landing one JSON array per stamp and reading it back with the declared schema."""

import os

import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchlake import schemas
from pitchlake.functions import json_encode
from pitchlake.plans import ingest, jobs
from pitchlake.session import work_dir
from pitchlake.sources.raw_files import land_raw_json, read_raw_json
from pitchlake.sources.tables import read_table
from tests.conftest import spark_rows


def conform(value: Column, source: T.DataType, target: T.DataType) -> Column:
    """Project a nested value onto ``target``: unknown fields dropped, missing ones NULL.

    A NULL struct stays NULL and arrays are mapped element by element, so the
    result equals what a JSON read with the declared schema would give.
    """
    if source == target:
        return value
    if isinstance(target, T.StructType):
        if not isinstance(source, T.StructType):
            return F.lit(None).cast(target)
        have = {f.name: f.dataType for f in source.fields}
        fields = [
            (conform(value.getField(f.name), have[f.name], f.dataType) if f.name in have
             else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in target.fields
        ]
        return F.when(value.isNotNull(), F.struct(*fields))
    if isinstance(target, T.ArrayType):
        if not isinstance(source, T.ArrayType):
            return F.lit(None).cast(target)
        return F.transform(value, lambda x: conform(x, source.elementType, target.elementType))
    return value.cast(target)


def conform_envelopes(df: DataFrame, keep=("source_file",)) -> DataFrame:
    """Envelope rows with exactly the declared fields, plus the ``keep`` columns."""
    have = {f.name: f.dataType for f in df.schema.fields}
    cols = [c for c in keep if c in have]
    for f in schemas.ENVELOPE.fields:
        if f.name in have:
            cols.append(conform(F.col(f.name), have[f.name], f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def declared(df):
    env = conform_envelopes(df)
    return env.select("source_file", "competition_code", "extraction_date", "season",
                      json_encode("matches").alias("matches"))


def test_landing_round_trip_keeps_every_row(spark, odd_dir):
    raw = read_table(spark, odd_dir, "raw_envelopes")
    path = work_dir(spark, "test-landing")
    land_raw_json(raw, path)
    back = read_raw_json(spark, path)
    assert spark_rows(declared(back)) == spark_rows(declared(raw))
    stamps = raw.select(F.regexp_extract("source_file", r"(\d{8}_\d{6})", 1)).distinct().count()
    local = path.replace("file:", "")
    folders = [d for d in os.listdir(local) if d.startswith("snapshot=")]
    assert len(folders) == stamps
    for d in folders:
        data = [f for f in os.listdir(os.path.join(local, d)) if f.startswith("part-")]
        assert len(data) == 1
        with open(os.path.join(local, d, data[0]), encoding="utf-8") as fh:
            text = fh.read()
        assert text.startswith("[") and text.rstrip().endswith("]")


def test_empty_landing_writes_no_data_file(spark):
    path = work_dir(spark, "test-landing-empty")
    empty = spark.createDataFrame([], "source_file string, competition_code string")
    land_raw_json(empty, path)
    local = path.replace("file:", "")
    assert not [d for d in os.listdir(local) if d.startswith("snapshot=")]


def test_poll_files_read_back_as_the_same_envelopes(spark, small_dir):
    path = work_dir(spark, "test-polls")
    env = ingest.poll_envelopes(read_table(spark, small_dir, "api_responses"))
    ingest.land_polls(env, path)
    back = read_raw_json(spark, path)
    got = back.select("competition_code", "extraction_date", "season", F.size("matches").alias("n"))
    want = env.select("competition_code", "extraction_date", "season", F.size("matches_json").alias("n"))
    assert spark_rows(got) == spark_rows(want)
    ids = back.select(F.explode("matches.id")).count()
    assert ids == env.select(F.explode("match_ids")).count()


def test_responses_keep_only_successful_non_empty_bodies(spark):
    # Responses made up for the test: one good, the rest failures of every kind.
    rows = [(1, "BSA", 200, '{"matches": [{"id": 5, "x": 1}, {"id": 2.5}]}'),
            (2, "CL", 200, "{}"), (3, "CL", 200, '{"matches": []}'), (4, "BSA", 429, '{"message": "wait"}'),
            (5, "BSA", None, None), (6, "BSA", 200, '{"matches": [{"id": 1}'), (7, "BSA", 503, "<html></html>")]
    df = spark.createDataFrame(rows, "response_id bigint, competition_code string, status_code int, body string") \
        .withColumn("fetched_at", F.lit("2024-03-15 08:00:00").cast("timestamp")).withColumn("season", F.lit(2024))
    got = ingest.responses_to_envelopes(df).select("response_id", "match_ids").collect()
    assert [(r.response_id, r.match_ids) for r in got] == [(1, [5, None])]


def test_schema_scan_drops_undeclared_fields(spark, small_dir):
    scan = jobs.json_schema_scan(spark, small_dir)
    text = scan.filter(F.col("matches").isNotNull() & (F.col("matches") != "[]")).first().matches
    assert '"utcDate"' in text and "matchday" not in text and "lastUpdated" not in text
    assert set(scan.columns) == {"source_file", "competition_code", "extraction_date", "season", "matches"}
    assert [f.name for f in schemas.MATCH.fields][:3] == ["id", "utcDate", "status"]


def test_landing_makes_one_file_per_poll_and_nothing_else(spark):
    """Each further file or checksum costs a process on a local disk."""
    # Envelopes made up for the test: two in one poll, one in another.
    rows = [("20240101_050000", '{"season":1}'), ("20240101_050000", '{"season":null}'), ("20240102_050000", '{"competition_code":"Ã"}')]
    path = work_dir(spark, "test-landing-files")
    land_raw_json(spark.createDataFrame(rows, "snapshot string, envelope string"), path, encoded="envelope")
    found = {os.path.relpath(os.path.join(d, f), path.removeprefix("file:")): open(os.path.join(d, f), encoding="utf-8").read()
             for d, _, files in os.walk(path.removeprefix("file:")) for f in files}
    assert found == {"snapshot=20240101_050000/part-00000.json": '[{"season":1}\n,{"season":null}\n]\n',
                     "snapshot=20240102_050000/part-00000.json": '[{"competition_code":"Ã"}\n]\n'}


def test_failed_landing_leaves_no_folder_and_an_existing_one_is_refused(spark):
    path = work_dir(spark, "test-landing-fails")
    rows = spark.createDataFrame([("20240101_050000", "{}")], "snapshot string, envelope string")
    with pytest.raises(PySparkException):
        land_raw_json(rows.withColumn("envelope", F.raise_error(F.lit("broken"))), path, encoded="envelope")
    assert not os.path.exists(path.removeprefix("file:"))
    land_raw_json(rows, path, encoded="envelope")
    with pytest.raises(AnalysisException):
        land_raw_json(rows, path, encoded="envelope")
    land_raw_json(rows, path, "append", encoded="envelope")
    assert read_raw_json(spark, path).count() == 2
