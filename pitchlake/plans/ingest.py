"""Ingestion: API responses -> envelopes -> landed raw poll files.

The request loop itself (one HTTP call per competition) is outside Spark;
what Spark does is the data work on a table of responses: keep successful
non-empty results, wrap each as an envelope and land one JSON array document
per poll. A failed competition never stops the others, because every
response is judged on its own row.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlake.functions import is_json_object, json_matches, snapshot_stamp, utc_date
from pitchlake.sources.raw_files import land_raw_json

_MICROS_PER_HOUR = 3_600_000_000


def poll_hour(fetched_at) -> Column:
    """The UTC hour a fetch belongs to; responses of one hour form one poll."""
    micros = F.unix_micros(F.col(fetched_at) if isinstance(fetched_at, str) else fetched_at)
    return F.timestamp_micros(F.floor(micros / _MICROS_PER_HOUR) * _MICROS_PER_HOUR)


def responses_to_envelopes(responses: DataFrame) -> DataFrame:
    """Successful responses whose body is a JSON object with a non-empty ``matches`` array.

    Columns: response_id, competition_code, extraction_date (UTC date of the
    fetch), season (as requested), fetched_at, ``matches_json`` (each match
    object's JSON text, every field kept) and ``match_ids``.
    """
    matches = json_matches("body")
    ok = responses.filter((F.col("status_code") == 200) & is_json_object("body")
                          & (F.coalesce(F.size(matches), F.lit(0)) > 0))
    raw = json_matches("body")
    return ok.select(
        "response_id", "competition_code",
        utc_date("fetched_at").cast("string").alias("extraction_date"),
        F.col("season").cast("bigint").alias("season"),
        "fetched_at",
        raw.alias("matches_json"),
        F.transform(raw, lambda m: F.from_json(m, "STRUCT<id: BIGINT>").getField("id")).alias("match_ids"),
    )


def envelope_json(envelopes: DataFrame) -> Column:
    """Envelope JSON text with the match objects spliced in verbatim (no field is lost)."""
    head = F.to_json(F.struct("competition_code", "extraction_date", "season"),
                     {"ignoreNullFields": "false"})
    return F.concat(F.regexp_replace(head, r"\}$", ""), F.lit(',"matches":['),
                    F.array_join("matches_json", ","), F.lit("]}"))


def poll_envelopes(responses: DataFrame) -> DataFrame:
    """Envelopes with their poll: ``poll_hour`` and the file ``snapshot`` stamp."""
    env = responses_to_envelopes(responses)
    return env.withColumn("poll_hour", poll_hour("fetched_at")).withColumn(
        "snapshot", snapshot_stamp(F.col("poll_hour")))


def land_polls(envelopes: DataFrame, raw_path: str) -> None:
    """Write each poll as one raw file holding the JSON array of its envelopes."""
    land_raw_json(envelopes.select("snapshot", envelope_json(envelopes).alias("_envelope_json")),
                  raw_path, encoded="_envelope_json")
