"""Declared schemas of the raw feed and of the silver and gold tables.

Raw files are schemaless JSON; they are always read with ``ENVELOPE`` so that
undeclared fields are dropped, missing ones become NULL and nested fields can
be pruned.
"""

from pyspark.sql import types as T

REFEREE = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("nationality", T.StringType()),
    T.StructField("type", T.StringType()),
])

TEAM = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("crest", T.StringType()),
])

MATCH = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("utcDate", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("homeTeam", TEAM),
    T.StructField("awayTeam", TEAM),
    T.StructField("score", T.StructType([
        T.StructField("fullTime", T.StructType([
            T.StructField("home", T.LongType()),
            T.StructField("away", T.LongType()),
        ])),
    ])),
    T.StructField("referees", T.ArrayType(REFEREE)),
])

ENVELOPE = T.StructType([
    T.StructField("competition_code", T.StringType()),
    T.StructField("extraction_date", T.StringType()),
    T.StructField("season", T.LongType()),
    T.StructField("matches", T.ArrayType(MATCH)),
])

ENVELOPE_FIELDS = [f.name for f in ENVELOPE.fields]

# A stored table of landed envelopes: the origin file plus the declared fields.
# Reading Parquet with this schema drops undeclared nested fields in the scan.
RAW_TABLE = T.StructType([T.StructField("source_file", T.StringType())] + ENVELOPE.fields)



def raw_table(referees: bool = True, crests: bool = True) -> T.StructType:
    """:data:`RAW_TABLE` without the bulky match fields that a job does not read.

    Spark does not prune fields below an exploded list, so a narrower read schema is what keeps
    them out of the scan.
    """
    team = T.StructType([f for f in TEAM.fields if crests or f.name != "crest"])
    match = T.StructType([
        T.StructField(f.name, team) if f.name in ("homeTeam", "awayTeam") else f
        for f in MATCH.fields if referees or f.name != "referees"])
    return T.StructType([
        T.StructField(f.name, T.ArrayType(match)) if f.name == "matches" else f for f in RAW_TABLE.fields])


# Silver: one row per match_id, current state; partitioned by match_day.
SILVER_COLUMNS = [
    "match_id", "competition_code", "season", "match_timestamp_utc",
    "match_timestamp_br", "match_time", "status", "home_team", "away_team",
    "score_home", "score_away", "logo_home", "logo_away", "ingestion_ts",
    "league_name", "snapshot_ts", "match_day",
]

# Gold: one row per (league_name, match_day); partitioned by match_day.
GOLD_COLUMNS = ["league_name", "match_day", "total_matches", "total_goals", "avg_goals_match"]

GOLD = T.StructType([
    T.StructField("league_name", T.StringType()),
    T.StructField("match_day", T.DateType()),
    T.StructField("total_matches", T.LongType()),
    T.StructField("total_goals", T.LongType()),
    T.StructField("avg_goals_match", T.DoubleType()),
])
