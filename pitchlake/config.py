"""Fixed values the feed and its tables are defined by."""

# Zone of the local wall clock used for kick-off labels and match days.
LOCAL_ZONE = "America/Sao_Paulo"

# Business days and file stamps use a fixed UTC-3 offset, never daylight saving.
BUSINESS_OFFSET = "-03:00"
BUSINESS_OFFSET_SECONDS = 3 * 3600

# Raw poll file names: raw/matches_data_<yyyyMMdd_HHmmss>.json, stamped at UTC-3.
RAW_FILE_PREFIX = "raw/matches_data_"
RAW_FILE_SUFFIX = ".json"
RAW_FILE_PATTERN = r"^raw/matches_data_(\d{8}_\d{6})\.json$"
STAMP_FORMAT = "yyyyMMdd_HHmmss"

# The only kick-off text accepted: an exact UTC instant such as 2024-03-15T18:00:00Z.
KICKOFF_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$"
KICKOFF_FORMAT = "yyyy-MM-dd'T'HH:mm:ssXXX"

# Local (UTC-3) hours of the two scheduled polls: 08:00 and 23:00 UTC.
SCHEDULED_POLL_HOURS = {"morning": 5, "evening": 20}

# Competition codes fetched by the ingestion request, in request order.
DEFAULT_COMPETITIONS = ("BSA", "CL", "2152")

# The fixed code -> league name table the transform hard-codes (code, league_name).
FIXED_LEAGUES = (
    ("CL", "Champions League"),
    ("BSA", "Brasileirão Série A"),
    ("2152", "Copa Libertadores"),
)

# Competitions whose season is named by the year it started (season = year - 1).
SEASON_STARTED_LAST_YEAR = ("CL",)

# Placeholder shown when a match has no kick-off label.
TIME_PLACEHOLDER = "--:--"

# Bounds of a signed 32-bit match id.
INT32_MIN = -2147483648
INT32_MAX = 2147483647

# Points for a win, a draw and a loss in a league table.
POINTS_WIN, POINTS_DRAW, POINTS_LOSS = 3, 1, 0

# Largest dimension (row count) that joins are allowed to broadcast.
BROADCAST_MAX_ROWS = 1_000_000
