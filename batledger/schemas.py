"""Explicit schema definitions. The library never infers a schema from data."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()


def layout(*col_groups: tuple[DataType, str]) -> StructType:
    """Build a schema from (data type, space-separated column names) pairs."""
    return StructType(
        [
            StructField(name, dtype)
            for dtype, names in col_groups
            for name in names.split()
        ]
    )


def concat_schemas(*schemas: StructType) -> StructType:
    """Concatenate the fields of several schemas in order."""
    return StructType([field for schema in schemas for field in schema])


PLAYER_KEY = ["playerid"]
SEASON_KEY = ["playerid", "yearid"]
STINT_KEY = ["playerid", "yearid", "stint"]
CELL_KEY = ["playerid", "yearid", "stat"]
TEAM_SEASON_KEY = ["teamid", "yearid"]
LEAGUE_SEASON_KEY = ["yearid", "lgid"]

# The counting stats of a batting record, in the publisher's CSV order.
COUNTS = (
    "games ab runs hits doubles triples hr rbi sb cs bb so ibb hbp sh sf gidp".split()
)

# The counting stats tracked for records and all-time leaderboards.
HEADLINE_COUNTS = ["hits", "hr", "rbi", "sb"]

# The non-key columns of a batting record.
STINT_VALUE_COLUMNS = ["teamid", "lgid", *COUNTS]

# The fields of a batting record, in CSV order.
BATTING_SCHEMA = layout(
    (TEXT, "playerid"),
    (INT, "yearid stint"),
    (TEXT, "teamid lgid"),
    (INT, " ".join(COUNTS)),
)

# The fields of a biography, in CSV order.
BIOGRAPHY_SCHEMA = layout(
    (TEXT, "playerid"),
    (INT, "birthyear birthmonth birthday"),
    (TEXT, "birthcountry birthstate birthcity"),
    (INT, "deathyear deathmonth deathday"),
    (TEXT, "deathcountry deathstate deathcity namefirst namelast namegiven"),
    (DOUBLE, "weight"),
    (TEXT, "height bats throws"),
    (DATE, "debut finalgame"),
    (TEXT, "retroid bbrefid"),
)

RATED_BATTING_SCHEMA = concat_schemas(
    BATTING_SCHEMA, layout((DOUBLE, "batting_avg obp slg ops ops_plus"))
)

STINT_RECORD_SCHEMA = concat_schemas(
    layout((LONG, "record_id")),
    BATTING_SCHEMA,
    layout((TIMESTAMP, "revised_at delivered_at")),
)

CSV_LINE_SCHEMA = layout(
    (LONG, "line_id"),
    (TEXT, "file_name"),
    (INT, "line_no"),
    (TIMESTAMP, "delivered_at"),
    (TEXT, "raw_line"),
)

PATCH_SCHEMA = layout(
    (LONG, "patch_id"),
    (TEXT, "playerid"),
    (INT, "yearid"),
    (TEXT, "stat"),
    (INT, "new_value"),
    (TIMESTAMP, "written_at received_at"),
    (TEXT, "note"),
)

TEAM_SEASON_SCHEMA = layout(
    (TEXT, "teamid"),
    (INT, "yearid"),
    (TEXT, "lgid franchid team_name park"),
    (INT, "games wins losses runs runs_allowed attendance bpf"),
)

POSTSEASON_SERIES_SCHEMA = layout(
    (INT, "yearid"),
    (TEXT, "round_code teamidwinner lgidwinner teamidloser lgidloser"),
    (INT, "wins losses tied_games"),
)

FRANCHISE_SCHEMA = layout((TEXT, "franchid franchname active naassoc"))
