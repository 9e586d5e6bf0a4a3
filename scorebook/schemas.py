"""Schemas for the input feeds, the raw extracts and the two curated tables."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP = TimestampNTZType()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Box score counting stats, recorded per player per game.
BOX_SCORE_COUNTS = tuple(
    "fgm fga fg3m fg3a ftm fta oreb dreb reb ast tov stl blk blka pf pfd pts plus_minus".split()
)

# The 29 season measures of a stats extract, in file order.
MEASURES = tuple(
    "gp w l w_pct min fgm fga fg_pct fg3m fg3a fg3_pct ftm fta ft_pct oreb dreb reb "
    "ast tov stl blk blka pf pfd pts plus_minus fantasy_pts dd2 td3".split()
)
PERCENTAGES = ("w_pct", "fg_pct", "fg3_pct", "ft_pct")
FRACTIONAL_MEASURES = ("min", "fantasy_pts", *PERCENTAGES)

# Rates derived by the stats load, in table order.
PER_GAME_TOTALS = ("pts", "reb", "ast", "tov", "stl", "blk", "min")
PER_GAME_RATES = tuple(f"{total}_per_game" for total in PER_GAME_TOTALS)
RATES = (*PER_GAME_RATES, "pts_per_shot")

# The 12 columns of a profile extract, in file order.
PROFILE_COLUMNS = tuple(
    "player_id player_name team_name position height weight country birthdate "
    "draft_year draft_number from_year to_year".split()
)

PLAYER_DETAILS = {
    "player_name": STRING,
    "nickname": STRING,
    "team_id": BIGINT,
    "team_abbreviation": STRING,
    "age": DOUBLE,
}
_MEASURE_TYPES = {
    name: DOUBLE if name in FRACTIONAL_MEASURES else INT for name in MEASURES
}
_MEASURE_RANKS = {f"{name}_rank": INT for name in MEASURES}

STATS_EXTRACT = build_schema(
    player_id=BIGINT, **PLAYER_DETAILS, **_MEASURE_TYPES, **_MEASURE_RANKS
)
STATS_COLUMNS = tuple(STATS_EXTRACT.names)

PROFILE_EXTRACT = build_schema(
    **dict.fromkeys(PROFILE_COLUMNS, STRING)
    | {"player_id": BIGINT, "weight": INT, "from_year": INT, "to_year": INT}
)

PLAYER_STATS = build_schema(
    player_id=BIGINT,
    **PLAYER_DETAILS,
    **_MEASURE_TYPES,
    ingestion_date=DATE,
    **dict.fromkeys(PER_GAME_RATES, DOUBLE),
    **_MEASURE_RANKS,
    **{f"{rate}_rank": INT for rate in PER_GAME_RATES},
    pts_per_shot=DOUBLE,
    pts_per_shot_rank=INT,
)

PLAYER_METADATA = build_schema(
    player_id=BIGINT,
    player_name=STRING,
    team_name=STRING,
    position=STRING,
    height=STRING,
    height_cm=DOUBLE,
    weight=INT,
    country=STRING,
    birthdate=DATE,
    draft_year=INT,
    draft_number=INT,
    from_year=INT,
    to_year=INT,
    ingestion_date=DATE,
    weight_kg=DOUBLE,
)

# Input feed schemas, keyed by table name.
FEEDS = {
    "game_log": build_schema(
        line_id=BIGINT,
        revision=INT,
        published_at=TIMESTAMP,
        game_id=BIGINT,
        game_date=DATE,
        season=STRING,
        season_type=STRING,
        league_id=BIGINT,
        team_id=BIGINT,
        team_abbreviation=STRING,
        player_id=BIGINT,
        is_guest=BOOLEAN,
        player_name=STRING,
        nickname=STRING,
        age=DOUBLE,
        won=BOOLEAN,
        secs=INT,
        **dict.fromkeys(BOX_SCORE_COUNTS, INT),
    ),
    "games": build_schema(
        game_id=BIGINT,
        league_id=BIGINT,
        season=STRING,
        season_type=STRING,
        game_date=DATE,
        home_team_id=BIGINT,
        away_team_id=BIGINT,
        home_pts=INT,
        away_pts=INT,
    ),
    "raw_stats": build_schema(
        row_id=BIGINT,
        run_date=DATE,
        season=STRING,
        **dict.fromkeys(STATS_COLUMNS, STRING),
    ),
    "raw_metadata": build_schema(
        row_id=BIGINT, run_date=DATE, **dict.fromkeys(PROFILE_COLUMNS, STRING)
    ),
    "profile_responses": build_schema(
        response_id=BIGINT,
        player_id=BIGINT,
        fetched_at=TIMESTAMP,
        http_status=INT,
        payload=STRING,
    ),
    "raw_files": build_schema(
        object_key=STRING, uploaded_at=TIMESTAMP, csv_text=STRING
    ),
    "arrival_events": build_schema(
        event_id=STRING,
        event_time=TIMESTAMP,
        received_at=TIMESTAMP,
        event_source=STRING,
        detail_type=STRING,
        detail=build_schema(
            event_name=STRING, bucket_name=STRING, object_key=STRING, size_bytes=BIGINT
        ),
    ),
    "award_votes": build_schema(
        vote_id=BIGINT,
        season=STRING,
        league_id=BIGINT,
        player_id=BIGINT,
        ballot_place=INT,
    ),
    "scoring_rules": build_schema(
        scheme=STRING,
        pts_weight=DOUBLE,
        reb_weight=DOUBLE,
        ast_weight=DOUBLE,
        stl_weight=DOUBLE,
        blk_weight=DOUBLE,
        tov_weight=DOUBLE,
    ),
    "plays": build_schema(
        game_id=BIGINT,
        play_number=INT,
        revision=INT,
        published_at=TIMESTAMP,
        season=STRING,
        game_date=DATE,
        period=INT,
        elapsed_secs=INT,
        team_id=BIGINT,
        player_id=BIGINT,
        action=STRING,
        pts=INT,
        on_court=ArrayType(BIGINT),
    ),
    "injury_reports": build_schema(
        report_id=BIGINT,
        player_id=BIGINT,
        team_id=BIGINT,
        reported_at=TIMESTAMP,
        status=STRING,
        injury=STRING,
        expected_return=DATE,
    ),
}
