"""Specs of the star tables: schema, key and lake partition columns."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import StructType

FACT_DDL = ("songplay_id bigint, start_time bigint, user_id int, level string, song_id string, "
            "artist_id string, session_id bigint, location string, user_agent string")
SONGS_DDL = "song_id string, title string, artist_id string, year int, duration decimal(18,5)"
ARTISTS_DDL = "artist_id string, name string, location string, latitude decimal(18,5), longitude decimal(18,5)"
USERS_DDL = "user_id int, first_name string, last_name string, gender string, level string"
TIME_DDL = "start_time bigint, hour int, day int, week int, month int, year int, weekday int"


@dataclass(frozen=True)
class TableSpec:
    name: str
    ddl: str
    key: tuple[str, ...]
    partition_by: tuple[str, ...] = field(default=())

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)


# The star as written to the lake: partition columns last, as Spark reads them back.
LAKE_TABLES = {
    "songplays": TableSpec("songplays", FACT_DDL + ", year int, month int", ("songplay_id",), ("year", "month")),
    "songs": TableSpec("songs", "song_id string, title string, duration decimal(18,5), year int, artist_id string",
                       ("song_id", "title", "artist_id", "year", "duration"), ("year", "artist_id")),
    "artists": TableSpec("artists", ARTISTS_DDL, ("artist_id", "name", "location", "latitude", "longitude")),
    "users": TableSpec("users", USERS_DDL, ("user_id", "first_name", "last_name", "gender", "level")),
    "time": TableSpec("time", "start_time bigint, hour int, day int, week int, weekday int, year int, month int",
                      ("start_time",), ("year", "month")),
}

# The row-store star, one row per key in every table.
ROW_TABLES = {
    "songplays": TableSpec("songplays", FACT_DDL, ("songplay_id",)),
    "songs": TableSpec("songs", SONGS_DDL, ("song_id",)),
    "artists": TableSpec("artists", ARTISTS_DDL, ("artist_id",)),
    "users": TableSpec("users", USERS_DDL, ("user_id",)),
    "time": TableSpec("time", TIME_DDL, ("start_time",)),
}
