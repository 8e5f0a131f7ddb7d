"""Streaming refreshes equal their batch definitions, whatever the arrival order, replays included.

The daily files are made up for the test: a handful of plays per day, a repeated line,
a play with no user, and a late file holding an older level for a user.
"""

import json
import os

from pyspark.sql import functions as F
from starmart.streaming.hourly_plays import HourlyPlays

DAY = 86_400_000
T0 = 1_762_000_000_000  # 2025-11-01 12:26:40 UTC


def play(ts, user, level, session, item, song="Song A", artist="Band", length=200.5, first="Ann"):
    return {"artist": artist, "auth": "Logged In", "firstName": first, "gender": "F", "itemInSession": item,
            "lastName": "Lee", "length": length, "level": level, "location": "Town, ST", "method": "PUT",
            "page": "NextSong", "registration": 1.5e12, "sessionId": session, "song": song, "status": 200,
            "ts": ts, "userAgent": "agent", "userId": user}


DAYS = {
    "2025-11-01": [play(T0, "1", "free", 10, 0, first="Ann"), play(T0 + 1000, "1", "free", 10, 1),
                   play(T0 + 5000, "2", "paid", 11, 0), play(T0 + 5000, "2", "paid", 11, 0),
                   play(T0 + 7000, "", "free", 12, 0)],
    "2025-11-02": [play(T0 + DAY, "1", "paid", 13, 0, song="Song B"), play(T0 + DAY + 10, "3", "free", 14, 0)],
    # Arrives late: an earlier play of user 1 (older level, and an even earlier profile).
    "2025-11-04": [play(T0 - 3600_000, "1", "free", 9, 0, first="Anna"), play(T0 + 3 * DAY, "2", "free", 15, 0)],
}
CATALOG = [{"song_id": "SOA", "num_songs": 1, "artist_id": "ARX", "artist_latitude": None, "artist_longitude": None,
            "artist_location": "", "artist_name": "Band", "title": "Song A", "duration": 200.5, "year": 0,
            "source_file": "song_data/A/B/C/TRA.json"}]


def _write_days(base, days):
    for day in days:
        folder = os.path.join(base, f"day={day}")
        os.makedirs(folder, exist_ok=True)
        with open(os.path.join(folder, "events.json"), "w") as f:
            for row in DAYS[day]:
                f.write(json.dumps(row) + "\n")


def _rows(df, drop=()):
    return sorted((tuple(r) for r in df.drop(*drop).collect()), key=repr)


def _many_plays(spark):
    """Plays made up for the test: 300 listeners on two days, read by six tasks."""
    return spark.range(0, 600, 1, 6).selectExpr(
        "cast(null as string) artist", "'s' song", "1.0D length", "'NextSong' page", f"{T0} + id % 2 * {DAY} + id ts", "cast(id div 2 as string) userId",
        "id sessionId", "0L itemInSession", "'free' level", "'A' firstName", "'B' lastName", "'F' gender", "'L' location", "'a' userAgent",
        "'Logged In' auth", "'PUT' method", "1.0D registration", "200L status")


def test_hourly_plays_write_few_files_per_day(spark, scratch):
    job = HourlyPlays(spark, scratch)
    job.process(_many_plays(spark), 0)
    assert [(r.plays, r.listeners) for r in job.result().collect()] == [(300, 300)] * 2
    for table in (job.contributions.root, job.result_path):
        assert spark.read.parquet(table).select(F.input_file_name()).distinct().count() == 2
