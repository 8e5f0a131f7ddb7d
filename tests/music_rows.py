"""Small invented logs and catalogues in the shape of the input tables."""

from starmart.plans.music import CATALOG_JSON_DDL, LOG_JSON_DDL


def make_log(spark, plays):
    """One log line per dict; what a dict leaves out is a usual play."""
    usual = {"auth": "Logged In", "firstName": "Ann", "lastName": "Lee", "gender": "F", "itemInSession": 0, "level": "free", "method": "PUT",
             "page": "NextSong", "sessionId": 1, "status": 200, "ts": 0, "userAgent": "browser", "userId": "7", "location": "Here, XX",
             "artist": "Artist", "song": "Song", "length": 100.0, "registration": 0.0, "source_file": "log/2025/10/a.json"}
    ddl = LOG_JSON_DDL + ", source_file string"
    names = [c.split()[0] for c in ddl.split(", ")]
    return spark.createDataFrame([tuple((usual | p)[n] for n in names) for p in plays], ddl)


def make_catalog(spark, records):
    usual = {"num_songs": 1, "artist_id": "A1", "artist_latitude": None, "artist_longitude": None, "artist_location": None, "artist_name": "Artist",
             "title": "Song", "duration": 100.0, "year": 0, "source_file": "song/a.json"}
    ddl = CATALOG_JSON_DDL + ", source_file string"
    names = [c.split()[0] for c in ddl.split(", ")]
    return spark.createDataFrame([tuple((usual | r)[n] for n in names) for r in records], ddl)
