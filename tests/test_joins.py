"""Joins with frequent keys."""

from pyspark.sql import functions as F

from starmart.operators.joins import spread_frequent_keys
from starmart.plans import music
from tests.music_rows import make_catalog, make_log


def test_a_frequent_key_is_spread_and_loses_no_match(spark):
    rows = spark.range(1000).select("id", F.when(F.col("id") < 900, "hot").when(F.col("id") < 950, F.col("id").cast("string")).alias("k"))
    records = spark.createDataFrame([("hot", 1), ("hot", 2), ("940", 3), ("other", 4), (None, 5)], "name string, v int")
    dealt, copied = spread_frequent_keys(rows, records, ["k"], ["name"], ["id"], rows_per_slot=40)
    got = dealt.join(copied, (dealt.k == copied.name) & (dealt.slot == copied.slot), "left").select("id", "k", "v")
    want = rows.join(records, rows.k == records.name, "left").select("id", "k", "v")
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
    per_slot = {(r.k, r.slot): r["count"] for r in dealt.groupBy("k", "slot").count().collect()}
    assert max(per_slot.values()) < 80
    assert len([k for k, _ in per_slot if k == "hot"]) == 23 and len([k for k, _ in per_slot if k is None]) == 2
    assert copied.where("name = '940'").count() == 1


def test_every_fact_spreads_the_plays_of_a_frequent_song(spark, monkeypatch):
    monkeypatch.setattr(spread_frequent_keys, "__defaults__", (10,))
    log = make_log(spark, [{"ts": 1000 * i} for i in range(200)] + [{"ts": 5, "song": "Other"}])
    catalog = make_catalog(spark, [{"song_id": "S1"}, {"song_id": "S2", "duration": 200.0}])
    events, records = music.stage_log(log), music.stage_catalog(catalog)
    facts = [music.songplays_matched(log, catalog), music.songplays_partitioned_rows(log, catalog),
             music.hashed_fact(events, records), music.all_pages_matched(events, records)]
    for fact in facts:
        assert {r.song_id: r["count"] for r in fact.groupBy("song_id").count().collect()} == {"S1": 200, None: 1}
        assert "slot" in fact._jdf.queryExecution().optimizedPlan().toString()
