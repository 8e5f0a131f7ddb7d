"""Generic operators and column functions, on small rows built here (odd rows included)."""

import datetime as dt
import hashlib
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starmart.functions.columns import (
    epoch_ms_to_second,
    epoch_ms_to_timestamp,
    int_of_decimal_text,
    sas_days_to_date,
    weekday_number,
    whole_seconds,
)
from starmart.operators.keys import dense_sequence, md5_key, sort_key
from starmart.operators.loads import insert_ignore, last_write_wins, load_mode, pick_per_key, upsert_columns
from starmart.operators.quality import (
    QualityCheckError,
    check_expectations,
    constant_column,
    count_nulls,
    find_key_conflicts,
    key_checks,
    profile_nans,
    profile_nulls,
    raise_on_failure,
)
from starmart.operators.tables import VersionedTable


def test_dense_sequence_matches_row_number_and_ignores_partitioning(spark):
    rows = [(i % 7 if i % 11 else None, (i * 37) % 101, f"x{i % 5}") for i in range(500)]
    df = spark.createDataFrame(rows, "a int, b int, c string")
    order = sort_key(["a", "b", "c"])
    expected = df.withColumn("id", F.row_number().over(Window.orderBy(*order)).cast("long"))
    for parts in (1, 3, 8):
        got = dense_sequence(df.repartition(parts), order, "id", 1, partitions=parts)
        assert sorted(got.select("id", "a", "b", "c").collect(), key=lambda r: r.id) == \
            sorted(expected.select("id", "a", "b", "c").collect(), key=lambda r: r.id)


def test_dense_sequence_start_and_empty(spark):
    df = spark.createDataFrame([(3,), (1,), (2,)], "v int")
    got = dense_sequence(df, sort_key(["v"]), "id", 10).orderBy("v").collect()
    assert [(r.v, r.id) for r in got] == [(1, 10), (2, 11), (3, 12)]
    assert dense_sequence(df.limit(0), sort_key(["v"]), "id", 0).count() == 0


def test_pick_per_key_orders_nulls_last_and_breaks_ties_by_value(spark):
    df = spark.createDataFrame([
        (1, None, "late"), (1, 5, "b"), (1, 5, "a"), (2, None, "only"), (3, 9, "z"), (3, 1, "y"),
    ], "k int, t int, v string")
    first = {r.k: r.v for r in pick_per_key(df, ["k"], ["t"], ["v"]).collect()}
    last = {r.k: r.v for r in pick_per_key(df, ["k"], ["t"], ["v"], last=True).collect()}
    assert first == {1: "a", 2: "only", 3: "y"}
    assert last == {1: "late", 2: "only", 3: "z"}


def test_last_write_wins_treats_null_order_as_oldest(spark):
    df = spark.createDataFrame([(1, None, "old"), (1, "f2", "new"), (1, "f1", "mid")], "k int, f string, v string")
    assert last_write_wins(df, ["k"], ["f"], ["v"]).first().v == "new"


def test_insert_ignore_keeps_stored_rows_and_is_idempotent(spark):
    stored = spark.createDataFrame([(1, "stored")], "k int, v string")
    batch = spark.createDataFrame([(1, "new"), (2, "b"), (2, "a")], "k int, v string")
    once = insert_ignore(stored, batch, ["k"], ["v"])
    twice = insert_ignore(once, batch, ["k"], ["v"])
    assert sorted(once.collect()) == sorted(twice.collect())
    assert {r.k: r.v for r in once.collect()} == {1: "stored", 2: "a"}


def test_load_mode_validates():
    assert load_mode("truncate") == "overwrite"
    assert load_mode("delete-load") == "overwrite"
    assert load_mode("append") == "append"
    with pytest.raises(ValueError):
        load_mode("merge")


def test_versioned_table_append_keeps_segments(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/t", None)
    assert not table.exists()
    table.append(spark.createDataFrame([(1,)], "v int"))
    table.append(spark.createDataFrame([(2,)], "v int"))
    assert sorted(r.v for r in table.read().collect()) == [1, 2]
    table.replace(spark.createDataFrame([(3,)], "v int"))
    assert [r.v for r in table.read().collect()] == [3]


def test_int_of_decimal_text_rejects_blank_fractions_and_overflow(spark):
    df = spark.createDataFrame([("12",), ("",), (None,), ("12.0",), ("99999999999",), ("abc",), (" 7",)], "s string")
    got = [r[0] for r in df.select(int_of_decimal_text("s")).collect()]
    assert got == [12, None, None, None, None, None, 7]


def test_whole_seconds_round_half_away_from_zero(spark):
    df = spark.createDataFrame([(2.5,), (-2.5,), (2.49999,), (None,)], "x double")
    got = [r[0] for r in df.select(whole_seconds("x")).collect()]
    assert got == [Decimal(3), Decimal(-3), Decimal(2), None]


def test_epoch_conversions_are_zone_free(spark):
    df = spark.createDataFrame([(1762182396248,), (-1,), (None,)], "ms long")
    for zone in ("UTC", "America/New_York"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        got = df.select(epoch_ms_to_timestamp("ms").alias("t"), epoch_ms_to_second("ms").alias("s")).collect()
        assert got[0].t == dt.datetime(2025, 11, 3, 15, 6, 36, 248000)
        assert got[0].s == dt.datetime(2025, 11, 3, 15, 6, 36)
        assert got[1].s == dt.datetime(1969, 12, 31, 23, 59, 59)
        assert got[2].t is None
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_weekday_numberings(spark):
    sunday = spark.createDataFrame([(dt.datetime(2025, 11, 2, 12, 0),)], "t timestamp_ntz")
    row = sunday.select(weekday_number("t", "monday0"), weekday_number("t", "sunday0"),
                        weekday_number("t", "sunday1")).first()
    assert tuple(row) == (6, 0, 1)
    with pytest.raises(ValueError):
        weekday_number("t", "friday9")


def test_sas_days_to_date_bounds(spark):
    df = spark.createDataFrame([(0.0,), (-1.7,), (float("nan"),), (3000000.0,), (None,), (20000.9,)], "d double")
    got = [r[0] for r in df.select(sas_days_to_date("d")).collect()]
    assert got == [dt.date(1960, 1, 1), dt.date(1959, 12, 31), None, None, None, dt.date(2014, 10, 4)]


def test_md5_key_null_when_part_missing(spark):
    df = spark.createDataFrame([(1, "a"), (None, "a")], "s long, t string")
    got = [r[0] for r in df.select(md5_key(F.col("s"), F.col("t"))).collect()]
    assert got[0] == hashlib.md5(b"1a").hexdigest()
    assert got[1] is None


def test_key_checks_fail_on_planted_rows(spark):
    good = spark.createDataFrame([(1,), (2,)], "k int")
    bad = spark.createDataFrame([(1,), (1,), (None,)], "k int")
    assert all(r.passed for r in key_checks(good, "good", ["k"]).collect())
    failed = {r.check: r.value for r in key_checks(bad, "bad", ["k"]).collect() if not r.passed}
    assert failed == {"null_key": 1, "unique_key": 1}
    empty = key_checks(good.limit(0), "empty", ["k"]).collect()
    assert [(r.check, r.value) for r in empty if not r.passed] == [("not_empty", 0)]


def test_expectations_report_every_failure_before_raising(spark):
    df = spark.createDataFrame([(None,), (1,), (None,)], "k int")
    report = check_expectations(spark, [("a", count_nulls(df, "k"), 0), ("b", count_nulls(df, "k"), 2)])
    rows = {r.check: (r.actual, r.passed) for r in report.collect()}
    assert rows == {"a": (2, False), "b": (2, True)}
    with pytest.raises(QualityCheckError, match="a: expected 0, got 2"):
        raise_on_failure(report)


def test_profiles_separate_null_and_nan(spark):
    df = spark.createDataFrame([(float("nan"), None), (None, "x"), (1.0, "y")], "d double, s string")
    nulls = {r.column_name: (r.nulls, r.rows) for r in profile_nulls(df).collect()}
    assert nulls == {"d": (1, 3), "s": (1, 3)}
    nans = {r.column_name: r.nans for r in profile_nans(df).collect()}
    assert nans == {"d": 1}


def test_constant_column_and_conflicts(spark):
    df = spark.createDataFrame([(1.0, "a", 1), (float("nan"), "a", 2), (None, "a", 2), (1.0, "b", 3)],
                               "c double, k string, v int")
    row = constant_column(df, "c", 1.0).first()
    assert (row.rows, row.equal, row.constant) == (4, 2, False)
    conflicts = {r.k: r.rows for r in find_key_conflicts(df.select("k", "v"), ["k"]).collect()}
    assert conflicts == {"a": 2}


def test_upsert_columns_inserts_new_keys_and_updates_only_listed_columns(spark):
    stored = spark.createDataFrame([(1, "Ann", "free", 10)], "k int, name string, level string, t int")
    batch = spark.createDataFrame([(1, "Anna", "paid", 20), (1, "Annie", "free", 5), (2, "Bo", "free", 7),
                                   (2, "Bob", "paid", 9)], "k int, name string, level string, t int")
    merged = upsert_columns(stored, batch, ["k"], ["level", "t"], ["t"], ["t"])
    rows = {r.k: (r.name, r.level, r.t) for r in merged.collect()}
    assert rows == {1: ("Ann", "paid", 20), 2: ("Bo", "paid", 9)}
    again = upsert_columns(merged, batch, ["k"], ["level", "t"], ["t"], ["t"])
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, merged.collect()))


def test_run_lock_admits_one_run_at_a_time(spark, scratch):
    from starmart.operators.runs import RunInProgress, run_lock
    path = f"{scratch}/star/_running"
    with run_lock(spark, path):
        with pytest.raises(RunInProgress), run_lock(spark, path):
            pass
        with pytest.raises(RunInProgress), run_lock(spark, path):  # a refused run leaves the lock in place
            pass
    with pytest.raises(KeyError), run_lock(spark, path):
        raise KeyError("a failed run frees the lock")
    with run_lock(spark, path):
        pass


def test_failed_read_keeps_the_stored_rows(spark, scratch, monkeypatch):
    from pyspark.errors import AnalysisException

    from starmart.operators.tables import VersionedTable
    table = VersionedTable(spark, f"{scratch}/t")
    table.replace(spark.range(3))
    with monkeypatch.context() as m:
        def fail(*_):
            raise AnalysisException("the store cannot be read just now")
        m.setattr(type(spark.read), "parquet", fail)
        with pytest.raises(AnalysisException):
            table.append(spark.range(3, 4))
    table.append(spark.range(3, 4))
    assert sorted(r.id for r in table.read().collect()) == [0, 1, 2, 3]
