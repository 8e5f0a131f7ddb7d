"""Readers and writers: JSON and CSV trees, quoted CSV round trips, dictionaries, JDBC, alignment."""

import os

import pytest
from pyspark.sql import functions as F

from starmart.sources.files import (
    scan_csv_tree,
    scan_json_paths,
    scan_json_tree,
    write_csv_quoted,
    write_json_folders,
    write_parquet,
    write_parquet_folders,
)
from starmart.sources.labels import code_label_lookup, read_dictionary_lines
from starmart.sources.tables import align_columns


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_json_tree_reads_every_depth_with_schema(spark, scratch):
    root = f"{scratch}/song_data"
    _write(f"{root}/A/B/C/TR1.json", '{"song_id": "S1", "year": 2001}\n{"song_id": "S2", "year": 0}\n')
    _write(f"{root}/A/TR2.json", '{"song_id": "S3", "year": "1999"}\n')
    _write(f"{root}/notes.txt", "not json\n")
    df = scan_json_tree(spark, root, "song_id string, year bigint", relative_to=root)
    rows = sorted((r.song_id, r.year, r.source_file) for r in df.collect())
    assert rows == [("S1", 2001, "A/B/C/TR1.json"), ("S2", 0, "A/B/C/TR1.json"), ("S3", None, "A/TR2.json")]


def test_json_paths_map_fields_by_path(spark, scratch):
    root = f"{scratch}/log"
    _write(f"{root}/2025/11/day.json", '{"ts": 5, "user": {"id": "7"}}\n{"ts": "x"}\n')
    df = scan_json_paths(spark, root, [("ts", "$.ts", "bigint"), ("user_id", "$.user.id", "int")])
    assert sorted(df.collect(), key=repr) == sorted([(5, 7), (None, None)], key=repr)


def test_quoted_csv_round_trip_keeps_text(spark, scratch):
    # Made-up names and titles with quotes, commas, spaces and non-ASCII letters.
    rows = [("Björk", 'Say "hi", now', " padded "), ("Zoë", "", None)]
    df = spark.createDataFrame(rows, "artist string, song string, note string")
    write_csv_quoted(df, f"{scratch}/extract", single_file=True)
    files = [f for f in os.listdir(f"{scratch}/extract") if f.endswith(".csv")]
    text = open(f"{scratch}/extract/{files[0]}", encoding="utf-8").read()
    assert text.splitlines()[0] == '"artist","song","note"'
    assert '"Say ""hi"", now"' in text and '" padded "' in text
    back = scan_csv_tree(spark, f"{scratch}/extract", "artist string, song string, note string", with_file=None)
    got = sorted((tuple(r) for r in back.collect()), key=repr)
    assert got[0] == ("Björk", 'Say "hi", now', " padded ")
    assert got[1][0] == "Zoë" and got[1][1] in ("", None) and got[1][2] in ("", None)


def test_dictionary_text_to_lookup(spark, scratch):
    # A made-up dictionary with every form the parser must handle.
    text = "\n".join([
        "/* header comment */",
        "value $ports",
        "\t'AB1'\t=\t'FIRST CITY, ST'",
        "   'CD2 ' = 'O''HARE TOWN, XY'",
        "\t'EF3'='NO COMMA'",
        ";",
        "/* 1 = Ignored, 2 = Also ignored */",
        "value codes",
        "   1 =  'One'",
        "   2 =  'Two' ;",
        "   3 =  'Outside'",
    ])
    _write(f"{scratch}/labels.txt", text)
    lines = read_dictionary_lines(spark, f"{scratch}/labels.txt")
    got = sorted(tuple(r) for r in code_label_lookup(lines).collect())
    assert got == [
        ("codes", "1", "One", "One"),
        ("codes", "2", "Two", "Two"),
        ("ports", "AB1", "FIRST CITY, ST", "FIRST CITY"),
        ("ports", "CD2", "O'HARE TOWN, XY", "O'HARE TOWN"),
        ("ports", "EF3", "NO COMMA", "NO COMMA"),
    ]


def test_comment_over_several_lines_holds_no_pairs(spark):
    lines = ["value codes", " 1 = 'One' /* 2 = 'Not a code'", " 3 = 'Nor this' ;", "value other */ 4 = 'Four'", " ;"]
    numbered = spark.createDataFrame(list(enumerate(lines, 1)), "line_no long, line string")
    got = sorted(tuple(r) for r in code_label_lookup(numbered).collect())
    assert got == [("codes", "1", "One", "One"), ("codes", "4", "Four", "Four")]


def test_quoted_line_breaks_stay_in_their_field(spark, scratch):
    rows = [("one\ntwo", "a"), ("say \"hi\",\nthen go", "b"), ("", "c")]
    write_csv_quoted(spark.createDataFrame(rows, "note string, id string"), f"{scratch}/notes")
    back = scan_csv_tree(spark, f"{scratch}/notes", "note string, id string", with_file=None)
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)


def test_align_columns_drops_surplus_and_rejects_missing(spark):
    a = spark.createDataFrame([(1, "x", 9.0)], "id int, name string, extra double")
    b = spark.createDataFrame([("y", 2)], "name string, id int")
    union, report = align_columns([a, b], ["id", "name"])
    assert sorted(tuple(r) for r in union.collect()) == [(1, "x"), (2, "y")]
    assert report[0]["surplus"] == ["extra"] and report[1]["surplus"] == []
    with pytest.raises(ValueError, match="lacks"):
        align_columns([a, spark.createDataFrame([(1,)], "id int")], ["id", "name"])


def test_log_and_catalogue_json_round_trip(spark, scratch):
    from starmart.plans import music
    from starmart.sources.tables import read_table
    from tests.conftest import data_dir
    root = data_dir("odd")
    for name, reader in (("listen_log", music.read_log_files), ("song_catalog", music.read_catalog_files)):
        table = read_table(spark, root, name).drop("source_file")
        table.write.json(f"{scratch}/{name}/deep/er")
        back = reader(spark, f"{scratch}/{name}")
        assert back.where("source_file NOT LIKE 'deep/er/part-%'").count() == 0
        want = sorted((tuple(r) for r in table.collect()), key=repr)
        got = sorted((tuple(r) for r in back.drop("source_file").select(*table.columns).collect()), key=repr)
        assert got == want, name


def test_split_by_constraints_lists_every_broken_rule(spark):
    from starmart.operators.quality import castable, max_length, not_null, split_by_constraints
    df = spark.createDataFrame([("1", "ab"), (None, "abcdef"), ("x", None), ("2", "abc")], "id string, name string")
    ok, bad = split_by_constraints(df, [not_null("id"), castable("id", "int"), max_length("name", 3)])
    assert sorted(tuple(r) for r in ok.collect()) == [("1", "ab"), ("2", "abc")]
    assert sorted((r.id or "", r.reasons) for r in bad.collect()) == [("", "null_id,long_name"), ("x", "bad_id")]


def test_compressed_json_files_are_read_too(spark, scratch):
    spark.range(3).selectExpr("id AS n").write.json(f"{scratch}/logs/a", compression="gzip")
    spark.range(3, 5).selectExpr("id AS n").write.json(f"{scratch}/logs/b")
    for df in (scan_json_tree(spark, f"{scratch}/logs", "n long"), scan_json_paths(spark, f"{scratch}/logs", [("n", "$.n", "long")])):
        assert sorted(r.n for r in df.collect()) == [0, 1, 2, 3, 4]


def test_parquet_folders_are_those_of_sparks_writer(spark, scratch):
    rows = [("a", 1, "x/y"), ("b", 1, "x=1 %[é]"), ("c", None, None), ("d", None, ""), ("e", 2, "x/y"), ("f", 1, "x/y")]
    df = spark.createDataFrame(rows, "name string, year int, artist string")
    write_parquet(df, f"{scratch}/spark", ("year", "artist"))
    write_parquet_folders(df.limit(2), f"{scratch}/arrow", ("year", "artist"))
    write_parquet_folders(df, f"{scratch}/arrow", ("year", "artist"))
    folders = [{os.path.relpath(d, f"{scratch}/{w}") for d, _, files in os.walk(f"{scratch}/{w}") if any(f.endswith(".parquet") for f in files)}
               for w in ("spark", "arrow")]
    assert folders[0] == folders[1] and len(folders[0]) == 4
    read = [spark.read.parquet(f"{scratch}/{w}") for w in ("spark", "arrow")]
    assert read[0].schema == read[1].schema
    assert sorted(map(str, read[0].collect())) == sorted(map(str, read[1].collect()))
    assert not [f for _, _, files in os.walk(f"{scratch}/arrow/year=1") for f in files if not f.endswith(".parquet")]


def test_json_folders_are_written_by_the_tasks_that_hold_the_rows(spark, scratch):
    rows = spark.range(0, 40, 1, 2).selectExpr("id", "concat('d', id % 5) day")
    write_json_folders(rows, f"{scratch}/days", ["day"])
    found = spark.read.schema("id long, day string").json(f"{scratch}/days")
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, rows.collect()))
    assert {r["count"] for r in found.select("day", F.input_file_name()).distinct().groupBy("day").count().collect()} == {2}
