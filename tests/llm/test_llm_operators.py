"""Training-data operators on small invented rows, against plain Python versions of the same rules."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm import (decontamination, fingerprints, near_duplicates, packing, repeated_strings, sentence_spans, token_counts,
                          token_files, toxicity, warc)
from starmart.llm.tokens import ChunkEncoder, encoder, model_path

WORDS = [a + b for a in ("ba", "co", "di", "fu", "ge", "ly") for b in ("n", "rt", "sk", "lle", "mp")]


def prose(seed: int, n: int) -> str:
    """Invented sentences of random words."""
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) + r.choice(["", "", "", "", ".", ",", ".\n"]) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Copies, near copies, shared passages, odd and empty texts; the last two rows repeat."""
    base, passage = prose(1, 300), prose(2, 90)
    words = base.split(" ")
    near = " ".join(words[:150] + ["changed"] + words[151:])
    return [(1, base), (2, base), (3, near), (4, f"{prose(3, 60)} {passage} {prose(4, 50)}"), (5, f"{passage} {prose(5, 80)}"), (6, None), (7, ""),
            (8, " \n\t "), (9, "One"), (10, "é中文 ́x 'tis don't, ΑΣ. 3rd"), (11, prose(6, 4000)), (12, prose(7, 40)), (12, prose(7, 40))]


@pytest.fixture()
def documents(spark, rows):
    """The rows with extra columns whose names the operators use themselves."""
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    return frame.select("*", F.lit(1).alias("start"), F.lit("x").alias("kept"), F.lit(2).alias("node"))


@pytest.fixture()
def nothing(documents):
    return documents.where("false")


def ids_of(text):
    return encoder(model_path())._model.encode(text or "", add_special_tokens=False).ids


def test_archives_round_trip(spark, scratch):
    body = "<p>" + "é" * 800
    pages = spark.createDataFrame([(1, "http://a/\r\nx", body), (2, None, body), (3, "u", "short"), (4, "u", "short"), (5, "u", None), (None, "u", "n")],
                                  "page_id long, url string, html string")
    marked = warc.mark_revisits(pages, "page_id", "html")
    captures = marked.selectExpr("cast(page_id as string) record_id", "url target_uri", "html payload", "cast(revisit_of as string) refers_to")
    found = {r.record_id: r for r in warc.read_archives(warc.write_archives(captures, scratch + "/w", max_bytes=500)).collect()}
    assert (found["1"].record_type, found["1"].refers_to, found["1"].payload, found["1"].payload_bytes) == ("revisit", "2", None, 1603)
    assert found["2"].payload == body.encode() and found["2"].payload_digest == found["1"].payload_digest
    assert [found[i].record_type for i in "2345"] == ["response"] * 4 and found["5"].payload == b"" and len(found) == 6
    assert warc.read_archives(warc.write_archives(captures.where("false"), scratch + "/e")).count() == 0


def test_damaged_archive_raises():
    import io
    record = warc.encode_record("a", "u", b"payload", None, "2024-01-01T00:00:00Z")
    with pytest.raises(ValueError):
        list(warc.read_records(io.BytesIO(record + record[:-20])))


def test_records_of_other_writers():
    """An archive made up like a crawler's: other record types, no or other digests, and messages without a body or a head."""
    import base64
    import gzip
    import hashlib
    import io

    def record(kind, block, content_type=None, **fields):
        names = {"WARC-Type": kind, "WARC-Record-ID": f"<{kind}>", "Content-Length": len(block), **({"Content-Type": content_type} if content_type else {}),
                 **{k.replace("_", "-"): v for k, v in fields.items()}}
        return gzip.compress(("WARC/1.0\r\n" + "".join(f"{k}: {v}\r\n" for k, v in names.items()) + "\r\n").encode() + block + b"\r\n\r\n")

    page, http = b"x" * 700_000 + b"\r\n\r\nend", "application/http; msgtype=response"
    sha1 = hashlib.sha1(page)
    archive = b"".join([
        record("warcinfo", b"software: crawler\r\nformat: WARC\r\n", "application/warc-fields"), record("request", b"GET / HTTP/1.1\r\nHost: a\r\n\r\n", "application/http; msgtype=request"),
        record("response", b"HTTP/1.1 200 OK\r\n\r\n" + page, http, WARC_Target_URI="http://a", WARC_Payload_Digest="sha1:" + sha1.hexdigest()),
        record("response", b"HTTP/1.1 200 OK\r\n\r\n" + page, http, WARC_Payload_Digest="sha1:" + base64.b32encode(sha1.digest()).decode(), WARC_Block_Digest="sha256:00"),
        record("response", b"no head", http), record("metadata", b""), record("revisit", b"HTTP/1.1 304 Not Modified\r\n\r\n", http, WARC_Refers_To="<response>")])
    found = list(warc.read_records(io.BytesIO(archive)))
    assert [r[2] for r in found] == ["warcinfo", "request", "response", "response", "response", "metadata", "revisit"]
    assert [r[6] for r in found] == [b"software: crawler\r\nformat: WARC\r\n", b"", page, page, b"no head", b"", None]
    assert found[2][1] == "http://a" and found[2][5] == sha1.hexdigest() and found[6][3:6] == ("response", None, None)
    with pytest.raises(ValueError):
        list(warc.read_records(io.BytesIO(record("response", b"HTTP/1.1 200 OK\r\n\r\nx", http, WARC_Payload_Digest="sha1:" + sha1.hexdigest()))))


def test_token_files_round_trip(documents, nothing, rows, scratch):
    manifest, dictionary = token_files.write_token_files(documents, scratch + "/t", model_path(), max_bytes=2000)
    found = token_files.read_token_files(manifest, dictionary).orderBy("start").collect()
    expected = [np.array(ids_of(t) + [2], "<u4").tobytes() for _, t in rows]
    assert [r.doc_id for r in found] == [i for i, _ in rows] and [bytes(r.ids) for r in found] == expected
    assert [r.start for r in found] == [sum(len(e) // 4 for e in expected[:i]) for i in range(len(expected))]
    file = manifest.orderBy("start").first()
    assert token_files.TokenFile(file.path, dictionary).find(1).tobytes() == expected[0]
    empty, dictionary = token_files.write_token_files(nothing, scratch + "/n", model_path())
    assert token_files.read_token_files(empty, dictionary).count() == 0


def test_packing_keeps_every_token_once(documents, nothing, rows):
    pieces = packing.pack_documents(documents.where("doc_id != 12"), model_path(), capacity=512, block_windows=4).collect()
    for doc_id, text in rows[:-2]:
        mine = sorted((p for p in pieces if p.doc_id == doc_id), key=lambda p: p.start)
        assert b"".join(bytes(p.ids) for p in mine) == np.array(ids_of(text) + [2], "<u4").tobytes()
    windows = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == windows.get(p.sequence_id, 0)
        windows[p.sequence_id] = p.offset + p.length
    assert max(windows.values()) <= 512
    assert packing.pack_documents(nothing, model_path()).count() == 0


def test_differencing_balances():
    lengths = [random.Random(i).randint(1, 900) for i in range(200)]
    sums = [sum(lengths[i] for i in w) for w in packing.difference(lengths, 20)]
    assert sum(sums) == sum(lengths) and max(sums) - min(sums) <= 0.01 * max(sums)


def test_decontamination(spark, documents, nothing, rows):
    passage = rows[4][1].split(" ")[10:30]
    items = spark.createDataFrame([(7, " ".join(passage)), (8, "ONE"), (9, None), (10, "--"), (11, " ".join(passage[:12]).upper())], "item_id long, text string")
    found = {r.doc_id: r for r in decontamination.find_contamination(documents, items).collect()}
    assert all((found[i].n_hit, found[i].items) == (20, ["11", "7"]) for i in (4, 5))
    assert found[9].items == ["8"] and found[1].n_hit == found[6].n_words == 0
    clean = {r.doc_id: r for r in decontamination.remove_contamination(documents, items).collect()}
    assert set(clean) == {i for i, _ in rows} - {9} and clean[1].text == rows[0][1] and clean[6].text is None and clean[1].kept == "x"
    assert len(decontamination.words_of(clean[5].text)) == found[5].n_words - 20
    assert decontamination.find_contamination(nothing, items.where("false")).count() == 0


def test_decontamination_in_parts_equals_one_search(spark, documents, rows, monkeypatch):
    passage = rows[4][1].split(" ")
    texts = [" ".join(passage[5:45]), " ".join(passage[30:60]), "one", " ".join(passage[55:68]), " ".join(rows[0][1].split(" ")[:160])]
    items = spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")

    def results():
        return [sorted(map(repr, f(documents, items).collect())) for f in (decontamination.find_contamination, decontamination.remove_contamination)]

    whole = results()
    monkeypatch.setattr(decontamination, "PART_WORDS", 25)
    assert len(list(decontamination._parts(items, 10))) > 5 and results() == whole


def test_toxicity_finds_the_sentence(spark):
    # Made-up texts: "vile" marks the toxic ones.
    data = [(i, prose(i, 30) + (". you vile thing. " if i % 4 == 0 else ". ") + prose(i + 999, 30), int(i % 4 == 0)) for i in range(200)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in data] + [(900, None), (901, "")], "doc_id long, text string")
    scorer = toxicity.train(docs, spark.createDataFrame([(i, y) for i, _, y in data if i < 150] + [(900, None)], "doc_id long, toxic int"))
    found = {r.doc_id: r for r in toxicity.score_documents(docs, scorer).collect()}
    assert all((found[i].score >= 0.5) == bool(y) for i, _, y in data) and found[900].score == found[901].score < 0.5
    start, end, _ = found[196].sentences[0]
    assert "vile" in data[196][1][start:end]
    assert toxicity.drop_toxic(docs, scorer).count() == 152
    assert toxicity.train(docs.where("false"), docs.selectExpr("doc_id", "1 toxic")).score("vile") == (0.0, [])


def test_near_duplicates(documents, nothing, rows):
    found = {r.doc_id: r for r in near_duplicates.group_near_duplicates(documents, shingle=4).collect()}
    assert [found[i].component_id for i, _ in rows] == [1, 1, 1, 4, 5, 6, 7, 8, 9, 10, 11, 12, 12]
    assert [found[i].n_shingles for i in (6, 8, 9)] == [0, 0, 1]
    assert near_duplicates.group_near_duplicates(nothing).count() == 0


def test_links_join_every_similar_pair():
    r = np.random.default_rng(5)
    sets = [np.unique(np.concatenate([np.arange(k, 100), r.integers(10**6, 10**9, 100 - k + r.integers(0, 20))]).astype(np.uint64)) for k in r.integers(0, 30, 120)]
    links = near_duplicates._links(list(range(120)), sets, 80)

    def groups(pairs):
        root = list(range(120))
        for a, b in pairs:
            root = [root[a] if x == root[b] else x for x in root]
        return {tuple(i for i in range(120) if root[i] == x) for x in root}

    def alike(a, b):
        both = len(np.intersect1d(a, b))
        return 100 * both >= 80 * (len(a) + len(b) - both)

    assert groups(links) == groups((i, j) for i in range(120) for j in range(i) if alike(sets[i], sets[j]))


def test_repeated_strings(documents, nothing, rows):
    texts = [(t or "").encode() for _, t in rows]
    seen = {}
    for n, t in enumerate(texts):
        for i in range(len(t) - 199):
            seen.setdefault(t[i:i + 200], []).append((n, i))
    gone = [np.zeros(len(t), bool) for t in texts]
    for places in seen.values():
        for n, i in places if len(places) > 1 else []:
            gone[n][i:i + 200] = True
    found = {(r.n_bytes, r.n_removed, bytes(r.kept)) for r in repeated_strings.remove_repeated_strings(documents).collect()}
    assert found == {(len(t), int(g.sum()), np.frombuffer(t, np.uint8)[~g].tobytes()) for t, g in zip(texts, gone)}
    assert repeated_strings.remove_repeated_strings(nothing).count() == 0


@pytest.mark.parametrize("pair", [(819, 99044), (5352, 91190)])
def test_strings_that_share_a_line_and_half_a_hash_stay(spark, pair):
    # Made-up page footers: behind the same 100 bytes, the hashes of these two numbers agree in their upper 32 bits.
    line = "0080084 all rights reserved, see the terms of use and the privacy notice at the foot of every page".ljust(100, ".")
    texts = spark.createDataFrame([(i, f"{line}{i:0100d}") for i in pair], "doc_id long, text string")
    assert [r.n_removed for r in repeated_strings.remove_repeated_strings(texts).collect()] == [0, 0]


def test_sentence_spans_keep_the_first(documents, nothing, rows):
    found = {r.doc_id: r for r in sentence_spans.remove_repeats(documents).collect()}
    assert found[1].text == rows[0][1] and found[4].text == rows[3][1] and found[2].text == "" and found[6].text is None
    assert found[12].n_removed == 0 and 0 < found[5].n_removed < found[5].n_sentences
    assert sentence_spans.remove_repeats(nothing).count() == 0


@pytest.mark.parametrize("space, letters", [(" ", WORDS), ("", [chr(c) for c in range(0x4E00, 0x4F00)])])
def test_passages_without_sentence_ends_are_found_at_any_place(spark, space, letters):
    # Made-up transcripts: one passage of 80 words or characters, behind 0 to 10 others.
    r = random.Random(8)
    passage = space.join(r.choices(letters, k=80))
    texts = [space.join([*r.choices(letters, k=n), passage, *r.choices(letters, k=30)]) for n in range(11)]
    found = {d.doc_id: d for d in sentence_spans.remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert found[0].text == texts[0]
    for n in range(1, 11):
        assert len(found[n].text) < len(texts[n]) - len(passage) / 2 and found[n].text.endswith(texts[n][-len(space.join(letters[:20])):])
    sizes = sentence_spans.sentences(np.frombuffer(texts[3].encode(), np.uint8))[2]
    assert sizes.max() <= sentence_spans.LONGEST and sizes.sum() == 113


def test_fingerprints(documents, nothing, rows):
    pairs = fingerprints.with_next_text(documents)
    following = {r.doc_id: r.next_text for r in pairs.collect()}
    assert following[1] == rows[1][1] and following[11] == rows[11][1] and following[5] == ""
    found = {r.doc_id: r for r in fingerprints.compare_with_edits(pairs.withColumn("edited", F.concat("text", F.lit(" more")))).collect()}
    assert found[1].fingerprint == found[2].fingerprint != found[3].fingerprint and found[6].fingerprint == found[7].fingerprint != found[8].fingerprint
    assert found[1].near_next == 1 and 0.9 < found[2].near_next < 1 and found[11].near_edited > 0.9 > 0.1 > found[11].near_next
    assert fingerprints.with_next_text(nothing).count() == 0


def test_counts_follow_edits(spark, rows):
    r = random.Random(3)
    edits = [[(r.randint(0, 900), r.randint(0, 80), r.choice(["", "x", " new words, here ", "\n"])) for _ in range(4)] for _ in rows]
    frame = spark.createDataFrame([(n, t, e) for n, ((_, t), e) in enumerate(zip(rows, edits))] + [(99, "a b", None)],
                                  "doc_id long, text string, edits array<struct<start:int,removed:int,inserted:string>>")
    found = {x.doc_id: x for x in token_counts.recount(token_counts.count_tokens(frame, model_path()), model_path()).collect()}
    for n, ((_, text), changes) in enumerate(zip(rows, edits)):
        text = text or ""
        assert found[n].n_tokens == len(ids_of(text))
        for start, removed, inserted in changes:
            text = text[:start] + inserted + text[start + removed:]
        assert (found[n].edited_tokens, found[n].edited_chars) == (len(ids_of(text)), len(text))
    assert found[99].edited_tokens == 2 and found[10].reencoded_chars < 0.2 * found[10].edited_chars


def test_encoder_equals_the_library(rows):
    assert [zlib.crc32(b) for b in encoder(model_path()).encode(t for _, t in rows)] == [zlib.crc32(np.array(ids_of(t), "<u4").tobytes()) for _, t in rows]


def test_encoder_splits_letters_that_change_form_as_the_library_does():
    texts = ["İstanbul İ. İ, İ!", "\u0958\u0915 \u0958. \ufb1d", "word*** word.,! it's' x'' <|endoftext|>. ΑΣ*** Å? -- -,"]
    assert encoder(model_path()).encode(texts) == [np.array(ids_of(t), "<u4").tobytes() for t in texts]


def test_encoder_looks_up_new_words_without_going_through_all_it_remembers():
    class Remembered(dict):
        def _all(self):
            raise AssertionError("went through all remembered words")
        keys = items = values = __iter__ = _all

    model = ChunkEncoder(model_path())
    model._known = Remembered(model._known)
    assert model.encode(["word, other,", "word."]) == [np.array(ids_of(t), "<u4").tobytes() for t in ("word, other,", "word.")]
