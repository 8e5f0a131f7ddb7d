"""Shared lines, whitened embeddings and the audit of sources, on small invented rows, against plain Python versions."""

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm import repeated_lines, source_divergence, spectrum, toxicity, whitening

BLANKS = " \t\n\x0b\x0c\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
FOOTER = "All rights reserved. É"


@pytest.fixture()
def documents(spark):
    """Shared footers, odd texts, repeated rows and ids, and extra columns whose names the operators use themselves."""
    rows = [(3, f"alpha one two\n  {FOOTER.upper()}\t\n\nshort"), (1, f"beta\n{FOOTER}\n{FOOTER}"), (2, f"{FOOTER}\r\nshort\nshort\n"), (2, "another text of two"),
            (4, None), (5, ""), (6, "\n"), (7, "another text of two"), (7, "another text of two"), (None, f"{FOOTER}\nonly without an id"), (None, "only without an id"),
            (8, "\n".join(f"line number {i % 700}" for i in range(3000))), (9, "line number 5\nÉÉÉÉÉÉÉÉÉ\nline number 699"), (10, "ÉÉÉÉÉÉÉÉÉ\n1234567890\n")]
    rows += [(11, "1234567890")]
    return spark.createDataFrame(rows, "doc_id long, text string").select("*", F.lit("x").alias("lines"), F.lit(1).alias("dropped"), F.lit(2).alias("h1"))


def shared_lines(rows, min_documents=2, min_chars=10):
    key = lambda line: line.strip(BLANKS).translate(LOWER)
    holders = defaultdict(list)
    for doc_id, text in rows:
        for k in {key(x) for x in (text or "").split("\n")}:
            if len(k) >= min_chars:
                holders[k].append(doc_id)
    first = {k: min((i for i in h if i is not None), default=None) for k, h in holders.items() if len(h) >= min_documents}
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if first.get(key(x), doc_id) == doc_id]
        yield doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)


@pytest.mark.parametrize("min_documents", [2, 3])
def test_repeated_lines(documents, min_documents):
    rows = [(r.doc_id, r.text) for r in documents.collect()]
    found = [tuple(r) for r in repeated_lines.drop_repeated_lines(documents, min_documents).collect()]
    assert sorted(found, key=repr) == sorted(shared_lines(rows, min_documents), key=repr)
    assert repeated_lines.drop_repeated_lines(documents.where("false")).count() == 0


def test_deduplicate_lines_returns_checksums(spark, documents, scratch):
    documents.write.parquet(f"{scratch}/documents.parquet")
    found = [tuple(r) for r in repeated_lines.deduplicate_lines(spark, scratch).collect()]
    expected = [(i, n, d, hashlib.sha256(t.encode()).hexdigest()) for i, n, d, t in shared_lines([(r.doc_id, r.text) for r in documents.collect()])]
    assert sorted(found, key=repr) == sorted(expected, key=repr)


def test_eigenpairs_match_a_full_decomposition():
    random = np.random.default_rng(7)
    basis = np.linalg.qr(random.standard_normal((40, 40)))[0]
    for values in (np.arange(40.0), np.repeat([5.0, 5.0, 1.0, 0.0], 10), 3 + np.arange(40) * 1e-13, np.ones(40), np.zeros(40)):
        matrix = (basis * values) @ basis.T
        found, vectors = spectrum.leading_eigenpairs(matrix, 12)
        assert np.allclose(found, np.sort(values)[::-1][:12], atol=1e-12)
        assert np.allclose(vectors.T @ vectors, np.eye(12), atol=1e-12) and np.allclose(matrix @ vectors, vectors * found, atol=1e-12)


def test_whitening(spark, scratch):
    random = np.random.default_rng(3)
    vectors = (random.standard_normal((200, 6)) * [5, 4, 3, 2, 1, 0.5] + 40).astype(np.float32)
    odd = [None, [], [1.0] * 5 + [None], [1.0] * 5 + [float("nan")], [1.0] * 5 + [float("inf")], [1.0, 2.0]]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)] + [(500 + i, v, 1) for i, v in enumerate(odd)] + [(0, vectors[0].tolist(), 1)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, component int")
    frame.repartition(5).write.parquet(f"{scratch}/embeddings.parquet")
    found = whitening.whiten_embeddings(spark, scratch).toPandas()

    x = np.floor(64 * np.vstack([vectors, vectors[:1]]).astype(float)).astype(int) + 1_000_000
    n, sums = len(x), x.sum(axis=0)
    centred = x - sums / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    white = (centred @ directions / np.sqrt(values))[:, ::-1]
    table = found.drop_duplicates(["vec_id", "component"]).pivot(index="vec_id", columns="component", values="whitened")
    assert len(found) == n * 6 and set(found.n) == {n} and list(table.index) == list(range(200))
    signs = np.sign((table.to_numpy() * white[:200]).sum(axis=0))
    assert np.allclose(table.to_numpy() * signs, white[:200], atol=1e-9)
    deviation = found.drop_duplicates("vec_id").set_index("vec_id").deviation.sort_index()
    assert deviation.tolist() == ((n * x - sums) ** 2).sum(axis=1)[:200].tolist()
    explained = found.drop_duplicates("component").sort_values("component").explained
    assert np.allclose(explained, values[::-1] / values.sum()) and found.identity_error.max() < 1e-9


def test_whitening_without_spread(spark, scratch):
    frame = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, None)], "vec_id long, embedding array<float>")
    for name, rows in (("equal", frame), ("missing", frame.where("vec_id = 3")), ("empty", frame.where("false"))):
        rows.write.parquet(f"{scratch}/{name}/embeddings.parquet")
        assert whitening.whiten_embeddings(spark, f"{scratch}/{name}").collect() == []
    line = spark.createDataFrame([(i, [float(i), 2.0 * i]) for i in range(9)], "vec_id long, embedding array<float>")
    assert len(whitening.fit(line).explained) == 1


def audit(rows, min_documents, top):
    """Every part of the audit from plain counters."""
    terms = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
    counts, documents = defaultdict(lambda: defaultdict(Counter)), defaultdict(Counter)
    for lang, source, text in rows:
        found = terms.findall((text or "").translate(LOWER))
        counts[lang or ""][source or ""].update(found)
        documents[lang or ""].update(set(found))
    for lang, sources in counts.items():
        kept = [t for t, n in documents[lang].items() if n >= min_documents]

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 5) // (total + 5 * len(kept)) for t in kept}

        own, whole = {s: shares(c) for s, c in sources.items()}, shares(sum(sources.values(), Counter()))
        for source in sources:
            apart = [(-sum(abs(own[source][t] - own[other][t]) for t in kept), other.encode()) for other in sources if other != source]
            more = [(whole[t] - own[source][t], t.encode()) for t in kept if sources[source][t] and own[source][t] > whole[t]]
            for part, ranked in (("pair", sorted(apart)), ("term", sorted(more)[:top])):
                yield from ((lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(ranked, 1))


@pytest.mark.parametrize("block", [1, 10**9])
def test_source_audit(spark, monkeypatch, block):
    monkeypatch.setattr(source_divergence, "BLOCK_CHUNKS", block)
    words = ["Alpha", "alpha,", "(alpha)", "beta-beta", "BETA", "gämma", "ГАММА", "x y", "12", "don't", "\x1f", "delta\x1fdelta"]
    rows = [(["en", "de", None][i % 3], ["a", "b", None, "c"][i % 4], " ".join(words[(i * j) % len(words)] for j in range(i % 9)) + "\n") for i in range(90)]
    rows += [("en", "a", None), ("fr", "only", "alpha"), ("es", "a", ""), ("es", "b", None)]
    # Forms of one word that are each too rare, in documents of their own or in the same ones.
    rows += [("it", f"s{i % 2}", f"{form}mare ( {form}sole") for i, form in enumerate(["", "'", '"', "-"])] + [("it", "s0", "luna -luna 'luna \"luna")]
    frame = spark.createDataFrame(rows, "lang string, source string, text string").select("*", F.lit(1).alias("place"), F.lit(2).alias("id")).repartition(3)
    found = [tuple(r) for r in source_divergence.audit_sources(frame, min_documents=4, top=3).collect()]
    assert sorted(found) == sorted(audit(rows, 4, 3))
    assert source_divergence.audit_sources(frame.where("false")).count() == 0


def test_toxicity_learns_from_four_fifths_of_the_labels(spark, scratch):
    """Invented insults mark label 1, also in texts too long to train on whole; the held-out fifth is told apart."""
    calm = [f"{a}{b}" for a in ("ba", "co", "di", "fu") for b in ("n", "rt", "sk", "lle")]
    rows, labels = [], []
    for i in range(600):
        words = [calm[(i * k + k * k) % 16] + ("." if k % 7 == 0 else "") for k in range(1, 6000 if i % 50 == 0 else 40)]
        if i % 5 == 0:
            words[i % 30] = ["grobnik", "schmorf"][i % 2]
        rows.append((i, " ".join(words)))
        labels.append((i, int(i % 5 == 0)))
    spark.createDataFrame([*rows, (600, None), (601, "")], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([*labels, (602, 1), (603, None)], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    found = {r.doc_id: r for r in toxicity.score_toxicity(spark, scratch).collect()}
    assert len(found) == 602 and all(r.held_out == (zlib.crc32(str(i).encode()) % 5 == 0) for i, r in found.items())
    assert all(r.predicted == dict(labels).get(i, 0) for i, r in found.items())
