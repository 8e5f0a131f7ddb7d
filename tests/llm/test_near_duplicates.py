"""Near copies in invented texts, against a comparison of all pairs."""

import random

import pytest

from starmart.llm import near_duplicates


def _jaccard_groups(texts: dict[int, str], size: int, percent: int) -> dict[int, int]:
    sets = {}
    for i, text in texts.items():
        words = text.lower().split()
        sets[i] = {tuple(words[k:k + size]) for k in range(max(len(words) - size, 0) + 1)} if words else set()
    group = {i: i for i in texts}
    for a in texts:
        for b in texts:
            if a < b and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) > 0:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return group


@pytest.mark.parametrize("part_members", [near_duplicates.PART_MEMBERS, 7])
def test_near_copies_equal_all_pairs(spark, monkeypatch, part_members):
    """Groups found in one task or in many parts are those that comparing all pairs gives."""
    monkeypatch.setattr(near_duplicates, "PART_MEMBERS", part_members)
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(300)]
    bases = [rng.choices(vocabulary, k=60) for _ in range(4)]
    texts = {0: "", 1: "one", 2: "ONE", 3: "two words"}
    for i in range(4, 90):
        words = list(bases[0 if i % 3 else i % 4])
        for _ in range(rng.randrange(4)):
            words[rng.randrange(60)] = rng.choice(vocabulary)
        texts[i] = " ".join(words)
    rows = [(i, t, "kept") for i, t in texts.items()] + [(None, texts[5], None), (91, None, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, head string")
    found = {r.doc_id: r.component_id for r in near_duplicates.group_near_duplicates(documents, shingle=4).collect()}
    assert {i: found[i] for i in texts} == _jaccard_groups(texts, 4, 80)
    assert found[91] == 91 and found[None] == found[5]
