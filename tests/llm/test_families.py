"""Near duplicates within large families of texts on one template, made up for the test."""

import random

import pytest

from tripstar.llm import jaccard


def family(draw, members, words, edits, first_id):
    """Texts that each replace some words of a template; the template itself isn't among them."""
    template = [f"w{draw.randrange(10**6)}" for _ in range(words)]
    out = []
    for i in range(members):
        text = list(template)
        for at in draw.sample(range(words), draw.choice(edits)):
            text[at] = f"e{draw.randrange(10**9)}"
        out.append((first_id + i, " ".join(text)))
    return out


def smallest_reachable(rows):
    sets = {}
    for d, text in rows:
        w = text.split()
        sets[d] = {tuple(w[i : i + 5]) for i in range(len(w) - 4)}
    group = {d: d for d in sets}
    links = [(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return group


@pytest.fixture()
def compared(monkeypatch):
    """How many pairs each call of the comparison gets."""
    counts, compare = [], jaccard.compare

    def counted(pairs, paths, alike):
        counts.append(pairs.count())
        return compare(pairs, paths, alike)

    monkeypatch.setattr(jaccard, "compare", counted)
    return counts


def test_crowded_buckets_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "CROWD", 1)
    draw = random.Random(11)
    rows = [r for k, (words, edits) in enumerate([(40, [1, 2]), (60, [2]), (90, [2, 3, 4]), (30, [1]), (120, [3, 5])]) for r in family(draw, 40, words, edits, 100 * k)]
    found = jaccard.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert {r.doc_id: r.component_id for r in found} == smallest_reachable(rows)


def test_pairs_grow_with_a_family_of_half_alike_texts(spark, compared):
    made = {}
    for members in (150, 600):
        rows = family(random.Random(2), members, 60, [2], 0)
        jaccard.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).count()
        made[members] = sum(compared)
        compared.clear()
    assert made[600] <= 6 * made[150]


def test_sets_like_their_pivot_list_half_of_what_tells_them_from_it(spark):
    pivot, near, far = set(range(100)), set(range(10, 110)), set(range(20, 120))
    paths = spark.createDataFrame([(i, 100, sorted(s)) for i, s in enumerate((pivot, near, far))], "id long, n long, path array<long>")
    rows = jaccard._differences(spark.createDataFrame([(0, 1), (0, 2)], "a long, b long"), paths, 75).collect()
    buckets = {i: {r.bucket for r in rows if r.id == i} for i in (1, 2)}
    assert {i: len(b) for i, b in buckets.items()} == {1: 11, 2: 34}  # of 20 and 40
    assert buckets[1] & buckets[2]  # the two are alike by 82 per cent


def test_rows_that_come_twice_are_not_linked_to_half_alike_texts(spark):
    words = [f"w{i}" for i in range(90)]
    rows = [(1, " ".join(words[:72])), (2, " ".join(words[18:]))] * 2  # 50 of 86 shingles in common
    found = jaccard.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(2)).collect()
    assert sorted((r.doc_id, r.component_id) for r in found) == [(1, 1), (1, 1), (2, 2), (2, 2)]
