"""The training-data operators against plain restatements, on small made-up rows."""

import hashlib
import os
import random
import string
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from tripstar.llm import exact, fingerprints, jaccard, mixing, packing, passages, quality, substrings, text, urls

SCHEMA = "doc_id long, text string, source string, name string, n long, size string"
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def made_up_texts():
    """Made-up prose with copies, near copies, shared passages, odd white space and long texts."""
    draw = random.Random(5)
    words = ["".join(draw.choices("abcdeéß", k=draw.randint(1, 7))) for _ in range(400)]
    prose = lambda n: " ".join(draw.choices(words, k=n))
    passage = prose(70)
    texts = [None, "", " \t\n", "one", "One", "a b c d", "ab " * 300, " x y", "ÀB àb", "𝄞 music " * 3]
    for _ in range(12):
        base = prose(draw.randint(30, 200)).split(" ")
        texts.append(" ".join(base))
        for _ in range(draw.randint(0, 4)):
            near = list(base)
            near[draw.randrange(len(near))] = "edit" + str(draw.random())
            texts.append(draw.choice((" ", "\n")).join(near))
        texts.append(" ".join(base).upper())
    texts += [prose(40) + " " + passage + " " + prose(30) for _ in range(4)] + [passage, prose(6000)]
    return texts


@pytest.fixture(scope="module")
def texts():
    found = made_up_texts()
    order = list(range(len(found)))
    random.Random(1).shuffle(order)
    return {4 * i - 7: found[k] for i, k in enumerate(order)}


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(d, t, [None, "web", "books"][d % 3], "clash", 1, "clash") for d, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def by_doc(df):
    rows = df.collect()
    found = {r.doc_id: r for r in rows}
    assert len(found) == len(rows)
    return found


def covered(n, hits, width):
    return [any(i - width < h <= i for h in hits) for i in range(n)]


def test_exact_duplicates(docs, texts):
    low = {d: (t or "").translate(LOWER) for d, t in texts.items()}
    found = by_doc(exact.exact_duplicates(docs))
    for d, t in low.items():
        same = [e for e, u in low.items() if u == t]
        assert tuple(found[d]) == (d, max(same), len(same), d == max(same), hashlib.sha256(t.encode()).hexdigest())


def test_names_tell_texts_apart_that_share_blocks(spark):
    rows = [(1, "aabb"), (2, "bbaa"), (3, "aabb"), (4, "aabba"), (5, ""), (6, ""), (7, "aa")]
    names = {r.doc_id: (r.n_blocks, r.name) for r in exact.name_texts(spark.createDataFrame(rows, "doc_id long, text string"), 1).collect()}
    assert names[1] == names[3] and names[5] == names[6] and len(set(names.values())) == 5


def test_near_duplicates(docs, texts):
    sets = {}
    for d, t in texts.items():
        w = (t or "").translate(LOWER).encode().split()
        sets[d] = {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    group = {d: d for d in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= 75 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    found = by_doc(jaccard.near_duplicates(docs))
    assert {d: (r.n_shingles, r.component_id) for d, r in found.items()} == {d: (len(s), group[d]) for d, s in sets.items()}


def test_prefix_tree_walk_keeps_every_overlap_that_matters():
    draw = np.random.default_rng(3)
    query = np.unique(draw.integers(0, 60, 30))
    paths = [draw.permutation(60)[: draw.integers(0, 40)] for _ in range(50)]
    paths += [np.concatenate((p[:5], [99])) for p in paths]
    for least in (0, 8):
        want = [int(np.isin(p, query).sum()) for p in paths]
        assert jaccard.walk(query, paths, [least] * len(paths)) == [w if w >= least else -1 for w in want]


def test_repeated_passages(docs, texts):
    first = {}
    split = {d: (t or "").encode().split() for d, t in sorted(texts.items())}
    found = by_doc(passages.remove_repeats(docs))
    for d, w in split.items():
        hits = [i for i in range(len(w) - 49) if first.setdefault(tuple(w[i : i + 50]), d) != d]
        gone = covered(len(w), hits, 50)
        kept = b" ".join(x for x, g in zip(w, gone, strict=True) if not g)
        assert tuple(found[d]) == (d, len(w), sum(gone), hashlib.sha256(kept).hexdigest(), kept.decode())


def test_repeated_substrings(docs, texts):
    raw = {d: (t or "").encode() for d, t in texts.items()}
    seen = Counter(t[i : i + 200] for t in raw.values() for i in range(len(t) - 199))
    found = by_doc(substrings.remove_repeats(docs))
    for d, t in raw.items():
        gone = covered(len(t), [i for i in range(len(t) - 199) if seen[t[i : i + 200]] > 1], 200) if len(t) < 5000 else [False] * len(t)
        kept = bytes(c for c, g in zip(t, gone, strict=True) if not g)
        spans = sum(g and not before for g, before in zip(gone, [False, *gone], strict=False))
        assert tuple(found[d]) == (d, len(t), sum(gone), spans, hashlib.sha256(kept).hexdigest(), kept)


def test_substrings_of_a_common_passage_meet_in_small_groups(spark, monkeypatch):
    draw = random.Random(8)
    noise = lambda: "".join(draw.choices(string.ascii_lowercase, k=300))
    passage = noise()
    # Made-up texts: one passage, each time with new surroundings.
    rows = [(i, noise() + passage + noise()) for i in range(200)]
    largest = []
    deal = type(spark.range(0)).repartition

    def watched(df, *by):
        largest.append(df.groupBy(*by).count().agg({"count": "max"}).first()[0])
        return deal(df, *by)

    table = spark.createDataFrame(rows, "doc_id long, text string").coalesce(2)
    monkeypatch.setattr(type(table), "repartition", watched)
    found = by_doc(substrings.remove_repeats(table))
    seen = Counter(t[i : i + 200] for _, t in rows for i in range(len(t) - 199))
    for d, t in rows:
        assert found[d].n_removed == sum(covered(len(t), [i for i in range(len(t) - 199) if seen[t[i : i + 200]] > 1], 200)) >= 300
    assert largest and max(largest) <= 20


def test_suffixes_in_order_of_their_prefixes():
    draw = np.random.default_rng(4)
    for depth in (1, 3, 4, 5, 9, 40):
        data = draw.integers(0, 3, 400, dtype=np.uint8) * np.uint8(127)
        data[200:300] = data[50:150]
        starts = np.sort(draw.choice(400 - depth + 1, 200, replace=False))
        order, new = substrings.intervals(data, starts, depth)
        prefixes = [data[s : s + depth].tobytes() for s in starts]
        ranked = sorted(range(200), key=prefixes.__getitem__)
        assert order.tolist() == ranked
        assert new.tolist() == [i == 0 or prefixes[ranked[i]] != prefixes[ranked[i - 1]] for i in range(200)]


def test_mix_meets_targets(docs, texts):
    found = by_doc(mixing.mix(docs))
    assert {d: r["size"] for d, r in found.items()} == {d: len((t or "").encode().split()) for d, t in texts.items()}
    total = sum(r["size"] for r in found.values())
    sums = {s: [r for r in found.values() if r.source == s] for s in ("books", "web", None)}
    assert sum(rows[0].target for rows in sums.values()) == pytest.approx(total)
    for rows in sums.values():
        assert abs(sum(r.taken for r in rows) - rows[0].target) <= 1
        assert all(0 <= r.taken <= 3 * r["size"] for r in rows)
    assert by_doc(mixing.mix(docs.repartition(5))) == found


def test_targets_stop_at_three_passes(spark):
    sources = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 90), (None, 0)], "source string, source_size long")
    found = {r.source: r.target for r in mixing.source_targets(sources).collect()}
    assert found == pytest.approx({"a": 30.0, "b": 800.0, "c": 270.0, None: 0.0})


def test_packing(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoding: tiktoken.Encoding = packing.encoder(path)
    rows = packing.pack_documents(docs, path).collect()
    for d, t in texts.items():
        ids = np.array([*encoding.encode_ordinary(t or ""), 2], "<u4")
        own = sorted((r for r in rows if r.doc_id == d), key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(len(own))) and sum(r.length for r in own) == len(ids)
        assert all(r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes()) for r in own)
        assert all(r.length == 1024 for r in own[1:])
    for s in {r.sequence_id for r in rows}:
        at = 0
        for r in sorted((r for r in rows if r.sequence_id == s), key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 1024


def test_best_fit_places_every_item_once():
    draw = random.Random(2)
    counts = {n: draw.randint(1, 300) for n in draw.sample(range(1, 101), 60)}
    used, placed = Counter(), Counter()
    for length, start, end, first, offset in packing.place_runs(counts, 100):
        placed[length] += end - start
        for s in range(first, first + end - start):
            assert used[s] == offset
            used[s] += length
    assert placed == counts and max(used.values()) <= 100
    assert len(used) <= 1.05 * sum(n * c for n, c in counts.items()) / 100 + 1 or sum(c for n, c in counts.items() if n > 50) >= len(used) * 0.9


def test_quality_on_held_out_labels(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    table, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    scored = quality.score(table, quality.fit(table, labels)).join(labels, "doc_id").where("held_out").collect()
    assert sum(r.predicted == r.quality for r in scored) >= 0.95 * len(scored)


def test_quality_without_labels_or_text(docs, nothing, spark):
    model = quality.fit(nothing, spark.createDataFrame([], "doc_id long, quality int"))
    found = by_doc(quality.score(docs, model))
    assert {r.score for r in found.values()} == {0.5} and all(r.predicted == 1 for r in found.values())


def test_fingerprints(docs, texts):
    ids = sorted(texts, reverse=True)
    found = by_doc(fingerprints.fingerprint(docs))
    for d, after in zip(ids, [*ids[1:], ids[0]], strict=True):
        own, following = texts[d] or "", texts[after] or ""
        edited = own[: len(own) - len(own) // 3] + following[: len(own) // 3]
        assert (found[d].n_chars, found[d].edited_sha256) == (len(own), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= found[d].near_next <= 1 and (edited != own or found[d].near_edited == 1)
    for d in ids:
        assert all(found[d].fingerprint == found[e].fingerprint for e in ids if texts[e] == texts[d])


def test_fingerprints_estimate_similarity():
    words = [f"w{i}" for i in range(3000)]
    a, b = " ".join(words[:2000]), " ".join(words[500:2500])
    rows = fingerprints.signatures(pa.array([a, b]))
    assert (rows[0] == rows[1]).mean() == pytest.approx(1500 / 2500, abs=0.15)


def test_fingerprint_bands_find_near_copies(docs, texts):
    near = {r.doc_id: r.group_id for r in fingerprints.near_duplicates(docs).collect()}
    exact_groups = by_doc(jaccard.near_duplicates(docs))
    linked = [d for d, r in exact_groups.items() if r.component_id != d]
    assert sum(d in near for d in linked) >= 0.9 * len(linked)
    assert all(exact_groups[d].component_id == exact_groups[g].component_id for d, g in near.items())


def test_fingerprint_bands_find_near_copies_behind_other_documents(spark):
    draw = random.Random(4)
    base = [f"w{i}" for i in range(300)]
    rows = []
    # Made-up texts: each shares a long part with the two near copies, but too little to be one.
    for i in range(300):
        lost = draw.sample(range(12), 3)
        rows.append((i, " ".join(f"own{i}x{k}" if k // 25 in lost else w for k, w in enumerate(base))))
    rows += [(1000, " ".join(base)), (1001, " ".join([*base[:150], "edited", *base[151:]]))]
    near = {r.doc_id: r.group_id for r in fingerprints.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert near.get(1000) == near.get(1001) == 1000


@pytest.mark.parametrize(
    ("url", "host", "path", "rule", "verdict"),
    [
        ("https://WWW.Example.com/en/5?q=1", "www.example.com", "/en/5", "www.example.com/en/", "allow"),
        ("http://blog.example.com/en/", "blog.example.com", "/en/", "example.com/en/", "block"),
        ("http://myexample.com/en/#x", "myexample.com", "/en/", "com/", "allow"),
        ("http://a.net/es/1", "a.net", "/es/1", "net/es/", "block"),
        ("http://news.com", "news.com", "", None, None),
        ("http://casino-bets.example/win", "casino-bets.example", "/win", None, "block"),
        ("http://library.example/en/12", "library.example", "/en/12", None, "allow"),
        ("no url", "", "", None, None),
        (None, "", "", None, None),
    ],
)
def test_urls(spark, url, host, path, rule, verdict):
    row = urls.judge(spark.createDataFrame([(1, url, "x")], "page_id long, url string, host string")).first()
    assert (row.host, row.path, row.rule) == (host, path, rule)
    assert row.verdict in ((verdict,) if verdict else ("allow", "block"))


def test_empty_tables_give_empty_results(nothing):
    for df in (
        exact.exact_duplicates(nothing),
        jaccard.near_duplicates(nothing),
        mixing.mix(nothing),
        packing.pack_documents(nothing),
        passages.remove_repeats(nothing),
        substrings.remove_repeats(nothing),
        fingerprints.fingerprint(nothing),
    ):
        assert df.isEmpty()


def test_words_split_at_six_kinds_of_white_space_only():
    column = pa.array(["a\tb\nc\x0bd\x0ce\rf g", " x y", None, "\x1cz"])
    (_, data, offsets), = text.slices(column)
    assert np.diff(text.word_bounds(data, offsets)[2]).tolist() == [7, 1, 0, 1]


def test_urls_held_out_from_training(spark):
    # Made up for the test; none of the hosts is among those learnt from.
    bad = ["grandcasino.test/bonus", "onlinepoker.test/play", "sportsbetting.test/live", "freeporn.test/videos", "sexcams.test/nude", "buyviagra.test/cheap", "pills-pharmacy.test/order", "fastpaydayloans.test/cash", "adclicks.test/tracking", "keygencrack.test/download"]
    good = ["townmuseum.test/history", "schoollibrary.test/books", "gardenclub.test/roses", "radio-theatre.test/drama", "hikingclub.test/coast", "physics.test/papers", "mountainweather.test/forecast", "bridges.test/architecture", "grammar.test/essays", "heron.test/photos"]
    assert not {u.split("/")[0] for u in bad + good} & {u.split("/")[0] for u in urls.BLOCKED + urls.ALLOWED}
    pages = spark.createDataFrame([(i, "https://" + u) for i, u in enumerate(bad + good)], "page_id long, url string")
    right = sum((r.verdict == "block") == (r.page_id < len(bad)) for r in urls.judge(pages).collect())
    assert right >= 18
