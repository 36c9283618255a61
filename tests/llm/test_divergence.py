"""The audit of sources against a plain restatement, on small made-up texts."""

import random
import re
from collections import Counter, defaultdict

from tripstar.llm import divergence

SCHEMA = "doc_id long, text string, lang string, source string, term string, n long"
TERM = re.compile("[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def made_up_rows():
    """Made-up texts in three languages, with copies in and across sources, and nulls in any column."""
    draw = random.Random(8)
    words = ["".join(draw.choices("aBcdéßλ", k=draw.randint(1, 4))) for _ in range(120)]
    rows = []
    for _ in range(150):
        text = draw.choice((" ", "1", "\x00", "-")).join(draw.choices(words, k=draw.randint(0, 60)))
        for _ in range(draw.choice((1, 1, 1, 2, 9))):
            rows.append((text, draw.choice(("en", "en", "de", None, "")), draw.choice(("web", "books", None, "", "Web"))))
    rows += [(None, "en", "nothing"), ("", "en", "nothing"), (" 12 _", "xx", "a"), ("one two", "xx", "b"), ("word " * 5000, "en", "web")]
    return rows


def restated(rows, least, top):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    counts, docs, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        text, lang, source = text or "", lang or "", source or ""
        terms = [t.translate(lower) for t in TERM.findall(text)]
        sources[lang].add(source)
        counts[lang, source].update(terms)
        docs[lang].update(set(terms))
    out = set()
    gap = lambda p, q: (p - q) ** 2 // q
    for lang, names in sources.items():
        kept = [t for t, n in docs[lang].items() if n >= least]
        share = lambda c: {t: 1 + 10**9 * (c[t] + 1) // (sum(c[x] for x in kept) + len(kept)) for t in kept}
        shares = {s: share(counts[lang, s]) for s in names}
        whole = share(sum((counts[lang, s] for s in names), Counter()))
        for s, p in shares.items():
            pairs = sorted((-sum(gap(p[t], shares[o][t]) for t in kept), o.encode(), o) for o in names if o != s)
            terms = sorted((-gap(p[t], whole[t]), t.encode(), t) for t in kept if counts[lang, s][t] and p[t] > whole[t])
            for part, found in (("pair", pairs), ("term", terms[:top])):
                out |= {(lang, s, part, item, -value, rank) for rank, (value, _, item) in enumerate(found, 1)}
    return out


def test_audit_of_made_up_sources(spark, monkeypatch):
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, *r, "clash", 7) for i, r in enumerate(rows)], SCHEMA).repartition(4)
    for least, top in ((3, 200), (20, 4)):
        got = divergence.audit(docs, least, top).collect()
        assert len(got) == len(set(got))
        assert {tuple(r) for r in got} == restated(rows, least, top)


def test_equal_texts_are_brought_together(spark):
    rows = [(1, "Aa b", "en", "x"), (2, "Aa b", "en", "x"), (3, "Aa b", "en", None), (4, "Aa b", "de", "x"), (5, "aa b", "en", "x")]
    found = divergence.collapse(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()
    assert sorted((r.lang, r.text, sorted(map(tuple, r.copies))) for r in found) == [
        ("de", "Aa b", [("x", 1)]), ("en", "Aa b", [("", 1), ("x", 2)]), ("en", "aa b", [("x", 1)])
    ]


def test_an_empty_table(spark):
    assert divergence.audit(spark.createDataFrame([], SCHEMA)).isEmpty()
