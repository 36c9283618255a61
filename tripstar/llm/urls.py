"""URL filters: allow and block rules, and a classifier for the urls that no rule fits.

The classifier is a logistic regression on hashed character n-grams of host and
path, learnt from a small table of labelled urls.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstar.llm import text as T

#: (verdict, host and path) of the rules in force.
RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)
#: Made-up urls of the kinds to block: gambling, adult content, spam, counterfeit medicine, trackers, malware.
BLOCKED = """
luckycasino.test/roulette casinopalace.test/slots/welcome-bonus megajackpot.test/casino royalpoker.test/tables/holdem
pokerstakes.test/signup betting-odds.test/football livebetting.test/horses slotmachines.test/free-spins
hotgirls.test/webcam sexvideos.test/amateur nudecams.test/live xxxmovies.test/category/teen pornclips.test/watch
adultdating.test/hookup escortlist.test/city
cheapviagra.test/order cialis-pharmacy.test/no-prescription dietpills.test/discount steroids-shop.test/buy-cheap
replica-watches.test/rolex paydayloan.test/instant-cash quickloans.test/apply backlinks-seo.test/buy spamoffers.test/deal
adtracker.test/pixel.gif clicktracking.test/redirect/ads bannerads.test/popup affiliate-clicks.test/offer
crackedsoftware.test/keygen torrentcrack.test/serial malware-download.test/setup.exe phishing-bank.test/verify-account
""".split()
#: Made-up urls of ordinary pages.
ALLOWED = """
citylibrary.test/opening-hours gardening.test/roses/pruning localnews.test/politics/council university.test/physics/courses
weatherstation.test/forecast/tomorrow cookbook.test/soups/lentil artmuseum.test/exhibitions medieval-history.test/castles
softwaredocs.test/guide/install cyclingclub.test/routes/alps lisbontravel.test/trams bookshop.test/novels
orchestra.test/concerts marinebiology.test/corals primaryschool.test/calendar hospital.test/departments/cardiology
cartography.test/projections publicradio.test/programmes parliament.test/debates farmhouse.test/cheese
northernlights.test/photos theatre.test/tickets astronomy.test/planets/saturn philosophy.test/essays/ethics
birdwatching.test/species/heron railways.test/timetable woodworking.test/joints mathematics.test/proofs
chessclub.test/openings filmreviews.test/drama knitting.test/patterns/scarf linguistics.test/grammar/verbs
volunteers.test/about recycling.test/glass architecture.test/bridges hiking.test/trails/coast
pottery.test/glazes genealogy.test/archives economics.test/papers/trade childrensbooks.test/authors
""".split()
SLOTS = 1 << 16


def grams(hosts: list[str], paths: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Slots of all runs of 3 to 5 characters of each host and path, and where those of each url start."""
    texts = [f"^{h}$ {p}$" for h, p in zip(hosts, paths, strict=True)]
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    offsets = np.concatenate(([0], np.cumsum([len(t.encode()) for t in texts]))).astype(int)
    of = np.repeat(np.arange(len(texts)), np.diff(offsets))
    starts = np.arange(len(data))
    slots, owner = [], []
    for width in (3, 4, 5):
        inside = starts[: max(len(data) - width + 1, 0)]
        inside = inside[of[inside] == of[inside + width - 1]]
        slots.append((T.hash_bytes(data, inside, inside + width) % np.uint64(SLOTS)).astype(int))
        owner.append(of[inside])
    return np.concatenate(slots), np.concatenate(owner)


def split(url: str) -> tuple[str, str]:
    host, slash, path = url.partition("/")
    return host, slash + path


def fit(blocked: list[str], allowed: list[str], rounds: int = 300, rate: float = 2.0, shrink: float = 1e-4) -> np.ndarray:
    """Weights of the n-gram slots, with the constant at the end, from two lists of host and path."""
    slots, owner = grams(*map(list, zip(*map(split, [*blocked, *allowed]), strict=True)))
    y = np.repeat([1.0, 0.0], [len(blocked), len(allowed)])
    size = np.sqrt(np.bincount(owner, minlength=len(y)))
    weights = np.zeros(SLOTS + 1)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.bincount(owner, weights[slots], len(y)) / size - weights[-1]))
        step = (y - p) / len(y)
        weights[:-1] += rate * (np.bincount(slots, (step / size)[owner], SLOTS) - shrink * weights[:-1])
        weights[-1] += rate * step.sum()
    return weights


def judge(pages: DataFrame, rules: tuple[tuple[str, str], ...] = RULES, blocked: list[str] = BLOCKED, allowed: list[str] = ALLOWED) -> DataFrame:
    """One row per page: ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``score``.

    A rule fits its host and all its subdomains where the path starts with the
    rule's; the longest rule that fits decides. Other urls are blocked from a score
    of 0.5. A null url, or one without ``://``, has an empty host and path. Other
    columns are ignored; repeated rows are judged alike.
    """
    weights = fit(blocked, allowed)

    @F.arrow_udf("double")
    def scored(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        slots, owner = grams(hosts.to_pylist(), paths.to_pylist())
        n = np.maximum(np.bincount(owner, minlength=len(hosts)), 1)
        return pa.array(1 / (1 + np.exp(-np.bincount(owner, weights[slots], len(hosts)) / np.sqrt(n) - weights[-1])), pa.float64())

    part = lambda k: F.coalesce(F.regexp_extract("url", r"(?s)^.*?://([^/?#]*)([^?#]*)", k), F.lit(""))
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    rows = pages.select("page_id", F.translate(part(1), upper, lower).alias("host"), part(2).alias("path"))
    rule, verdict = F.lit(None).cast("string"), F.when(F.col("score") >= 0.5, "block").otherwise("allow")
    for said, name in sorted(rules, key=lambda r: len(r[1])):
        host, path = split(name)
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(path)
        rule, verdict = F.when(fits, name).otherwise(rule), F.when(fits, said).otherwise(verdict)
    return rows.withColumn("score", scored("host", "path")).select("page_id", "host", "path", rule.alias("rule"), verdict.alias("verdict"), "score")
