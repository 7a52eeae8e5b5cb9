"""Source distances against direct sums over all terms, on small rows made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from quarry.llm import source_divergence

SCHEMA = "source string, text string, lang string, rank int, value string, kept string"


def expected(rows, min_docs, top):
    docs = [(lang or "", source or "", [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")])
            for source, text, lang, *_ in rows]
    out = set()
    for lang in {d[0] for d in docs}:
        mine = [d for d in docs if d[0] == lang]
        seen = Counter(t for d in mine for t in set(d[2]))
        kept = sorted(t for t, n in seen.items() if n >= min_docs)
        counts = defaultdict(Counter)
        for _, source, found in mine:
            counts[source].update(t for t in found if t in set(kept))
        shares = lambda c: {t: 1 + 10**9 * (c[t] + 2) // (sum(c.values()) + 2 * len(kept)) for t in kept}
        gap = lambda p, q: (p - q) ** 2 // (p + q)
        p, q = {s: shares(c) for s, c in counts.items()}, shares(sum(counts.values(), Counter()))
        for s in p:
            pairs = sorted((-sum(gap(p[s][t], p[o][t]) for t in kept), o) for o in p if o != s)
            typical = sorted((-gap(p[s][t], q[t]), t) for t in kept if counts[s][t] and p[s][t] > q[t])[:top]
            out |= {(lang, s, part, item, -v, i + 1) for part, found in (("pair", pairs), ("term", typical)) for i, (v, item) in enumerate(found)}
    return out


def test_distances_equal_direct_sums(spark):
    rng = random.Random(3)
    words = ["Alpha", "beta", "ÉTÉ", "été", "x", "don't", "a1b", "née", "zz", " ", "Ω"]
    rows = [(rng.choice(["s1", "s2", "s3", None]), " ".join(rng.choices(words, k=rng.randint(0, 12))), rng.choice(["en", "en", "fr", None])) for _ in range(120)]
    # A long text, texts without terms, a source without kept terms, a language without any, and repeated rows.
    rows += [("s1", "beta Alpha " * 20_000, "en"), ("s4", "12 34", "en"), ("s5", "rareword", "en"), ("s1", None, "de"), ("s2", "once", "de"), ("", "", "fr")] + rows[:5]
    rows = [(*r, 1, "v", "k") for r in rows]
    found = source_divergence.source_divergence(spark.createDataFrame(rows, SCHEMA).repartition(4), min_docs=4, top_terms=3)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got)) and set(got) == expected(rows, 4, 3)


def test_no_documents_give_no_rows(spark):
    assert source_divergence.source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0
