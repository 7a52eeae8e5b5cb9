"""Searches in texts against slow, plain versions of the same rules, on random texts made up for the tests."""

from __future__ import annotations

import random
import re

from quarry.llm import contamination, private_terms

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower_ascii(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def test_contamination_matches_a_plain_search(spark):
    # Few different words, so that windows overlap, repeat and nearly match.
    rng = random.Random(7)
    text = lambda n: rng.choice([" ", ", ", "-"]).join(rng.choices(["A", "b", "é", "Ñu"], k=n))
    items = [(f"i{i}", text(n)) for i, n in enumerate([3, 5, 13, 14, 20, 40, 0])] + [("i1", "b b b b"), ("none", None), (None, "A b")]
    texts = [None, "", "?!", *(text(rng.randrange(1, 60)) for _ in range(60))]
    texts += [f"{text(9)} {items[5][1]} {text(300)}", f"{items[4][1]} x {items[3][1]}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    found = contamination.find_contamination(docs, spark.createDataFrame(items, "item_id string, text string"), out_col="found", block_words=30)
    rows = {r.doc_id: r for r in found.select("doc_id", "found", contamination.contaminated("found").alias("verdict")).collect()}
    for doc, value in enumerate(texts):
        words, hits, held = WORD.findall(lower_ascii(value)), set(), set()
        for item, item_text in items:
            wanted = WORD.findall(lower_ascii(item_text))
            size = min(13, len(wanted))
            windows = [wanted[i : i + size] for i in range(len(wanted) - size + 1)] if wanted and item else []
            places = [i for i in range(len(words)) for w in windows if words[i : i + size] == w]
            hits.update(i + k for i in places for k in range(size))
            held.update([item] if places else [])
        got = rows[doc]
        assert (got.found.n_words, got.found.hits, got.found["items"]) == (len(words), sorted(hits), sorted(held))
        assert got.verdict == (len(hits) > 0 and 20 * len(hits) >= len(words))


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m, d: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m, d: all(int(p) <= 255 for p in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m, d: 14 <= len(d) <= 19 and luhn(d)),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m, d: 10 <= len(d) <= 15),
}


def test_personal_data_matches_plain_patterns():
    rng = random.Random(11)
    # No real data: random characters and fragments that make or break a match.
    parts = ["a", "Z", "@", ".", "-", " ", "+", "(", ")", "1", "25", "256", "0", "é", "@b.c", "1.2.3.4", "+57 300 ", "4111 1111 1111 111", "\n", "٣"]
    found = dict.fromkeys(PLAIN, 0)
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randrange(1, 25)))
        expected = []
        for order, (kind, (pattern, valid)) in enumerate(PLAIN.items()):
            spans = [m.span() for m in re.finditer(pattern, text) if valid(m[0], re.sub(r"[^0-9]", "", m[0]))]
            expected += [(a, order, b, kind) for a, b in spans]
            found[kind] += len(spans)
        assert sorted(private_terms.find_entities(text)) == sorted((a, b, kind) for a, _, b, kind in expected), text
    assert min(found.values()) > 100
