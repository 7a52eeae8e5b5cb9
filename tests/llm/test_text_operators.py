"""Text operators against brute force, on small rows made up for the tests."""

from __future__ import annotations

import itertools
import os
import random
import re

import numpy as np
import pytest

from quarry.llm import (
    chat_repair, contamination, encoding, hashing, near_duplicates, private_terms, quality_model, quality_rules,
    repeated_text, slack_packing, token_counts, token_matrices,
)

WORDS = [f"w{i}" for i in range(300)]


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


BASE = prose(1, 120)
# Nulls, blanks, repeated rows, a shared id, a copy, a near copy and a very long text.
ROWS = [
    (1, BASE, "en", "x"), (2, BASE, "en", "x"), (3, BASE + " tail", "en", None), (4, None, None, "x"), (5, "", "en", "x"),
    (None, prose(2, 40), "fr", "x"), (6, prose(3, 60), "fr", "x"), (6, prose(3, 60), "fr", "x"), (6, prose(4, 30), "fr", "x"),
    (7, "word", "en", "x"), (8, prose(5, 30_000), "en", "x"), (9, "aaa " * 50, "en", "x"), (10, "<|endoftext|> né x\n\n  y", "en", "x"),
]
SCHEMA = "doc_id long, text string, lang string, score string"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def vocabulary():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return token_counts.read_vocabulary(None)


def expected_ids(text):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_token_counts_equal_the_tokenizer(docs, none, vocabulary):
    rows = token_counts.count_tokens(docs, vocabulary).collect()
    assert len(rows) == len(ROWS)
    assert all(r.n_tokens == len(expected_ids(r.text)) for r in rows)
    assert token_counts.count_tokens(none, vocabulary).count() == 0


def test_long_white_space_is_encoded(vocabulary):
    encode = encoding.encoder(vocabulary)
    for text in ("a" + " " * 3_000_000 + "b", "\n" * 3_000_000, "x" + " \n" * 60_000 + "<|endoftext|> y", " " * 150_000 + "\x1c."):
        assert encoding.document_ids(encode, text).tolist() == [*expected_ids(text), encoding.END_ID]


def test_packed_pieces_restore_every_document(docs, none, vocabulary):
    rows = slack_packing.pack_documents(docs, vocabulary, capacity=256).collect()
    texts = sorted([*expected_ids(t), 1] for _, t, *_ in ROWS)
    assert sum(r.length for r in rows) == sum(map(len, texts))
    for _, group in itertools.groupby(sorted(rows, key=lambda r: (r.sequence_id, r.offset)), key=lambda r: r.sequence_id):
        end = 0
        for r in group:
            assert r.offset == end
            end += r.length
        assert end <= 256
    long = sorted((r for r in rows if r.doc_id == 8), key=lambda r: r.start)
    assert np.frombuffer(b"".join(r.token_ids for r in long), "<u4").tolist() == [*expected_ids(ROWS[10][1]), 1]
    assert slack_packing.pack_documents(none, vocabulary).count() == 0


def test_fullest_finds_the_best_sum():
    for seed in range(60):
        rng = random.Random(seed)
        lengths = [rng.randint(1, 20) for _ in range(8)]
        counts = {n: lengths.count(n) for n in lengths}
        chosen = slack_packing.fullest(counts, 30)
        first = max(lengths)
        rest = sorted(lengths)[:-1]
        best = max(first + sum(c) for k in range(8) for c in itertools.combinations(rest, k) if first + sum(c) <= 30)
        assert sum(n * k for n, k in chosen.items()) == best
        assert all(k <= counts[n] for n, k in chosen.items())


def test_matrix_rows_hold_all_ids_and_reset_positions(docs, vocabulary):
    parts = {}
    for r in token_matrices.token_matrices(docs, vocabulary, capacity=128).collect():
        ids, positions = np.frombuffer(r.input_ids, "<u4"), np.frombuffer(r.positions, "<u4")
        assert len(ids) == 128
        for doc, start, a, b in zip(r.doc_ids, r.starts, r.segment_ends, r.segment_ends[1:]):
            parts[doc, start] = ids[a:b].tolist()
            assert positions[a:b].tolist() == list(range(b - a))
    assert sum((parts[k] for k in sorted(k for k in parts if k[0] == 8)), []) == [*expected_ids(ROWS[10][1]), 1]


def test_best_fit_takes_the_tightest_row():
    assert token_matrices.best_fit([6, 5, 4, 3, 2], 10) == [[0, 2], [1, 3, 4]]


def test_contamination_marks_windows_in_blocks(spark, docs, none):
    words = BASE.split()
    items = [(1, " ".join(words[5:25]).upper()), (2, "word"), (3, None), (None, BASE), (4, "!?"), (5, " ".join(words[60:73]))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for block_words in (1_000_000, 5):
        found = {r.doc_id: r.contamination for r in contamination.find_contamination(docs, benchmark, block_words=block_words).collect()}
        assert found[1].hits == [*range(5, 25), *range(60, 73)] and found[1]["items"] == ["1", "5"]
        assert [BASE[s.start : s.end] for s in found[1].spans] == words[5:25] + words[60:73]
        assert found[7].hits == [0] and found[4].n_words == 0 and found[5].hits == []
    assert contamination.find_contamination(none, benchmark).count() == 0
    assert contamination.find_contamination(docs, benchmark.limit(0)).count() == len(ROWS)


def test_near_duplicates_share_a_class(docs, none):
    rows = near_duplicates.near_duplicate_groups(docs).collect()
    classes = {(r.doc.id, r.doc.text_hash): r.class_id for r in rows}
    assert len(rows) == len(ROWS)
    assert {c for (i, _), c in classes.items() if i in (1, 2, 3)} == {1}
    assert all(c == i for (i, _), c in classes.items() if i not in (1, 2, 3))
    assert near_duplicates.near_duplicate_groups(none).count() == 0


def test_edited_copies_are_one_group_with_all_links(spark):
    # A made-up text and copies of it, each with two words changed, and one that differs only in case.
    rng, texts = random.Random(8), [" ".join(BASE.split()[:100])]
    for i in range(300):
        words = BASE.split()[:100]
        for at in rng.sample(range(100), 2):
            words[at] = f"edit{i}"
        texts.append(" ".join(words))
    texts += [texts[1].upper(), texts[2]]
    runs = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in (t.lower().split() for t in texts)]
    different = range(len(texts) - 1)
    links = [sum(texts[j] != texts[i] and len(a & runs[j]) / len(a | runs[j]) >= 0.8 for j in different) for i, a in enumerate(runs)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    for block_texts in (2_000, 70):
        rows = near_duplicates.near_duplicate_groups(docs, block_texts=block_texts).collect()
        assert {r.doc.id: r.n_links for r in rows} == dict(enumerate(links))
        assert {r.class_id for r in rows} == {0}


def test_shared_boilerplate_joins_no_family_and_loses_no_link(spark):
    # Made-up pages: half of each is one template; every fifth page has an edited copy.
    template, texts = prose(50, 100), []
    for i in range(1_000):
        own = [f"p{i}x{k}" for k in range(100)]
        texts.append(f"{template} {' '.join(own)}")
        if i % 5 == 0:
            own[40] = own[70] = "edited"
            texts.append(f"{template} {' '.join(own)}")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(6)
    signed = spark.createDataFrame([(i, near_duplicates.signature(near_duplicates.shingles(t))) for i, t in enumerate(texts)], "text_id long, labels binary")
    pairs = {(r.a, r.b) for r in near_duplicates._candidates(signed, 0.8).collect()}
    expected = {(i + 1, i) for i in range(0, len(texts), 6)}
    assert pairs == expected
    rows = {r.doc.id: (r.class_id, r.n_links) for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert rows == {i: (i - (i % 6 == 1), int(i % 6 < 2)) for i in range(len(texts))}


def test_a_copy_edited_where_its_labels_come_from_is_linked(spark):
    # A made-up text and a copy that is edited in 60 of the places whose hashes are the smallest.
    words = [f"w{i}" for i in range(3_000)]
    runs = hashing.window_hashes(hashing.word_hashes(" ".join(words)), near_duplicates.SHINGLE_WORDS)
    edited, places = list(words), []
    for at in (runs[None, :] * near_duplicates._FACTORS).argmin(axis=1).tolist():
        if len(places) < 60 and all(abs(at - p) > 4 for p in places):
            places.append(at)
            edited[at + 2] = f"edit{at}"
    texts = [" ".join(words), " ".join(edited)]
    a, b = map(near_duplicates.shingles, texts)
    assert len(np.intersect1d(a, b)) / len(np.union1d(a, b)) >= near_duplicates.SIMILARITY
    same = sum(x == y for x, y in zip(near_duplicates.signature(a), near_duplicates.signature(b)))
    assert same < near_duplicates.least_agreement(near_duplicates.SIMILARITY)
    docs = spark.createDataFrame([*enumerate(texts), (2, prose(9, 300))], "doc_id long, text string")
    rows = {r.doc.id: (r.class_id, r.n_links) for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert rows == {0: (0, 1), 1: (0, 1), 2: (2, 0)}


def test_similar_sets_share_a_telling_part():
    rng, common = np.random.default_rng(5), np.zeros(1 << near_duplicates.COMMON_BITS, np.uint8)
    common[rng.integers(0, len(common), len(common) // 4)] = 9
    for similarity in (0.5, 0.8, 0.95):
        for size in [*range(1, 70), 127, 128, 129, 500, 3_000]:
            a = rng.integers(0, 2**64, size, dtype=np.uint64)
            for removed in {0, int(size * (1 - similarity) / 2 + 1e-6), int(size * (1 - similarity) + 1e-6)}:
                # As many new values as the similarity still allows.
                added = int((size - removed) / similarity - size + 1e-6)
                b = np.concatenate([a[removed:], rng.integers(0, 2**64, added, dtype=np.uint64)])
                parts = [near_duplicates.telling_parts(np.unique(x), common, similarity) for x in (a, b)]
                assert len(np.intersect1d(*parts)), (similarity, size, removed)


def test_many_texts_with_a_part_are_not_paired_one_by_one(spark):
    # 100 texts share two parts, two others share a third.
    rows = [(part, i, 50, i) for part in (7, 8) for i in range(100)] + [(9, 200, 50, 200), (9, 201, 50, 201)]
    edges = near_duplicates._starred(spark.createDataFrame(rows, "part long, text_id long, size int, family long")).collect()
    assert sorted((r.a, r.b, r.others) for r in edges) == [*((i, 0, True) for i in range(1, 100)), (201, 200, False)]


def test_repeated_windows_are_cut_once(docs, none):
    rows = {}
    for r in repeated_text.remove_repeated(docs).collect():
        rows.setdefault(r.doc_id, []).append((r.n_words, r.n_removed, r.kept_text))
    assert rows[1] == [(120, 0, BASE)] and rows[2] == [(120, 120, "")] and rows[3] == [(121, 120, "tail")]
    assert rows[4] == [(0, 0, "")] and rows[9] == [(50, 49, "aaa")]
    assert rows[10][0][2] == "<|endoftext|> né x y"
    assert repeated_text.remove_repeated(none).count() == 0


def test_repeated_windows_match_a_plain_search(spark):
    # Made-up texts that share passages, some twice in one text, some by a few words too short.
    rng, parts = random.Random(6), [prose(s, n) for s, n in ((11, 45), (12, 20), (13, 19), (14, 70))]
    texts = [" ".join(rng.choice([*parts, prose(rng.randrange(10**6), 15)]) for _ in range(rng.randint(0, 5))) for _ in range(80)]
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        words, gone = text.split(), set()
        for at in range(len(words) - 19):
            window = tuple(words[at : at + 20])
            gone |= set(range(at, at + 20)) if window in seen else set()
            seen.add(window)
        expected[i] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in repeated_text.remove_repeated(docs).collect()} == expected


def test_anchor_hashes_are_those_of_the_anchors():
    for n in (0, 19, 20, 21, 200):
        words = repeated_text.word_hashes(prose(n, n))
        assert repeated_text.anchor_hashes(words).tolist() == repeated_text.anchors(words)[0].tolist()


def test_windows_are_compared_in_runs_with_one_anchor():
    every = np.full((2, 2**repeated_text.SKETCH_BITS // 8), 255, np.uint8)
    for text in (prose(3, 5000), "aaa " * 50, prose(4, 20), prose(5, 19), ""):
        words = repeated_text.word_hashes(text)
        hashes, places = repeated_text.anchors(words)
        anchor, starts, lengths = repeated_text.anchor_runs(words, every)
        assert np.repeat(anchor, lengths).tolist() == hashes.tolist()
        assert np.repeat(places[starts], lengths).tolist() == places.tolist()
        assert len(hashes) < 4000 or len(starts) < len(hashes) / 5


def test_a_phrase_said_over_and_over_is_compared_once_per_text():
    checks, starts = np.array([5, 9, 5, 5, 7]), np.arange(5)
    keys, _, _, lengths = repeated_text.settled(np.full(5, 3), checks, starts, np.full(5, 2))
    assert lengths.tolist() == [2, 2, -2, -2, 2]
    assert (keys == 3).tolist() == [True, True, False, False, True] and keys[2] != keys[3]


def test_spans_stand_in_order_of_start_and_kind(spark):
    # Made-up addresses: each mail name begins with an IP address, beside a term that gives it away.
    texts = [f"zorblat {prose(s, 20)} 10.0.0.7@mail.test" for s in range(5)] + [prose(s + 100, 50) for s in range(30)]
    spans = {r.doc.id: r.spans for r in private_terms.find_private_spans(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert [s.kind for s in spans[0]] == ["term", "email", "ip"] and spans[0][1].start == spans[0][2].start


def test_personal_data_and_disclosing_terms(spark, none):
    # Made-up names, addresses and numbers.
    texts = [f"{prose(s, 20)} contact zorblat at joe.x@mail.test now {prose(s + 50, 20)}" for s in range(5)]
    texts += [prose(s + 100, 50) for s in range(30)] + ["ask zorblat", "ip 10.0.0.256 and 10.0.0.7, card 4111 1111 1111 1111, call +1 (555) 010-9999", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc.id: r for r in private_terms.find_private_spans(docs).collect()}
    assert [s.kind for s in found[36].base] == ["ip", "card", "phone"]
    assert [(s.start, s.end, s.kind) for s in found[35].spans] == [(4, 11, "term")]
    clean = {r.doc_id: r.text for r in private_terms.sanitise(docs).collect()}
    assert clean[35] == "ask <term>" and "<email>" in clean[0] and clean[37] is None and len(clean) == len(texts)
    assert private_terms.find_private_spans(none).count() == 0


def test_distant_terms_of_rare_addresses_are_found(spark):
    # Made-up names and addresses: each address stands in one text only, far from the term.
    far = " ".join(["some", "other", "plain", "words", "here", "again"] * 20)
    texts = [f"zorblat {far} {prose(s, 20)} mail {name}@quix.test" for s, name in enumerate(("ann", "bob", "cy", "di"))]
    texts += [f"{far} {prose(s + 100, 50)} mail" for s in range(40)] + ["ask zorblat"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    clean = {r.doc_id: r.text for r in private_terms.sanitise(docs).collect()}
    assert clean[44] == "ask <term>" and clean[0].startswith("<term> some other") and clean[10] == texts[10]


def test_quality_rules_match_plain_counts(docs, none):
    for r in quality_rules.judge_quality(docs).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", r.text or "")
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        repeated = {i + j for i, w in enumerate(windows) if len(words) < 1000 and windows.count(w) > 1 for j in range(5)}
        assert (r.rules.n_words, r.rules.n_repeat_words) == (len(words), len(repeated))
        assert r.rules.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
    assert quality_rules.judge_quality(none).count() == 0


def test_quality_model_separates_held_out_texts(spark, none):
    # Made-up junk: every word ends in symbols.
    rows = [(prose(s, 40) if s % 2 else " ".join(w + "###" for w in prose(s, 40).split()), s % 2) for s in range(200)]
    weights = quality_model.train(spark.createDataFrame(rows[:150] + [(None, 1), ("x", None)], "text string, quality int"))
    scored = quality_model.score(spark.createDataFrame(rows[150:], "text string, quality int"), weights).collect()
    assert all((r.score >= 0.3) == bool(r.quality) for r in scored)
    assert quality_model.score(none, weights).count() == 0


def test_chat_repair_is_cheapest_and_legal():
    assert chat_repair.repair([("user", "a"), ("assistant", "b")]) == (0, [("user", "a"), ("assistant", "b")])
    assert chat_repair.repair([("user", "a"), ("user", "b"), ("assistant", None)]) == (1, [("user", "a\nb"), ("assistant", "")])
    assert chat_repair.repair([]) == (0, [])
    for roles in itertools.product(["system", "user", "assistant", None], repeat=4):
        _, turns = chat_repair.repair([(r, str(i)) for i, r in enumerate(roles)])
        fixed = [r for r, _ in turns]
        assert all(b in chat_repair.NEXT[a] for a, b in zip(["", *fixed], fixed)) and fixed[-1] == "assistant"
        assert "".join(t for _, t in turns).replace("\n", "") == "0123"
