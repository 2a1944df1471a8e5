"""Periodic passages, differences between sources and shared lines, against direct versions of their rules."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from storelens.llm import line_dedup, periodic_runs, source_divergence

SCHEMA = "doc_id long, text string, lang string, source string, runs string, total long, holder long"
SHARED = "A line that several of the documents share"
# Made up for the tests: repetitions, shared lines, odd white space, nulls and repeated rows.
TEXTS = {
    1: "a b c " * 5 + "d", 2: "x " * 9, 3: "", 4: None, 5: "one two three", 6: f"{SHARED}\nown line\n{SHARED}  ",
    7: f"\t{SHARED.upper()}\r\nother", 8: f"{SHARED}\n\n{SHARED}", 9: "é ß " * 12 + "\n" + "é" * 19, 10: "é" * 19 + "\nÉ é",
    11: "é" * 19 + "\n \n", 12: "so it goes and " * 30_000, 13: "é" * 20, 14: "é" * 20, 15: "é" * 20 + "\nend", 16: " \n\n ",
}


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, (None, "en", "de")[i % 3], (None, "s1", "s2", "s3")[i % 4], "r", 1, 2) for i, t in TEXTS.items()]
    return spark.createDataFrame([*rows, rows[5], (None, f"{SHARED}\nno id", "en", "s9", "r", 1, 2)], SCHEMA).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def direct_runs(words, least, periods):
    found = []
    for q in range(1, len(words) // periods + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            length = i - start + q
            smaller = any(words[start:start + length - d] == words[start + d:start + length] for d in range(1, q))
            if i > start and length >= max(least, periods * q) and not smaller:
                found.append((start, length, q))
            i += i == start
    return sorted(found, key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("least, periods", [(6, 4), (2, 2), (9, 3)])
def test_runs_of_random_words(least, periods):
    rng = random.Random(least)
    for _ in range(1500):
        n, kinds = rng.randint(0, 50), rng.choice([1, 2, 2, 3, 5])
        words = [rng.randrange(kinds) for _ in range(n)]
        if n > 5 and rng.random() < 0.5:
            a, p = rng.randrange(n), rng.randint(1, 8)
            words = words[:a] + [words[a + (i - a) % p] for i in range(a, n)]
        assert periodic_runs.find_runs(np.array(words, dtype=np.int64), least, periods) == direct_runs(words, least, periods)


def test_run_report(docs, empty):
    got = periodic_runs.run_report(docs).collect()
    assert len(got) == len(TEXTS) + 2
    for r in got:
        words = (TEXTS.get(r.doc_id, f"{SHARED}\nno id") or "").encode().split()
        runs = [(0, len(words), 4)] if r.doc_id == 12 else direct_runs(words, 6, 4)
        assert r.n_runs == len(runs)
        gone = {i for s, n, q in runs for i in range(s + q, s + n)}
        left = b" ".join(w for i, w in enumerate(words) if i not in gone)
        assert r.collapsed_sha256 == hashlib.sha256(left).hexdigest()
        assert r.runs_sha256 == hashlib.sha256("".join(f"{s},{n},{q}\n" for s, n, q in runs).encode()).hexdigest()
        best = max(runs, key=lambda x: (x[1] / x[2], -x[0], -x[2]), default=(None,) * 3)
        assert (r.start, r.length, r.period) == best
        assert r.exponent_milli == (1000 * best[1] // best[2] if runs else None)
    assert periodic_runs.run_report(empty).count() == 0


def test_shared_lines(docs, empty, monkeypatch):
    rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]

    def key(line):
        return lower(line.strip(" \t\n\r\x0b\x0c"))

    held = defaultdict(list)
    for doc_id, text in rows:
        for k in {key(line) for line in (text or "").split("\n")}:
            held[k].append(doc_id)

    def stays(line, doc_id):
        owners = held[key(line)]
        return len(key(line)) < 20 or len(owners) < 3 or doc_id == max(i for i in owners if i is not None)

    want = Counter()
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        left = [x for x in lines if stays(x, doc_id)]
        want[doc_id, len(lines), len(lines) - len(left), "\n".join(left).encode()] += 1
    assert sum(n * k[2] for k, n in want.items()) >= 6
    monkeypatch.setattr(line_dedup, "SHARD_LINES", 1)
    got = line_dedup.drop_shared_lines(docs).collect()
    assert Counter((r.doc_id, r.n_lines, r.n_dropped, bytes(r.kept)) for r in got) == want
    assert line_dedup.drop_shared_lines(empty).count() == 0


def test_perfect_hash_gives_each_line_its_own_place():
    rng = np.random.default_rng(5)
    low, high, counts, holders = (rng.integers(0, 2**63, 50_000).astype(np.uint64) for _ in range(4))
    low[:100] = low[0]  # lines may share half of their hash
    shard = line_dedup.Shard.build(low, high, counts.view(np.int64), holders.view(np.int64))
    assert sorted(shard.places(low, high)) == list(range(50_000))
    found = shard.look_up(low, high)
    assert (found[0] == counts.view(np.int64)).all() and (found[1] == holders.view(np.int64)).all()
    assert not shard.look_up(high, low)[0].any()


def direct_divergence(rows, least):
    counts, found, groups = defaultdict(Counter), defaultdict(Counter), set()
    for lang, source, text in rows:
        lang, source = lang or "", source or ""
        groups.add((lang, source))
        terms = [lower(t) for t in re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts[lang, source].update(terms)
        found[lang].update(set(terms))
    out = set()
    for lang, source in groups:
        kept = [t for t, n in found[lang].items() if n >= least]
        others = {s: counts[lang, s] for x, s in groups if x == lang}

        def share(own):
            n = sum(own[t] for t in kept)
            return {t: 1 + 10**9 * (own[t] + 2) // (n + 2 * len(kept)) for t in kept}

        p, usual = share(others[source]), share(sum(others.values(), Counter()))
        far = {s: sum((p[t] - q) ** 2 // (p[t] + q) for t, q in share(c).items()) for s, c in others.items() if s != source}
        more = {t: (p[t] - usual[t]) ** 2 // (p[t] + usual[t]) for t in kept if others[source][t] and p[t] > usual[t]}
        for part, items, most in (("pair", far, len(far)), ("term", more, 10)):
            ranked = sorted(items.items(), key=lambda x: (-x[1], x[0]))[:most]
            out |= {(lang, source, part, item, value, i + 1) for i, (item, value) in enumerate(ranked)}
    return out


@pytest.mark.parametrize("cells", [1 << 20, 16])
def test_source_divergence(spark, docs, empty, monkeypatch, cells):
    monkeypatch.setattr(source_divergence, "CELLS", cells)
    rng = random.Random(1)
    words = [f"wort{chr(97 + i)}é" for i in range(26)] + ["Ünique", "THE", "the", "a1b"]
    rows = [(rng.choice(["en", "de", None]), f"s{rng.randrange(5)}", " ".join(rng.choices(words[rng.randrange(9):], k=rng.randrange(30))))
            for _ in range(300)] + [("fr", "lonely", "mot"), ("fr", "other", None), ("en", "silent", "")]
    table = spark.createDataFrame(rows, "lang string, source string, text string")
    assert {tuple(r) for r in source_divergence.source_divergence(table).collect()} == direct_divergence(rows, 10)
    few = [(r.lang, r.source, r.text) for r in docs.collect()]
    assert {tuple(r) for r in source_divergence.source_divergence(docs).collect()} == direct_divergence(few, 10)
    assert source_divergence.source_divergence(empty).count() == 0


def test_shares_are_exact_for_large_counts():
    counts, whole = np.array([2, 10**13 + 7, 8 * 10**15]), np.array([9 * 10**15 - 1] * 3)
    assert source_divergence.shares(counts, whole).tolist() == [1 + 10**9 * int(c) // int(w) for c, w in zip(counts, whole)]
