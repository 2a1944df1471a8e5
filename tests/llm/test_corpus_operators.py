"""Corpus operators on small made-up rows, against direct versions of their rules."""

import hashlib
import os
import zlib
from collections import Counter
from math import log10

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from storelens.llm import (
    exact_dedup, license_scan, lm_scoring, mixing, near_dedup, packing, quality_rules, sharding, token_counts, warc, word_tokens,
)

SCHEMA = "doc_id long, text string, lang string, size int, hash string, value string"
STEM = " ".join(f"word{i}" for i in range(60))
# Made up for the tests: copies, near copies, odd white space, marks, nulls and a repeated row.
TEXTS = {
    1: STEM, 2: STEM.upper(), 3: STEM + " tail", 4: "", 5: None, 6: "one two", 7: "One  two\n", 8: "É é " * 40,
    9: "a\nb\na\n\x0b\nb", 10: "<|endoftext|> x  y   z <|endoftext|>", 11: "#$% && | " * 20, 12: "ab " * 30_000,
    13: "Released under the MIT License.\n\nmore", 14: "licensed under cc by nc 4 0", 15: " ", 16: "x" * 70_000 + " it's 12345",
}


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", 1, "h", "v") for i, t in TEXTS.items()]
    return spark.createDataFrame([*rows, rows[0], (None, "no id", "en", 1, "h", "v")], SCHEMA).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def words(text):
    return (text or "").encode().split()


def tokenizer(name):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    return path, Tokenizer.from_file(path)


def test_exact_duplicates(docs, empty):
    got = exact_dedup.exact_duplicates(docs).collect()
    assert len(got) == len(TEXTS) + 2
    texts = {**TEXTS, None: "no id"}
    for r in got:
        same = [i for i in texts if lower(texts[i]) == lower(texts[r.doc_id])]
        assert r.keep_id == max((i for i in same if i is not None), default=None)
        assert r.kept == (r.doc_id == r.keep_id)
        assert r.text_sha256 == hashlib.sha256(lower(texts[r.doc_id]).encode()).hexdigest()
    assert exact_dedup.exact_duplicates(empty).count() == 0
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len({lower(t) for t in texts.values()})


def test_overfull_buckets_split_and_the_directory_doubles():
    directory = exact_dedup.split_buckets({0: 10, 1: 10, 40_000: 10}, capacity=10)
    assert len(directory) == 1 << 16 and len({directory[0], directory[1], directory[40_000]}) == 3
    assert exact_dedup.split_buckets({}, capacity=10) == [0]


def test_packing_round_trip(docs, empty):
    path, own = tokenizer("word_bpe_49k.json")
    rows = docs.where("doc_id is not null").distinct()
    got = packing.pack_documents(rows, path, capacity=64).collect()
    pieces = {}
    for i, t in TEXTS.items():
        ids = [*own.encode(t or "", add_special_tokens=False).ids, 0]
        for k in range(0, len(ids), 64):
            pieces[i, k // 64] = (k, len(ids[k:k + 64]), zlib.crc32(np.array(ids[k:k + 64], "<u4").tobytes()))
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in got} == pieces
    ends = Counter()
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 64
    assert packing.pack_documents(empty, path).count() == 0


def test_packing_plan_places_every_piece_tightly():
    rng = np.random.default_rng(3)
    counts = Counter(int(x) for x in rng.integers(1, 101, 5000))
    room, seen = Counter(), Counter()
    for length, first, last, sequence, each, _ in packing.plan_sequences(counts, 100):
        for n in range(last - first + 1):
            room[sequence + n // each] += length
        seen[length] += last - first + 1
    assert seen == counts and max(room.values()) <= 100
    assert len(room) <= 1.03 * sum(k * v for k, v in counts.items()) / 100 + 1


def test_shards_are_even_and_numbered_without_gaps(spark, empty):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("é"), (F.col("id") % 50).cast("int")).alias("text"))
    got = sharding.shard_by_bytes(docs, shards=7).collect()
    load, places = Counter(), {}
    for r in got:
        assert r.size == 2 * (r.doc_id % 50) + 16
        load[r.shard] += r.size
        places.setdefault(r.shard, []).append(r.place)
    assert len(got) == 4000 and max(load.values()) - min(load.values()) < 200
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    assert sharding.shard_by_bytes(empty).count() == 0


def test_rebalancing_for_one_more_shard_moves_few_slots():
    sizes = {i: 10 + i % 7 for i in range(1000)}
    old = sharding.rebalance(sizes, 9)
    new = sharding.rebalance(sizes, 10, old)
    assert sum(old[s] != new[s] for s in sizes) < 130


def test_a_kept_slot_map_is_edited(spark, tmp_path):
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("x"), (F.col("id") % 90).cast("int")).alias("text"))
    path = f"file://{tmp_path}/map"

    def shards(rows, n):
        return {r.doc_id: r.shard for r in sharding.shard_by_bytes(rows, n, slots=512, map_path=path).collect()}

    first, more, grown = shards(docs.limit(5000), 7), shards(docs, 7), shards(docs, 8)
    version, held = sharding.read_map(spark, path)
    assert version == 3 and sorted(held) == list(range(512))
    assert sum(first[i] != more[i] for i in first) < 0.1 * len(first)
    assert sum(more[i] != grown[i] for i in more) < 0.25 * len(more)


def test_licenses(docs, empty):
    got = {r.doc_id: r for r in license_scan.scan_licenses(docs).collect()}
    assert (got[13].base_labels, got[13].labels, got[13].score, got[13].first_word) == ("mit", "mit", 1.0, 3)
    assert (got[14].base_labels, got[14].labels) == ("cc-by", "cc-by,cc-by-nc")
    assert (got[5].n_words, got[5].n_base, got[5].first_word, got[5].labels, got[5].score) == (0, 0, None, "", 0.0)
    assert license_scan.scan_licenses(empty).count() == 0


def test_archives_round_trip(spark, tmp_path):
    # Made-up pages: equal, empty and null payloads, and a line break in an address.
    pages = [(3, "http://a", "<p>é</p>"), (1, None, "<p>é</p>"), (2, "http://b\r\nX: y", ""), (4, "http://c", None), (5, "http://d", "z" * 9999)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    path = f"file://{tmp_path}/archives"
    got = {r.page_id: r for r in warc.read_archives(warc.write_archives(df, path, "2024-01-01T00:00:00Z")).collect()}
    assert {i: (r.record_type, r.refers_to, r.payload_bytes) for i, r in got.items()} == {
        1: ("response", None, 9), 3: ("revisit", 1, 9), 2: ("response", None, 0), 4: ("revisit", 2, 0), 5: ("response", None, 9999)}
    assert warc.read_archives(warc.write_archives(df.limit(0), path, "2024-01-01T00:00:00Z")).count() == 0


def test_token_counts(docs, empty):
    path, own = tokenizer("byte_bpe_50k.json")
    got = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs, path).collect()}
    assert {i: got[i] for i in TEXTS} == {i: len(own.encode(t or "", add_special_tokens=False).ids) for i, t in TEXTS.items()}
    assert token_counts.count_tokens(empty, path).count() == 0


def test_chunks_splice_wherever_they_are_cut():
    _, own = tokenizer("byte_bpe_50k.json")
    text = "it's  a <|endoftext|>tést, 12 \n\n of" + "long" * 60 + " words " * 30
    whole = len(own.encode(text, add_special_tokens=False).ids)
    assert {token_counts.count_in_chunks(own, text, chunk, 40) for chunk in range(41, 140, 3)} == {whole}


def test_language_model_scores(docs, empty):
    got = {r.doc_id: r for r in lm_scoring.score_documents(docs).collect()}
    rows = [*TEXTS.items(), (1, TEXTS[1]), (None, "no id")]
    held = lambda i: zlib.crc32(b"" if i is None else str(i).encode()) % 7 == 2
    counts = Counter(w for i, t in rows if not held(i) for w in [*words(lower(t)), "end"])
    total = sum(counts.values())
    for i, t in rows:
        tokens = [*words(lower(t)), "end"]
        assert got[i].held_out == held(i) and got[i].n_tokens == len(tokens) and got[i].train_tokens == total
        assert got[i].n_known == sum(w in counts for w in tokens) and got[i].score < 0
        assert got[i].base_score == pytest.approx(sum(log10((counts[w] + 1) / (total + len(counts) + 1)) for w in tokens))
    assert lm_scoring.score_documents(empty).count() == 0


def test_language_model_learns_pairs_of_equally_frequent_words(spark):
    held = lambda i: zlib.crc32(str(i).encode()) % 7 == 2
    learned = [i for i in range(4000) if not held(i)]
    asked = [i for i in range(4000, 4100) if held(i)][:2]
    a, b = learned[:2]
    rows = [(i, f"left{i} right{i} " * 5) for i in learned] + [(asked[0], f"left{a} right{a}"), (asked[1], f"left{a} right{b}")]
    got = {r.doc_id: r for r in lm_scoring.score_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[asked[0]].base_score == pytest.approx(got[asked[1]].base_score)
    assert got[asked[0]].score > got[asked[1]].score + 0.3


def test_quality_counts(docs, empty):
    got = {r.doc_id: r for r in quality_rules.quality_counts(docs).collect()}
    for i, t in TEXTS.items():
        found = words(t)
        windows = Counter(tuple(found[k:k + 5]) for k in range(len(found) - 4))
        again = {k + j for k in range(len(found) - 4) if windows[tuple(found[k:k + 5])] > 1 for j in range(5)}
        lines = [x for x in (t or "").split("\n") if words(x)]
        assert (got[i].n_words, got[i].n_repeat_words, got[i].n_dup_lines) == (len(found), len(again), len(lines) - len(set(lines)))
    assert got[1].kept and not got[11].kept and not got[5].kept
    assert quality_rules.keep_good(docs).columns == docs.columns and quality_rules.quality_counts(empty).count() == 0


def test_near_duplicates_match_all_pairs(spark, docs, empty):
    rng = np.random.default_rng(5)
    base = [f"w{i}" for i in rng.integers(0, 10_000, 200)]
    texts = {}
    for i in range(120):  # a group of copies with edits, some above and some below the threshold
        own = list(base)
        for at in rng.integers(0, 200, i % 12):
            own[at] = f"edit{i}-{at}"
        texts[i] = " ".join(own)
    sets = {i: {tuple(t.split()[k:k + 4]) for k in range(197)} for i, t in texts.items()}
    top = {i: i for i in sets}
    for _ in range(8):
        for a in sets:
            for b in sets:
                if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    top[a] = top[b] = min(top[a], top[b])
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in near_dedup.near_duplicates(df, n=4).collect()} == top
    got = {r.doc_id: r for r in near_dedup.near_duplicates(docs).collect()}
    assert (got[3].component_id, got[7].component_id, got[5].component_id, got[None].kept) == (1, 6, 5, True)
    assert near_dedup.drop_near_duplicates(docs).columns == docs.columns and near_dedup.near_duplicates(empty).count() == 0


def test_mixing_meets_its_targets_and_drops_what_has_none(spark, docs, empty):
    # Made-up texts of two kinds that one word tells apart.
    rows = [(i, f"plain text {i} " + ("awful" if i % 4 == 0 else "fine"), i % 4 == 0) for i in range(400)]
    df = spark.createDataFrame(rows, "doc_id long, text string, bad boolean")
    labels = df.where("doc_id < 200").select("doc_id", F.when(F.col("bad"), "toxic").otherwise("clean").alias("domain"))
    taken = mixing.mix(df, labels, {"clean": 0.99, "toxic": 0.01}, most=1.0, whole=0.5)
    assert taken.columns == df.columns and {r.doc_id for r in taken.collect()} == {i for i, _, bad in rows if not bad}
    assert mixing.mix(docs, labels.limit(0)).columns == docs.columns
    assert mixing.mix(empty, labels).count() == 0


@pytest.mark.parametrize("bad, least, most", [(6, 6, 6), (30, 5, 20), (240, 0, 20)])
def test_mixing_keeps_clean_texts_whatever_the_toxic_share(spark, bad, least, most):
    # Made-up texts of two kinds; the toxic ones differ in which words they have. The target of 1 % is 20 of 2,000.
    kinds = {"toxic": "awful vile nasty foul grim cruel crude harsh".split(), "clean": "fine good calm kind warm clear bright fair".split()}
    rows = []
    for i in range(2000):
        kind = "toxic" if i < bad else "clean"
        rows.append((i, " ".join(w for k, w in enumerate(kinds[kind]) if k not in (i % 8, i // 8 % 8)), kind))
    df = spark.createDataFrame(rows, "doc_id long, text string, domain string")
    taken = mixing.mix(df, df.select("doc_id", "domain"), {"clean": 0.99, "toxic": 0.01}, most=1.0, whole=0.5)
    n = Counter(r.domain for r in taken.collect())
    assert n["clean"] == 2000 - bad and least <= n["toxic"] <= most


@pytest.mark.parametrize("name, keeps_spaces", [("word_bpe_49k.json", False), ("byte_bpe_50k.json", True)])
def test_remembered_words_give_the_tokenizers_ids(name, keeps_spaces):
    # Marks, digits, foreign letters and odd spaces, put together at random for the test.
    bits = ["(foo)", "foo", "no", '"no"', "....", ",", "it's", "12", "3.14", "É", "naïve", "Hello", "HELLO", " ", "\n\n", "\t", " ",
            "　", "--", "e.g.", "x_y", "中文", "ß", "<|endoftext|>", "!", "we'll", "“q”", "\r", "\x0b", "\x1c", "ﬁ", "İ", "ſ"]
    _, own = tokenizer(name)
    encoder, rng = word_tokens.WordEncoder(own, keeps_spaces), np.random.default_rng(4)
    for _ in range(100):
        texts = ["".join(bits[i] + ["", " ", " ", " ", ",", "."][j] for i, j in zip(rng.integers(0, len(bits), n), rng.integers(0, 6, n)))
                 for n in rng.integers(0, 14, 200)]
        ids, ends = encoder.encode(pa.array(texts, pa.string()))
        assert [ids[a:b].tolist() for a, b in zip(ends[:-1], ends[1:])] == [own.encode(t, add_special_tokens=False).ids for t in texts]


def test_filter_gives_counts_back(spark):
    rows = [(int(g), int(n)) for g, n in zip(np.random.default_rng(1).integers(-2**63, 2**63, 60_000), np.arange(60_000) % 97 + 1)]
    path, segments = lm_scoring.build_filter(spark.createDataFrame(rows, "gram long, n long"))
    held = lm_scoring.read_filter(path, segments)
    grams, n = np.array([g for g, _ in rows]).view(np.uint64), np.array([n for _, n in rows])
    got = lm_scoring.read_counts(held, grams)
    assert (got > n / lm_scoring.RATIO - 1).all() and (got < n * lm_scoring.RATIO + 1).mean() > 0.99
    assert (lm_scoring.read_counts(held, lm_scoring.mix(grams)) > 0).mean() < 0.01


def test_mixing_rates_match_the_targets(spark):
    # Made-up texts of three kinds; some words are shared, so that the classifier isn't always sure.
    kinds = {"clean": "fine good calm kind warm clear", "poor": "dull flat vague thin good calm", "toxic": "awful vile nasty foul vague thin"}
    sizes, rng, rows = {"clean": 1600, "poor": 300, "toxic": 40}, np.random.default_rng(2), []
    for kind, n in sizes.items():
        rows += [(len(rows) + i, " ".join(rng.choice(kinds[kind].split(), 12)), kind) for i in range(n)]
    df = spark.createDataFrame(rows, "doc_id long, text string, domain string")
    targets = {"clean": 0.94, "poor": 0.04, "toxic": 0.02}
    rates = mixing.mixing_rates(df, df.select("doc_id", "domain"), targets).cache()
    expected = rates.agg(*[F.sum(F.col("chances")[i] * F.col("words") * F.col("rate")) for i in range(3)]).first()
    assert [e / sum(expected) for e in expected] == pytest.approx(list(targets.values()), abs=0.002)
    assert rates.where("rate < 0 or rate > 4").count() == 0
    assert sum(expected) > 0.9 * 12 * 1600  # the scarce domain doesn't shrink the others
    scarce = mixing.mixing_rates(df, df.select("doc_id", "domain"), {"clean": 0.5, "poor": 0.1, "toxic": 0.4}, most=1.5)
    rate = {r.domain: r.rate for r in scarce.join(df, "doc_id").groupBy("domain").agg(F.avg("rate").alias("rate")).collect()}
    assert rate["clean"] > 0.9 and rate["toxic"] > 1.4


def test_pipeline_keeps_good_documents_once(spark, tmp_path):
    # Made-up documents: clean ones, a copy, a near copy, junk, toxic ones and one without text.
    rng = np.random.default_rng(6)
    texts = {i: " ".join(f"word{k}" for k in rng.integers(0, 5000, 60)) + " good kind calm" for i in range(300)}
    texts |= {300: texts[1].upper(), 301: texts[2] + " tail", 302: "#$% " * 30, 303: None, 304: ""}
    texts |= {i: " ".join(f"word{k}" for k in rng.integers(0, 5000, 60)) + " awful vile foul" for i in range(400, 460)}
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in texts.items()], schema).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, 1, int(i >= 400)) for i in texts if i < 200 or i >= 400]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    got = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {r.doc_id for r in got}
    assert len(got) == len(kept) and not kept & {302, 303, 304}
    assert len(kept & {1, 300}) == 1 and len(kept & {2, 301}) == 1
    assert len(kept & set(range(300))) >= 297 and len(kept & set(range(400, 460))) <= 10
    used = Counter()
    for r in got:
        used[r.sequence_id] += r.length
    assert max(used.values()) <= 2048
