"""Spelling variants, source mixing and resampling against plain versions. All texts are made up for the tests."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from papertrail.llm import mixing, resampling, spelling
from papertrail.llm.queries import draw_like_benchmark, group_spellings, mix_all_sources

SCHEMA = "doc_id bigint, text string, source string, word string, n bigint, part double, score string, rank int"
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def docs(spark, rows):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, text, source, "x", 1, 0.5, "y", 7) for i, text, source in rows], SCHEMA)


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def made_up_words(seed=3):
    """Words over a small alphabet, so that many are one edit apart, with an accented and a very long one."""
    rng = random.Random(seed)
    words = {"".join(rng.choices("abé", k=rng.randint(6, 8))) for _ in range(300)}
    return sorted(words | {"banana", "bananas", "a" * 3000, "a" * 3001, "ÿ×÷àéà", "ÿ×÷àéàs"})


@pytest.mark.parametrize("block_words", [40, 100_000])
def test_near_words_equal_comparing_all_pairs(spark, block_words):
    words = made_up_words()
    vocabulary = spark.createDataFrame([(w, i) for i, w in enumerate(words)], "word string, n bigint")
    found = {tuple(r) for r in spelling.near_words(vocabulary, block_words).collect()}
    assert found == {(a, b, n) for a in words for n, b in enumerate(words) if abs(len(a) - len(b)) < 2 and one_edit(a, b)}


def plain_variants(rows):
    counts = Counter()
    for i, text, _ in rows:
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = word.translate(LOWER)
            h = zlib.crc32(f"{'' if i is None else i}:{word}".encode())
            counts[word if h % 199 else word[: h % len(word)] + word[h % len(word) + 1 :]] += 1
    n = {w: c for w, c in counts.items() if len(w) >= 6 and c >= 5}
    near = {w: sorted((x for x in n if one_edit(w, x)), key=lambda x: (-n[x], x)) for w in n}
    form = {w: near[w][0] if near[w] and n[near[w][0]] >= 5 * n[w] else None for w in n}

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


def test_variants_lead_to_their_form(spark):
    chain = ["holiday"] * 130 + ["holidey"] * 26 + ["holidez"] * 5 + ["Célébré"] * 6 + ["célébrés"] * 5
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choices(made_up_words()[:40], k=200)), "s") for i in range(12)]
    rows += [(90, " ".join(chain), "s"), (None, "holiday " * 7, None), (5, None, "s"), (6, "", "s"), (6, "12 --", "s")]
    found = {tuple(r) for r in spelling.group_variants(docs(spark, rows)).collect()}
    assert found == plain_variants(rows)
    assert any(r[0] == "holidez" and r[1:3] == ("holidey", "holiday") for r in found)


def plain_targets(sizes):
    """Shares what is left among those below their limit, over and over."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight, target = {s: i % 3 + 1 for i, s in enumerate(names)}, {}
    while True:
        open_ = [s for s in names if s not in target]
        rest = sum(sizes.values()) - sum(target.values())
        share = {s: rest * weight[s] / sum(weight[x] for x in open_) for s in open_}
        above = [s for s in open_ if share[s] > 3 * sizes[s]]
        if not above:
            return target | share
        target |= {s: 3 * sizes[s] for s in above}


def test_mix_meets_its_targets_with_whole_documents(spark):
    rng = random.Random(5)
    source = lambda: rng.choice(["big"] * 12 + ["é", "a", "b", "Z", None])
    rows = [(i, "\t".join(["w x"] * rng.choice([1, 5, 20, 200])), source()) for i in range(1500)]
    rows += [(1, "one two", "tiny"), (1, "one two", "tiny"), (2, None, "none"), (3, " \n ", "none"), (None, "a b c", "big")]
    data = docs(spark, rows)
    found = mixing.mix_sources(data).collect()
    again = mixing.mix_sources(data.repartition(7)).collect()
    order = lambda r: (r.doc_id is None, r.doc_id or 0, r.size, r.source_size, r.taken)
    assert sorted(found, key=order) == sorted(again, key=order)
    assert len(found) == len(rows)
    sizes, largest = Counter(), Counter()
    for _, text, s in rows:
        n = len(re.findall("[^\x20\x09-\x0d]+", text or ""))
        sizes[s] += n
        largest[s] = max(largest[s], n)
    targets = plain_targets(sizes)
    assert sorted((r.source_size, round(r.target, 6)) for r in found) == sorted((sizes[s], round(targets[s], 6)) for _, _, s in rows)
    taken = Counter()
    for r in found:
        assert r.taken in (0, r.size, 2 * r.size, 3 * r.size)
        taken[r.source_size] += r.taken
    assert len(set(sizes.values())) == len(sizes)
    for s, target in targets.items():
        assert abs(taken[sizes[s]] - target) <= largest[s] / 2, s


def test_every_document_can_be_drawn(spark):
    """The share of documents taken is what their source asks for, whatever their size."""
    rows = [(i, "w " * (1 + i % 40), "a" if i < 2000 else "b") for i in range(4000)]
    found = mixing.mix_sources(docs(spark, rows)).collect()
    for small in (True, False):
        part = [r for r in found if r.doc_id < 2000 and (r.size <= 20) == small]
        assert abs(sum(r.taken > 0 for r in part) / len(part) - 2 / 3) < 0.06


def plain_resample(rows, target, longest, percent=10):
    def features(text):
        words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").translate(LOWER))
        runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(r.encode()) % 10000 for r in runs]

    found = [(i, *features(text)) for i, text, _ in rows]
    s, t = Counter(b for f in found for b in f[2]), Counter(b for text in target for b in features(text)[1])
    all_s, all_t = sum(s.values()), sum(t.values())
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (all_s + 10000) / ((s[b] + 1) * (all_t + 10000))))
    out = []
    for i, words, buckets in found:
        weight = sum(map(gain, buckets)) // len(buckets) if buckets else 0
        h = int(hashlib.sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        out.append([i, len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None, words])
    best = sorted((o for o in out if o[5] >= 20), key=lambda o: (-o[3], o[0] is None, o[0]))
    for rank, o in enumerate(best[: len(best) * percent // 100]):
        o[4] = rank + 1
    return Counter(tuple(o[:5]) for o in out)


@pytest.mark.parametrize("longest, segment_rows", [(1, 1_000_000), (2, 10)])
def test_resampling_equals_sorting_everything(spark, longest, segment_rows):
    rng = random.Random(9)
    words = ["Alpha", "beta", "ÉTÉ", "x" * 100, "7", "don't", "中文", "gamma"]
    rows = [(i, " ".join(rng.choices(words, k=rng.choice([3, 19, 20, 60]))), "s") for i in range(400)]
    rows += [(401, None, "s"), (402, "", None), (None, "beta " * 30, "s"), (7, "beta " * 30, "s"), (7, "beta " * 30, "s")]
    target = ["beta beta gamma", None, "7 beta"]
    data = docs(spark, rows).repartition(5)
    found = resampling.resample(data, spark.createDataFrame([(t,) for t in target], "text string"), longest, percent=30,
                                segment_rows=segment_rows, samples=100)
    assert Counter(map(tuple, found.collect())) == plain_resample(rows, target, longest, 30)


def test_empty_tables_give_no_rows(spark):
    none = docs(spark, [])
    assert spelling.group_variants(none).isEmpty()
    assert mixing.mix_sources(none).isEmpty()
    assert resampling.resample(none, none).isEmpty()


def test_queries_over_landed_documents(spark, sf_small):
    n = spark.read.parquet(f"{sf_small}/documents.parquet").count()
    assert group_spellings(spark, sf_small).columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert mix_all_sources(spark, sf_small).count() == n
    drawn = draw_like_benchmark(spark, sf_small)
    assert drawn.count() == n and drawn.filter("rank is not null").count() > 0
