"""Operators whose result has an exact definition, against a plain version of it."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from papertrail.llm import bpe, contamination, jaccard, page_text, personal_data, quality_rules, repeats, separators, storage, token_files

ROWS = "doc_id bigint, text string, kept string, n int"
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
WORDS = re.compile(r"[^\x20\x09-\x0D]+")
R = random.Random(5)
PLAIN = [" ".join(R.choices("red blue green oak elm ash fox owl hen sun moon star".split(), k=R.randint(1, 60))) for _ in range(30)]
# Invented texts: odd white space, repeated and near-equal rows, other scripts, one long word.
TEXTS = [
    *PLAIN, PLAIN[0], PLAIN[0], PLAIN[3] + " end", PLAIN[4].upper(), "", " \n\t ", "one two", "One  two", None, "é" * 70, "ab" * 4000,
    "x\x1cy don't 12 <|endoftext|> ΣΑΣ 日本語 🎉", "\n".join([PLAIN[5], PLAIN[5], "#", PLAIN[6]]),
    " ".join(f"w{i}" for i in range(3000)), " ".join(f"w{i}" for i in range(3000)) + " more",
]


@pytest.fixture(scope="module")
def docs(spark):
    """All texts, with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "other", 1) for i, t in enumerate(TEXTS)], ROWS)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], ROWS)


def shingles(text):
    w = WORDS.findall(re.sub("[A-Z]+", lambda m: m.group().lower(), text or ""))
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def test_near_duplicate_groups(docs, none):
    sets = [shingles(t) for t in TEXTS]
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.near_duplicate_groups(docs).collect()}
    assert got == {i: (len(s), group[i]) for i, s in enumerate(sets)}
    assert jaccard.near_duplicate_groups(none).count() == 0


def test_near_duplicates_keep_no_shingles_of_all_texts(docs, monkeypatch):
    kept = {}
    monkeypatch.setattr(jaccard, "written", lambda df, name: kept.setdefault(name, storage.written(df, name)))
    assert jaccard.near_duplicate_groups(docs).count() == len(TEXTS)
    whole = [df for df in kept.values() if "doc_id" in df.columns and df.count() >= len(TEXTS)]
    assert whole and not any(kind.startswith(("array", "binary")) for df in whole for _, kind in df.dtypes)


def test_benchmark_items_in_long_documents(spark, docs, none):
    items = [(0, " ".join(f"w{i}" for i in range(900, 930))), (1, "one two"), (2, None), (3, "never seen anywhere in any text at all")]
    items = spark.createDataFrame(items, "item_id bigint, text string")
    got = {(r.doc_id, r.item_id) for r in contamination.find_items(docs, items).collect()}
    want = {(i, k) for i, t in enumerate(TEXTS) for k, x in ((0, " ".join(f"w{i}" for i in range(900, 930))), (1, "one two"))
            if len(shingles(t) & shingles(x)) >= 0.8 * len(shingles(x))}
    assert got == want and len(want) == 4
    assert contamination.find_items(none, items).count() == 0
    assert contamination.find_items(docs, items.limit(0)).count() == 0


def test_shortest_benchmark_items_in_longer_documents(spark):
    words = [f"w{i}" for i in range(12000)]
    docs = spark.createDataFrame([(i, " ".join(words[i * 40 : i * 40 + 40])) for i in range(300)], "doc_id int, text string")
    items = spark.createDataFrame([(i, " ".join(words[i * 40 + 17 : i * 40 + 22 + i % 3])) for i in range(300)], "item_id int, text string")
    assert sorted((r.doc_id, r.item_id) for r in contamination.find_items(docs, items).collect()) == [(i, i) for i in range(300)]


def test_repeated_passages(docs, none):
    seen, want = set(), {}
    for i, text in enumerate(TEXTS):
        data = (text or "").encode()
        own = [data[j : j + 50] for j in range(len(data) - 49)]
        mark = bytearray(len(data))
        for j, s in enumerate(own):
            if s in seen:
                mark[j : j + 50] = b"\1" * 50
        seen.update(own)
        want[i] = (len(data), sum(mark), len(re.findall(b"\1+", mark)), bytes(c for c, m in zip(data, mark, strict=True) if not m))
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeats.remove_repeats(docs).collect()}
    assert got == want
    assert repeats.remove_repeats(none).count() == 0


def test_a_passage_over_several_shards(monkeypatch, spark):
    monkeypatch.setattr(repeats, "SHARD_ROWS", 3)
    passage = np.frombuffer(b"".join(bytes([97 + i % 3]) * 10 + b"z" * 50 for i in range(8)), np.uint8).reshape(8, 60)
    shard, found = repeats.Shard(50), []
    for at in range(0, 8, 3):
        n = len(passage[at : at + 3])
        begin, end = shard.covered(np.full(n, 7, np.uint64), np.arange(at, at + n), passage[at : at + 3], np.full(n, 60))
        found += list(zip(begin.tolist(), end.tolist(), strict=True))
    assert [e - b for b, e in found] == [-1, 0, 0, 10, 10, 10, 10, 10]


def test_tokens_equal_the_library(docs, none):
    library = Tokenizer.from_file(TOKENIZER)
    library.no_truncation()
    library.no_padding()
    for r in bpe.transcode(docs, TOKENIZER).collect():
        ids = library.encode(TEXTS[r.doc_id] or "", add_special_tokens=False).ids
        assert (r.n_tokens, r.ids) == (len(ids), " ".join(map(str, ids)))
        assert r.decoded == library.decode(ids, skip_special_tokens=False)
    assert bpe.transcode(none, TOKENIZER).count() == 0
    transducer = bpe.Transducer(TOKENIZER)
    ids = map(int, transducer.encode(["grün 日本 🎉"])[0].split())
    assert "".join(bpe.Decoder(transducer).text(ids)) == "grün 日本 🎉 "


def test_the_last_stage_returns_text(spark):
    docs = spark.createDataFrame([(1, "grün 日本\n🎉"), (2, None)], "doc_id bigint, text string")
    assert {r.doc_id: r.decoded for r in corpus_pipeline.tokens(spark, docs, "").collect()} == {1: "grün 日本 🎉 ", 2: ""}


def test_token_files_round_trip(spark, docs, none):
    library = Tokenizer.from_file(TOKENIZER)
    library.no_truncation()
    path, at = token_files.write_documents(docs, TOKENIZER), 0
    for r in token_files.read_token_files(spark, path).orderBy("doc_id").collect():
        ids = library.encode(TEXTS[r.doc_id] or "", add_special_tokens=False).ids + [1]
        assert (r.start, np.frombuffer(r.ids, "<u4").tolist()) == (at, ids)
        at += len(ids)
    assert token_files.read_token_files(spark, token_files.write_documents(none, TOKENIZER)).count() == 0


def test_runs_encoded_by_themselves_equal_whole_texts(spark):
    """Made-up texts of characters that change a token across letters, marks and case."""
    signs = [*"aAHtTsS''.,;=<|>!? \n09éÉÀß×÷Þ", "\u0331", "\u0301", "\u0338", "\xa0", "\x85", "\x1c", "\u0130", "Σ", "Ж", "日", "<|endoftext|>"]
    pick = random.Random(3)
    texts = ["<|ENDOFTEXT|>", "H\u0331,", "É's", *["".join(pick.choices(signs, k=pick.randint(1, 12))) for _ in range(5000)]]
    library = Tokenizer.from_file(TOKENIZER)
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    for r in token_files.tokenized(rows, TOKENIZER, 1).collect():
        assert np.frombuffer(r.ids, "<u2").tolist() == [*library.encode(texts[r.doc_id], add_special_tokens=False).ids, 1]


def test_decoding_starts_at_any_checkpoint():
    ids = np.random.default_rng(1).zipf(1.3, 400_000).clip(0, 60_000).astype(np.uint16)
    table = token_files.Frequencies.of(np.bincount(ids, minlength=1 << 16))
    streams, state, words, marks = token_files.encode(ids, table)
    assert (token_files.decode(len(ids), streams, state, words, table) == ids).all() and marks
    for step, word, states in marks:
        assert (token_files.decode(len(ids), streams, states, words, table, step, word) == ids[step * streams :]).all()


@pytest.mark.parametrize("block", [1, 3, 1000])
def test_documents_across_blocks(spark, block):
    ids = np.array([5, 5, 9, 9, 7, 1, 2, 3, 4, 5, 6, 9, 8], "<u2")
    blocks = [("f", 2 * i, ids[i : i + block].tobytes()) for i in range(0, len(ids), block)]
    df = spark.createDataFrame([*blocks, ("g", 0, None)], "file string, offset bigint, data binary")
    got = sorted(tuple(r) for r in separators.document_lengths(df, 9).collect())
    assert got == [("f", 0, 0, 2, True), ("f", 1, 3, 0, True), ("f", 2, 4, 7, True), ("f", 3, 12, 1, False)]


def test_text_statistics(docs):
    for r in quality_rules.text_statistics(docs).collect():
        text = TEXTS[r.doc_id] or ""
        w, lines = WORDS.findall(text), [x for x in text.split("\n") if WORDS.search(x)]
        runs = [tuple(w[i : i + 5]) for i in range(len(w) - 4)]
        often = Counter(runs)
        repeated = {j for i, g in enumerate(runs) if often[g] > 1 for j in range(i, i + 5)}
        want = (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want


def test_personal_data(spark, none):
    # Made-up addresses and numbers.
    text = "é a.b@c.d_e@f.gh +1 (743) 555-3824 or 300.1.2.3 1.2.3.4.5.6.7.8 4111 1111 1111 1111 4111-1111-1111-1112"
    rows = spark.createDataFrame([(1, text), (2, None), (3, "clean words only"), (4, "1.1.1.1 " * 500)], "doc_id bigint, text string")
    got = {r.doc_id: r for r in personal_data.find_spans(rows).collect()}

    def parts(kind):
        return [text[s.start : s.end] for s in got[1][kind]]

    assert parts("email") == ["a.b@c.d", "_e@f.gh"] and parts("phone") == ["+1 (743) 555-3824"]
    assert parts("ip") == ["1.2.3.4", "5.6.7.8"]
    assert not any(got[i][k] for i in (2, 3) for k in personal_data.BASE_KINDS) and len(got[4].ip) == 500
    assert personal_data.find_spans(none).count() == 0


def test_page_text(spark):
    page = (
        "<html><head><title>t</title><script>'<p>x</p>'</script></head><body><nav><ul><li>menu</ul></nav><div class='ad'>buy</div>"
        "<article><h1>A&amp;B</h1><p><b>one\n two<br><p>th<i>re</i>e</p><section id=comments><p>nice</p></section></article><footer>f</footer>"
    )
    rows = spark.createDataFrame([(1, "http://a.example/x", page), (2, None, None), (3, "x", "plain")], "page_id bigint, url string, html string")
    assert {r.page_id: r.text for r in page_text.extract(rows).collect()} == {1: "A&B\none two\nthree", 2: "", 3: "plain"}


def page_texts(spark, pages):
    rows = [(i, f"http://a.example/{i}", html) for i, html in enumerate(pages)]
    return [r.text for r in page_text.extract(spark.createDataFrame(rows, "page_id bigint, url string, html string")).orderBy("page_id").collect()]


def test_names_around_an_article_do_not_remove_it(spark):
    menu = "<nav>Home</nav>"
    article = '<article><p>one</p><div class="share">Send</div></article>'
    pages = [f'{menu}<div class="layout has-sidebar"><div class="sidebar">Links</div>{article}</div>', f'{menu}<aside class="widget">{article}</aside>']
    assert page_texts(spark, pages) == ["one", "one"]
    assert page_texts(spark, [f'{menu}<div class="no-sidebar"><p>{"long text " * 9}</p></div>']) == [("long text " * 9).strip()]


@pytest.mark.parametrize("n", [3, 30])
def test_what_articles_share_stays_and_the_frame_of_the_site_goes(spark, n):
    recipe = "<div class='top'>Our site</div><article><h1>Dish {0}</h1><h2>Method</h2><p>Stir {0} times</p></article>"
    assert page_texts(spark, [recipe.format(i) for i in range(n)]) == [f"Dish {i}\nMethod\nStir {i} times" for i in range(n)]
    plain = "<div class='top'>Our site</div><div class='text'><h2>Method</h2><p>Stir {0} times</p></div>"
    copies = ["<div class='text'><p>Copied</p><div class='table'>1 2 3</div></div>"] * n
    assert page_texts(spark, [*[plain.format(i) for i in range(n)], *copies]) == [*[f"Method\nStir {i} times" for i in range(n)], *["Copied\n1 2 3"] * n]


def test_hashes_do_not_depend_on_the_place():
    from papertrail.llm import words

    a, _ = words.text_shingles(pa.array(["a b c d e f"]))
    b, before = words.text_shingles(pa.array(["zz", None, "q A  b\tc d e f"]))
    assert (a == b[before[2] + 1 :]).all() and hashlib.sha256(a.tobytes()).digest()


def test_base_kinds_equal_python_patterns(spark):
    # Made-up runs of what addresses and numbers are made of.
    r = random.Random(12)
    parts = ["a.b@c.de", "+1 (743) 555-3824", "10.0.0.1", "4111 1111 1111 1111", "300.1.1.1", "12", "-", " ", "x", "é", "@", ".", "+"]
    texts = ["".join(r.choices(parts, k=r.randint(1, 400))) for _ in range(60)]

    def luhn(d):
        return sum(int(c) if i % 2 == 0 else int(c) * 2 - 9 * (c > "4") for i, c in enumerate(reversed(d))) % 10 == 0

    patterns = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
        "card": (r"[0-9]([ -]?[0-9])+", lambda m: 13 <= len(d := re.sub("[^0-9]", "", m)) <= 19 and luhn(d)),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15),
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    for row in personal_data.find_spans(docs).collect():
        for kind, (pattern, valid) in patterns.items():
            want = [m.span() for m in re.finditer(pattern, texts[row.doc_id]) if valid(m.group())]
            assert [(s.start, s.end) for s in row[kind]] == want


def test_redaction_of_many_spans_in_a_long_text(spark):
    df = spark.createDataFrame([("é 1.2.3.4 b " * 3000,), ("none",)], "text string")
    places = F.transform(F.sequence(F.lit(0), F.lit(2999)), lambda i: F.struct((i * 12 + 2).alias("start"), (i * 12 + 9).alias("end")))
    spans = F.when(F.length("text") > 4, places).otherwise(F.array().cast("array<struct<start:int,end:int>>"))
    got = df.select(personal_data.redact(F.col("text"), {"ip": spans}).alias("text")).collect()
    assert [r.text for r in got] == ["é [IP] b " * 3000, "none"]


def test_rows_that_repeat_an_id_keep_their_own_text(spark):
    a, b = ("".join(random.Random(i).choices("abcdefgh ", k=120)) for i in (1, 2))
    rows = spark.createDataFrame([(1, a), (2, a), (2, b), (3, b + "!")], "doc_id bigint, text string")
    assert sorted((r.doc_id, bytes(r.kept).decode()) for r in repeats.remove_repeats(rows).collect()) == [(1, a), (2, ""), (2, b), (3, "!")]


def test_comments_go_and_parts_of_articles_stay(spark):
    page = (
        "<article class='post comments-open'><h1>Dish {0}</h1><div class='share-price'>{0} euros</div><section class='social-history'><p>Since {0}</p></section>"
        "<div class='share-buttons'>Send</div></article><ol class='comment-list'><li><article class='comment-body'><p>Nice {0}</p></article></li></ol>"
        "<article class='comment'>Good {0}</article>"
    )
    assert page_texts(spark, [page.format(i) for i in range(3)]) == [f"Dish {i}\n{i} euros\nSince {i}" for i in range(3)]
