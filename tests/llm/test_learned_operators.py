"""Operators that learn, by their accuracy on texts that they have not seen."""

import random

import numpy as np

from papertrail.llm import language_id, personal_data, quality_rules

# Invented syllables of two made-up languages.
SYLLABLES = {"aa": "ka to mi ne ru so".split(), "bb": "sch ung ein ver ter öd".split()}


def text(lang, r, n=40):
    return " ".join("".join(r.choices(SYLLABLES[lang], k=r.randint(1, 4))) for _ in range(n))


def test_languages_of_unseen_texts(spark):
    r = random.Random(3)
    rows = [(i, text(lang, r), lang) for i, lang in enumerate(["aa", "bb"] * 60)]
    models = language_id.train(spark.createDataFrame([*rows[:80], (900, None, "aa"), (901, "x", None)], "doc_id int, text string, lang string"))
    new = [*rows[80:], (500, None, None), (501, "12 !!", None), (502, "qxwz " * 40, None)]
    got = {x.doc_id: x for x in language_id.identify(spark.createDataFrame(new, "doc_id int, text string, lang string"), models).collect()}
    assert all(got[i].lang_pred == lang and got[i].score > 0.5 and not got[i].rejected for i, _, lang in rows[80:])
    assert got[500].lang_pred == got[501].lang_pred == "und" and got[500].rejected and got[502].rejected
    assert language_id.train(spark.createDataFrame([], "text string, lang string")) is None


def test_rare_letter_sequences_count_at_any_size_of_the_model(spark):
    r = random.Random(5)
    rows = [(i, text(lang, r), lang) for i, lang in enumerate(["aa", "bb"] * 30)]
    rows[0] = (0, rows[0][1] + " xylqz", "aa")  # seen once
    labelled = spark.createDataFrame(rows, "doc_id int, text string, lang string")
    asked = spark.createDataFrame([*rows, (90, "xylqz", None), (91, "ßtrange wörds", None), (92, None, None)], labelled.schema)
    whole, split = language_id.train(labelled), language_id.train(labelled, max_grams=100)
    assert whole.tables is None and split.tables and 0 < len(split.keys[0]) < len(whole.keys[0])
    a, b = ({x.doc_id: x for x in language_id.identify(asked, m).collect()} for m in (whole, split))
    assert a[90].lang_pred == "aa" and a.keys() == b.keys()
    for i in a:
        assert a[i].lang_pred == b[i].lang_pred and a[i].rejected == b[i].rejected
        assert np.allclose([a[i].score, a[i].nats], [b[i].score, b[i].nats], atol=1e-4)


def test_limits_do_not_depend_on_the_order_of_the_texts(spark):
    r = random.Random(8)
    rows = [(text(lang, r), lang) for lang in ("aa", "bb") for _ in range(40)]
    first, second = (language_id.train(spark.createDataFrame(x, "text string, lang string")) for x in (rows, rows[::-1]))
    assert np.allclose(first.limits, second.limits) and (first.limits < -first.unseen).all()


def test_every_training_text_counts_for_the_limits(spark):
    """However many texts a language has, none of them counts as no known language."""
    r = random.Random(10)
    # Made-up text: one of 700 is in letters that the others lack.
    rows = [(i, text("aa", r), "aa") for i in range(700)] + [(700, " ".join("".join(r.choices("ßþðæøåœ", k=6)) for _ in range(20)), "aa")]
    labelled = spark.createDataFrame(rows, "doc_id int, text string, lang string")
    models = language_id.train(labelled)
    got = language_id.identify(labelled, models)
    assert np.isclose(models.limits[0], 1.5 * max(x.nats for x in got.collect())) and got.filter("rejected").isEmpty()


def test_probabilities_sum_to_one():
    keys = np.array([1, 2, (1 << 16) + 2, (2 << 16) + 1, (1 << 32) + (2 << 16) + 1], np.uint64)
    models = language_id.LanguageModels.fit(["x"], keys, np.array([[3.0], [1], [2], [1], [1]]))
    after = np.exp(models.log_probabilities(np.array([(1 << 16) + s for s in (1, 2)], np.uint64))).sum()
    assert 0 < after <= 1 + 1e-6


def test_rules_find_the_threshold_and_spare_the_rest():
    r = np.random.default_rng(2)
    values = {"a": r.random(900), "b": r.random(900)}
    bad = (values["a"] > 0.7) & (values["b"] <= 0.5)
    rules = quality_rules.learn(values, bad)
    met = np.any([rule.meets(values) for rule in rules], axis=0)
    assert met[bad].mean() > 0.9 and met[~bad].mean() < 0.02
    assert quality_rules.learn(values, np.zeros(900, bool)) == []


def test_a_secret_is_found_without_its_announcement(spark):
    r = random.Random(4)
    # Made-up tokens and numbers.
    token = ["".join(r.choices("0123456789abcdef", k=40)) for _ in range(41)]
    rows = [(i, f'so token = "{t}" and {r.randint(10**15, 10**16 - 1)} here') for i, t in enumerate(token[:40])]
    rows.append((99, f'left "{token[40]}" behind'))
    got = {x.doc_id: x.secret for x in personal_data.find_spans(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert all(len(got[i]) == 1 and got[i][0].end - got[i][0].start == 40 for i in range(40))


def test_secrets_that_nothing_announces_do_not_hide_the_others(spark):
    r = random.Random(6)
    # Made-up keys and numbers.
    keys = ["K7" + "".join(r.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", k=18)) for _ in range(60)]
    rows = [(i, f"{'AWS_KEY_ID' if i % 5 == 0 else 'token'}={k} and {r.randint(10**15, 10**16 - 1)} here") for i, k in enumerate(keys)]
    for some in (rows, [(i, t.split(" and ")[0]) for i, t in rows if i % 5]):
        got = {x.doc_id: x.secret for x in personal_data.find_spans(spark.createDataFrame(some, "doc_id int, text string")).collect()}
        assert all([text[s.start : s.end] for s in got[i]] == [keys[i]] for i, text in some)
