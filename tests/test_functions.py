"""Column functions on small made-up values."""

import datetime as dt

from pyspark.sql import functions as F

from papertrail.functions import (
    abstract_text,
    contributor_names,
    fingerprint,
    lookup_doi,
    page_range,
    partial_date,
    partial_date_year,
    short_id,
    short_id_list,
    stored_doi,
    title_key,
    normalized_title,
    type_code,
    type_label,
    utf16_length,
)


def one(spark, expr, value, ddl):
    return spark.createDataFrame([(value,)], f"v {ddl}").select(expr(F.col("v")).alias("o")).first()["o"]


def test_short_ids(spark):
    assert one(spark, short_id, "https://x.org/keywords/a-b//", "string") == "a-b"
    assert one(spark, short_id, "W1", "string") == "W1"
    assert one(spark, short_id, "", "string") is None
    assert one(spark, short_id, None, "string") is None
    assert one(spark, short_id_list, ["https://x.org/W1/", None, "W2"], "array<string>") == ["W1", "W2"]
    assert one(spark, short_id_list, None, "array<string>") == []


def test_doi_forms(spark):
    assert one(spark, stored_doi, "HTTPS://DOI.ORG/10.1/AB/", "string") == "https://doi.org/10.1/ab/"
    assert one(spark, lookup_doi, "HTTPS://DOI.ORG/10.1/AB/", "string") == "10.1/ab"
    assert one(spark, stored_doi, "https://doi.org/", "string") == ""
    assert one(spark, lookup_doi, "https://doi.org/", "string") is None
    assert one(spark, lookup_doi, " doi:10.5/X ", "string") == "10.5/x"
    assert one(spark, stored_doi, None, "string") is None


def test_abstract_order_and_gaps(spark):
    idx = {"the": [0, 7], "cat": [1], "The": [1]}
    assert one(spark, abstract_text, idx, "map<string,array<int>>") == "the The cat the"
    assert one(spark, abstract_text, {}, "map<string,array<int>>") is None
    assert one(spark, abstract_text, {"a": []}, "map<string,array<int>>") is None


def test_page_range(spark):
    df = spark.createDataFrame(
        [("1", "5"), ("3", "3"), ("", "9"), ("4", None), (None, None)], "f string, l string"
    )
    got = [r[0] for r in df.select(page_range(F.col("f"), F.col("l"))).collect()]
    assert got == ["1-5", "3-3", "9", "4", None]


def test_title_keys(spark):
    assert one(spark, title_key, "Café <i>X</i>", "string") == "cafixi"
    assert one(spark, normalized_title, "  Deep  Learning\tNow ", "string") == "deep learning now"
    assert one(spark, normalized_title, "", "string") is None


def test_type_codes_and_labels(spark):
    assert one(spark, type_code, " Book-Series ", "string") == "book-series"
    assert one(spark, type_code, "   ", "string") is None
    assert one(spark, type_label, "book-series", "string") == "Book Series"
    assert one(spark, type_label, "igsn_catalog", "string") == "Igsn_Catalog"


def test_partial_dates(spark):
    df = spark.createDataFrame([([2023, 2, 30],), ([2021],), ([None],), ([0, 1, 1],)], "p array<int>")
    got = df.select(partial_date_year(F.col("p")).alias("y"), partial_date(F.col("p")).alias("d")).collect()
    assert [(r.y, r.d) for r in got] == [
        (2023, None), (2021, dt.date(2021, 1, 1)), (None, None), (0, None)
    ]


def test_contributor_names(spark):
    authors = [{"given": "A", "family": "B", "name": None}, {"given": None, "family": None, "name": "Lab"},
               {"given": None, "family": None, "name": None}, {"given": " ", "family": "", "name": " "}]
    got = one(spark, contributor_names, authors, "array<struct<given:string,family:string,name:string>>")
    assert got == ["A B", "Lab"]


def test_fingerprint_ignores_key_order_and_number_notation(spark):
    docs = ['{"a":1,"b":{"x":[1,2],"y":"s"}}', '{"b":{"y":"s","x":[1,2]},"a":1.0}', '{"a":1,"b":{"x":[2,1],"y":"s"}}',
            '{"a":1,"b":{"x":[1,2],"y":"S"}}']
    df = spark.createDataFrame([(d,) for d in docs], "p string")
    fps = [r[0] for r in df.select(fingerprint(F.col("p"))).collect()]
    assert fps[0] == fps[1]
    assert len({fps[0], fps[2], fps[3]}) == 3


def test_utf16_length_counts_surrogate_pairs(spark):
    assert one(spark, utf16_length, "a\U0001F600", "string") == 3
