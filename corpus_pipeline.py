"""Turns raw documents into token sequences for training, one written stage after another.

Every stage takes ``(spark, docs, tables_dir)`` and returns the documents that
stay, with their columns; the last returns their tokens. A stage's result is
written before the next one reads it, so a lost executor costs no earlier stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from papertrail.llm import bpe, contamination, jaccard, language_id, personal_data
from papertrail.llm.queries import documents, held_out, word_tokenizer
from papertrail.llm.storage import small, written


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` but for those whose ``doc_id`` is in ``dropped``."""
    dropped = written(dropped.select("doc_id").distinct(), "dropped")
    return docs.join(small(dropped), "doc_id", "left_anti").select(docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents in no language that the labelled ones teach, and those without a letter.

    If no document has both a text and a language, nothing can be learned and all stay.
    """
    models = language_id.train(docs.filter(~held_out("doc_id")))
    return docs if models is None else _without(docs, language_id.identify(docs, models).filter("rejected"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the document with the smallest ID of every group of near duplicates.

    Rows that repeat an ID count as one document. Rows without an ID stay.
    """
    groups = written(jaccard.near_duplicate_groups(docs), "groups")
    repeated = written(groups.filter("doc_id is not null").groupBy("doc_id").count().filter("count > 1"), "repeated")
    copies = groups.filter("doc_id <> component_id").select("doc_id").distinct()
    once = _without(docs, copies.union(repeated.select("doc_id")))
    again = docs.join(repeated.join(copies, "doc_id", "left_anti"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return once.unionByName(again.select(docs.columns))


def free_of_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item, wholly or for the most part."""
    return _without(docs, contamination.find_items(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet")))


def without_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replaces personal data and secrets by the name of their kind; all documents stay."""
    found = personal_data.find_spans(docs, keep=docs.columns)
    spans = {k: F.col(k) for k in [*personal_data.BASE_KINDS, "secret"]}
    text = F.when(F.size(F.concat(*spans.values())) > 0, personal_data.redact(F.col("kept.text"), spans)).otherwise(F.col("kept.text"))
    changed = {"text": text, "n_chars": F.coalesce(F.char_length(text).cast("bigint"), F.col("kept.n_chars"))}
    return found.select(*[changed.get(c, F.col(f"kept.`{c}`")).alias(c) for c in docs.columns])


def tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token IDs of every document, with the text that they decode to."""
    found = bpe.transcode(docs, word_tokenizer(), as_text=True)
    ids = F.when(F.col("n_tokens") > 0, F.split("ids", " ").cast("array<int>")).otherwise(F.array().cast("array<int>"))
    return found.select("doc_id", "n_tokens", ids.alias("ids"), "decoded")


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each_group),
    ("benchmarks", free_of_benchmarks),
    ("personal data", without_personal_data),
    ("tokens", tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents in ``tables_dir``."""
    docs = documents(spark, tables_dir)
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
