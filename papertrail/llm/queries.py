"""The operators applied to the landed tables of a corpus.

Each function takes ``(spark, tables_dir)``; the folder holds one Parquet dataset
per table. Tokenizer files come from the folder in ``TOKENIZER_DIR``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from papertrail.llm import (
    bpe, contamination, jaccard, language_id, mixing, page_text, personal_data, quality_rules, repeats, resampling, spelling, token_files,
)


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def word_tokenizer() -> str:
    """The tokenizer file used where a job names no other."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _listed(kinds: list[str]) -> Column:
    """All spans as ``kind:start:end``, joined by commas in order of kind and start."""

    def named(kind: str) -> Column:
        return F.transform(kind, lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"]))

    return F.array_join(F.concat(*map(named, kinds)), ",")


def find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document holds personal data: counts by kind, a digest of the checked spans, and all spans."""
    found = personal_data.find_spans(documents(spark, tables_dir))
    return found.select(
        "doc_id",
        *[F.size(k).cast("bigint").alias(f"n_{k}") for k in personal_data.BASE_KINDS],
        F.sha2(_listed(personal_data.BASE_KINDS), 256).alias("base_sha256"),
        _listed([*personal_data.BASE_KINDS, "secret"]).alias("spans"),
    )


def held_out(doc_id: str) -> Column:
    """A third of all documents, fixed by their ID, that no language model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, from models that learned on two thirds of them."""
    docs = documents(spark, tables_dir)
    found = language_id.identify(docs, language_id.train(docs.filter(~held_out("doc_id"))))
    return found.select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score", "nats", "rejected")


def find_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold which benchmark items, wholly or for the most part."""
    return contamination.find_items(documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near duplicates that every document belongs to."""
    return jaccard.near_duplicate_groups(documents(spark, tables_dir))


def encode_and_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token IDs and of the text that they decode to."""
    return bpe.transcode(documents(spark, tables_dir), word_tokenizer()).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def write_and_read_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place, length and checksum in the token files written from all documents."""
    path = token_files.write_documents(documents(spark, tables_dir), word_tokenizer())
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every document keeps without the passages that an earlier document has."""
    return repeats.remove_repeats(documents(spark, tables_dir)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def rate_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics of every document, whether it fails the fixed limits, and whether it is kept."""
    found = quality_rules.judge(documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/labels.parquet"))
    failed = (F.col("n_words") < 10) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 20)
    return found.select(
        "doc_id", *quality_rules.COUNTS[:5], failed.alias("base_failed"), (~failed & F.col("rule").isNull()).alias("kept"), "rule"
    )


def extract_page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    found = page_text.extract(spark.read.parquet(f"{tables_dir}/pages.parquet"))
    return found.select("page_id", "url", "text", F.char_length("text").cast("bigint").alias("n_chars"))


def group_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every frequent word, how many words are one edit away, and the form it most likely stands for."""
    return spelling.group_variants(documents(spark, tables_dir))


def mix_all_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix of all sources takes of every document."""
    return mixing.mix_sources(documents(spark, tables_dir))


def draw_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tenth of the documents drawn for being most like the benchmark's texts, among all documents."""
    return resampling.resample(documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
