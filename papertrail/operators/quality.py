"""Data-quality rules of the warehouse, evaluated as columns.

Parquet enforces no constraints, so each rule is an expression that names the
rule when a row breaks it. NULL passes every rule. Lengths are counted in UTF-16
code units, the unit of the warehouse's NVARCHAR limits.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from papertrail.functions import utf16_length

POSITIONS = ("first", "middle", "last", "additional")


def too_long(c: Column, limit: int) -> Column:
    return utf16_length(c) > limit


def outside(c: Column, low, high) -> Column:
    return (c < low) | (c > high)


def rule_names(checks: Sequence[tuple[str, Column]]) -> Column:
    """Names of the broken rules, in the given order."""
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]))


def score_decimal(c: Column) -> Column:
    """A score as stored: decimal(10,6), rounded half up."""
    return F.round(c.cast("decimal(38,18)"), 6).try_cast("decimal(10,6)")


def score_out_of_range(c: Column) -> Column:
    """A score outside 0-1 after the decimal cast; a value too large for it also breaks."""
    d = score_decimal(c)
    return c.isNotNull() & (d.isNull() | outside(d, 0, 1))


def paper_checks(p) -> list[tuple[str, Column]]:
    return [
        ("year_range", outside(p["publication_year"], 1500, 2100)),
        ("count_negative", (p["cited_by_count"] < 0) | (p["reference_count"] < 0)),
        ("title_length", too_long(p["title"], 2000)),
    ]


def paper_length_checks(p) -> list[tuple[str, Column]]:
    return [
        ("doi_length", too_long(p["doi"], 500)),
        ("paper_type_length", too_long(p["paper_type"], 100)),
        ("language_length", too_long(p["language"], 20)),
        ("volume_length", too_long(p["volume"], 50)),
        ("issue_length", too_long(p["issue"], 50)),
        ("page_length", too_long(p["page"], 100)),
        ("record_id_length", too_long(p["source_record_id"], 500)),
    ]


def journal_checks(j) -> list[tuple[str, Column]]:
    return [("name_length", too_long(j["journal_name"], 500))]


def journal_length_checks(j) -> list[tuple[str, Column]]:
    return [
        ("issn_length", too_long(j["issn_l"], 50) | too_long(j["issn_print"], 50) | too_long(j["issn_electronic"], 50)),
        ("host_name_length", too_long(j["host_organization_name"], 500)),
        ("type_code_length", too_long(j["type_code"], 100)),
        ("record_id_length", too_long(j["venue_id"], 500)),
    ]


def authorship_link_checks(a) -> list[tuple[str, Column]]:
    return [("position_enum", ~a["author_position"].isin(*POSITIONS))]


def author_checks(a) -> list[tuple[str, Column]]:
    return [
        ("author_name_length", too_long(a["stub_display_name"], 500)),
        ("orcid_length", too_long(a["orcid"], 100)),
        ("record_id_length", too_long(a["author_id"], 500)),
    ]


def authorship_link_length_checks(a) -> list[tuple[str, Column]]:
    return [
        ("raw_author_name_length", too_long(a["raw_author_name"], 500)),
        ("author_position_length", too_long(a["author_position"], 50)),
    ]


def keyword_link_checks(k) -> list[tuple[str, Column]]:
    return [("score_range", score_out_of_range(k["score"]))]


def keyword_checks(k) -> list[tuple[str, Column]]:
    return [
        ("keyword_name_length", too_long(k["keyword_name"], 255)),
        ("record_id_length", too_long(k["keyword_id"], 500)),
    ]


def topic_checks(t) -> list[tuple[str, Column]]:
    return [
        ("topic_name_length", too_long(t["topic_name"], 500)
         | too_long(t["subfield_name"], 255) | too_long(t["field_name"], 255) | too_long(t["domain_name"], 255)),
    ]


def topic_link_checks(t) -> list[tuple[str, Column]]:
    return [("score_range", score_out_of_range(t["score"]))]


def check_row_constraints(papers: DataFrame, authorships: DataFrame, keywords: DataFrame, journals: DataFrame) -> DataFrame:
    """One row per candidate row that breaks a range, enum or length rule."""
    def violations(df, table, key, checks):
        rules = F.array_sort(rule_names(checks(F)))
        return df.select(F.lit(table).alias("table_name"), key.alias("record_key"), rules.alias("rules")).filter(
            F.size("rules") > 0
        )

    col = F.col
    p = violations(papers, "papers", col("source_record_id"), lambda _: paper_checks(papers))
    a = violations(
        authorships, "paper_authors", F.concat_ws("#", col("source_record_id"), col("author_order").cast("string")),
        lambda _: authorship_link_checks(authorships),
    )
    k = violations(
        keywords, "paper_keywords", F.concat_ws("#", col("source_record_id"), col("position").cast("string")),
        lambda _: keyword_link_checks(keywords),
    )
    j = violations(journals, "journals", col("source_record_id"), lambda _: journal_checks(journals))
    return p.unionByName(a).unionByName(k).unionByName(j)


def check_unique_keys(keywords: DataFrame, authorships: DataFrame, held: DataFrame) -> DataFrame:
    """Rows that lose on a unique key, one for each key that they lose on.

    Keywords collide on ``normalized_name``: the ID ``held`` under it (``keyword_id,
    normalized_name``) wins, else the first in batch order (``first_seq``, then
    position). Of the rows of a (work, author) pair the first wins. NULL keys count
    as equal, so they are grouped under one sentinel.
    """
    nn = F.coalesce(F.col("normalized_name"), F.lit("\u0000null"))
    kw = keywords.withColumn("_k", nn)
    first = kw.groupBy("_k").agg(F.min_by("keyword_id", F.struct("first_seq", "position")).alias("_first"))
    stored = held.select(F.col("normalized_name").alias("_k"), F.col("keyword_id").alias("_held"))
    winners = first.join(stored, "_k", "left").select("_k", F.coalesce("_held", "_first").alias("_winner"))
    kw_losers = (
        kw.join(winners, "_k")
        .filter(F.col("keyword_id") != F.col("_winner"))
        .select(
            F.lit("keywords").alias("table_name"),
            F.col("normalized_name").alias("key_value"),
            F.col("keyword_id").alias("record_id"),
        )
        .distinct()
    )
    first = Window.partitionBy("source_record_id", "author_id").orderBy("author_order")
    pa_losers = (
        authorships.withColumn("_rn", F.row_number().over(first))
        .filter(F.col("_rn") > 1)
        .select(
            F.lit("paper_authors").alias("table_name"),
            F.concat_ws("|", "source_record_id", "author_id").alias("key_value"),
            F.concat_ws("#", F.col("source_record_id"), F.col("author_order").cast("string")).alias("record_id"),
        )
    )
    return kw_losers.unionByName(pa_losers)


def check_references(children: Sequence[tuple[str, str, DataFrame, str, DataFrame, str]]) -> DataFrame:
    """Non-NULL foreign keys without a parent row.

    Each entry is ``(child_table, fk_column, child_df, child_key_col, parent_df, parent_key_col)``;
    ``child_df`` must carry ``child_key`` and the foreign-key column.
    """
    out = None
    for child_table, fk, child, _key, parent, pkey in children:
        missing = (
            child.filter(F.col(fk).isNotNull())
            .join(parent.select(F.col(pkey).alias(fk)).distinct(), fk, "left_anti")
            .select(
                F.lit(child_table).alias("child_table"),
                F.lit(fk).alias("fk_column"),
                F.col("child_key"),
                F.col(fk).cast("string").alias("missing_value"),
            )
        )
        out = missing if out is None else out.unionByName(missing)
    return out
