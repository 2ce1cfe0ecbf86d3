"""Matching works to crawl scopes: by phrase and by date window.

Both joins have a small side in practice (the scope list), which is broadcast
only after its row count is checked against a bound. Beyond the bound each join
switches to an exact equi-join that scales with both sides:

* phrases join on a trigram (a phrase can only occur in a text that contains its
  first three characters), then the substring test confirms the match;
* date windows are expanded to the days they cover within the span of the
  works' dates, then joined on the day.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest scope table that is broadcast; beyond it the equi-join forms are used.
MAX_BROADCAST_SCOPES = 2000


def _matches(kw):
    return F.coalesce(F.contains(F.col("title_lc"), kw), F.lit(False)) | F.coalesce(
        F.contains(F.col("abstract_lc"), kw), F.lit(False)
    )


def tag_by_phrases(text: DataFrame, phrases: DataFrame, phrase_col: str, max_broadcast: int = MAX_BROADCAST_SCOPES) -> DataFrame:
    """Rows of ``text`` (``title_lc``, ``abstract_lc``) paired with every phrase of
    ``phrases`` that occurs in either text; each pair once."""
    p = phrases.select(F.col(phrase_col).alias("_phrase")).filter(
        F.col("_phrase").isNotNull() & (F.col("_phrase") != "")
    ).distinct()
    if p.count() <= max_broadcast:
        hit = text.join(F.broadcast(p), _matches(F.col("_phrase")), "inner")
        return hit.withColumnRenamed("_phrase", phrase_col)
    # Phrases shorter than three characters are few by construction (a bounded
    # alphabet), so they keep the broadcast form.
    short = p.filter(F.length("_phrase") < 3)
    long = p.filter(F.length("_phrase") >= 3).withColumn("_gram", F.substring("_phrase", 1, 3))

    def grams(c):
        n = F.coalesce(F.length(c), F.lit(0))
        return F.when(
            n >= 3, F.transform(F.sequence(F.lit(1), n - 2), lambda i: F.substring(c, i, 3))
        ).otherwise(F.array().cast("array<string>"))

    keyed = text.withColumn(
        "_gram", F.explode(F.array_distinct(F.concat(grams(F.col("title_lc")), grams(F.col("abstract_lc")))))
    )
    by_gram = keyed.join(long, "_gram").filter(_matches(F.col("_phrase"))).drop("_gram")
    by_short = text.join(F.broadcast(short), _matches(F.col("_phrase")), "inner")
    cols = text.columns + ["_phrase"]
    both = by_gram.select(*cols).unionByName(by_short.select(*cols))
    return both.dropDuplicates(["source_record_id", "_phrase"]).withColumnRenamed("_phrase", phrase_col)


def join_date_windows(rows: DataFrame, date_col: str, windows: DataFrame, max_broadcast: int = MAX_BROADCAST_SCOPES) -> DataFrame:
    """Rows paired with every window (``date_from``, ``date_to``, both inclusive,
    NULL open) that contains their date. A NULL date matches only a window open
    at both ends."""
    d = F.col(date_col)
    lo, hi = F.col("date_from"), F.col("date_to")
    open_both = lo.isNull() & hi.isNull()
    if windows.count() <= max_broadcast:
        inside = (lo.isNull() | (d >= lo)) & (hi.isNull() | (d <= hi))
        cond = F.when(d.isNull(), open_both).otherwise(inside)
        return rows.join(F.broadcast(windows), cond, "inner")
    span = rows.agg(F.min(d).alias("lo"), F.max(d).alias("hi")).first()
    if span["lo"] is None:
        return rows.join(windows.filter(open_both), d.isNull(), "inner")
    first = F.greatest(F.coalesce(lo, F.lit(span["lo"])), F.lit(span["lo"]))
    last = F.least(F.coalesce(hi, F.lit(span["hi"])), F.lit(span["hi"]))
    days = windows.filter(first <= last).withColumn(date_col, F.explode(F.sequence(first, last)))
    dated = rows.filter(d.isNotNull()).join(days, date_col)
    undated = rows.filter(d.isNull()).join(windows.filter(open_both), F.lit(True), "inner")
    return dated.unionByName(undated.select(*dated.columns))
