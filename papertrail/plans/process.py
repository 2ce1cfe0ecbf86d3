"""Processing raw works into the core tables, record by record failure included.

Loading a work has five stages, committed separately and in order: 1 journal,
2 paper, 3 authors, 4 keywords, 5 topics. A work that breaks a rule at stage n
keeps what stages before n loaded. Stage 0 is the required-field check. All
rules are evaluated for the whole batch before anything is written, child rows
(authorships, keywords, topics) included, and rolled up to the first failing
stage per work; then stage n loads the works whose ``failed_stage`` is NULL or
greater than n.

Keyword names are unique: a keyword ID whose normalized name was first taken by
another ID earlier in the batch (in order of first sighting, then position)
fails its work at stage 4. Ownership is computed over the works that reach
stage 4 and break no other stage-4 rule; a work whose own entries give two IDs
one name can never load its keywords and owns none.
"""

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from papertrail.functions import (
    non_empty,
    short_id,
    surrogate_key,
    wall_time,
)
from papertrail.operators import catalog, projections, taxonomy
from papertrail.plans import scratch
from papertrail.operators import quality as q

STAGES = {0: "required", 1: "journal", 2: "paper", 3: "authors", 4: "keywords", 5: "topics"}


def _first_of(ids_expr, id_col, index_col):
    """True for the first entry of its ID within the work's list (0-based index)."""
    return F.array_position(ids_expr, F.col(id_col)) == F.col(index_col) + 1


def _violations(df: DataFrame, stage: int, checks, order_col: str) -> DataFrame:
    rules = q.rule_names(checks)
    return (
        df.select("source_record_id", rules.alias("_rules"), F.col(order_col).cast("int").alias("_ord"))
        .filter(F.size("_rules") > 0)
        .select("source_record_id", F.lit(stage).alias("stage"), F.get("_rules", 0).alias("rule"), "_ord")
    )


def child_rows(works: DataFrame):
    """Authorships, keywords and topics of parsed works, each flagged with whether
    it is the first entry of its ID in the work (only first entries make links)."""
    w = F.col("w")
    keep = ("seq", "first_seq")
    auth = projections.author_stub_columns(
        projections.explode_authorships(
            works.withColumn("_ids", F.transform(F.coalesce(w["authorships"], F.array()), lambda a: short_id(a["author"]["id"]))),
            keep=keep + ("_ids",),
        )
    )
    auth = auth.withColumn("is_first", F.array_position(F.col("_ids"), F.col("author_id")) == F.col("author_order")).drop("_ids")

    kw = projections.explode_keywords(
        works.withColumn("_ids", F.transform(F.coalesce(w["keywords"], F.array()), lambda k: short_id(k["id"]))),
        keep=keep + ("_ids",),
    ).filter(non_empty(F.col("keyword_name")))
    kw = kw.withColumn("is_first", _first_of(F.col("_ids"), "keyword_id", "position")).drop("_ids")

    tp = projections.explode_topics(
        works.withColumn(
            "_ids",
            F.transform(
                F.coalesce(w["topics"], F.array()),
                lambda t: F.coalesce(short_id(t["id"]), F.concat(F.lit("name:"), t["display_name"])),
            ),
        ),
        keep=keep + ("_ids",),
    )
    tp_key = F.coalesce(F.col("topic_id"), F.concat(F.lit("name:"), F.col("topic_name")))
    tp = tp.withColumn("is_first", F.array_position(F.col("_ids"), tp_key) == F.col("position") + 1).drop("_ids")
    return auth, kw, tp


def name_clashes(claims: DataFrame, materialize=None) -> DataFrame:
    """Works whose keyword names are taken by another ID: the works that fail.

    ``claims`` has ``source_record_id`` (NULL for names stored by earlier runs),
    ``normalized_name``, ``keyword_id`` and ``_rank`` (batch order). The result is
    that of loading the works one after another: a work fails when an earlier work
    that loaded holds one of its names under another ID, and a failing work takes
    no name. Only names that several IDs claim matter. Their works are settled in
    rounds: one fails as soon as such a holder is known, and loads once every
    earlier rival of all its names is known to fail. The earliest open work always
    settles, so the rounds end.
    """
    # Each round is written: the plan of a cached table would hold all rounds before it.
    keep = materialize or scratch.materialize
    ids = claims.groupBy("normalized_name").agg(F.min("keyword_id").alias("lo"), F.max("keyword_id").alias("hi"))
    contested = claims.join(ids.filter("lo < hi").select("normalized_name"), "normalized_name", "left_semi")
    state = F.when(F.col("source_record_id").isNull(), F.lit("loads")).otherwise(F.lit("open"))
    claims = keep(contested.withColumn("_state", state))
    earlier = Window.partitionBy("normalized_name").orderBy("_rank").rowsBetween(Window.unboundedPreceding, -1)

    def rival(state: str) -> Column:
        """Whether an earlier claim in this state has another ID."""
        own = F.when(F.col("_state") == state, F.col("keyword_id"))
        other = (F.min(own).over(earlier) != F.col("keyword_id")) | (F.max(own).over(earlier) != F.col("keyword_id"))
        return F.coalesce(other, F.lit(False))

    while not claims.filter("_state = 'open'").isEmpty():
        works = (
            claims.withColumns({"_taken": rival("loads"), "_waits": rival("open")}).filter("_state = 'open'")
            .groupBy("source_record_id").agg(F.max("_taken").alias("_taken"), F.max("_waits").alias("_waits"))
        )
        settled = works.select(
            "source_record_id",
            F.when(F.col("_taken"), F.lit("fails")).when(F.col("_waits"), F.lit("open")).otherwise(F.lit("loads")).alias("_new"),
        )
        claims = keep(
            claims.join(settled, "source_record_id", "left")
            .withColumn("_state", F.coalesce("_new", "_state")).drop("_new")
        )
    return claims.filter("_state = 'fails'").select("source_record_id").distinct()


def paper_failures(works: DataFrame, keep=()) -> DataFrame:
    """Per work: its paper columns ``p`` and the first of stages 0 to 2 that it fails, with the rule (NULL when its paper loads).

    These stages depend on the work alone: neither its authors, keywords and topics nor other works matter.
    """
    p, j = F.col("p"), F.col("j")
    base = works.select(
        "source_record_id", *keep,
        F.struct(*projections.paper_columns(full=True, abstract=False)).alias("p"),
        F.when(projections.venue_stub_id().isNotNull(), F.struct(*projections.journal_stub_columns())).alias("j"),
    )
    early = base.select(
        "source_record_id", *keep, "p",
        F.when(~non_empty(p["title"]), F.lit("missing_title")).alias("s0"),
        F.get(q.rule_names(q.journal_checks(j) + q.journal_length_checks(j)), 0).alias("s1"),
        F.get(q.rule_names(q.paper_checks(p) + q.paper_length_checks(p)), 0).alias("s2"),
    )
    stage = F.when(F.col("s0").isNotNull(), F.lit(0)).when(F.col("s1").isNotNull(), F.lit(1)).when(F.col("s2").isNotNull(), F.lit(2))
    return early.select("source_record_id", *keep, "p", stage.alias("stage"), F.coalesce("s0", "s1", "s2").alias("rule"))


def evaluate_stages(
    works: DataFrame, auth: DataFrame, kw: DataFrame, tp: DataFrame, stored_keywords: DataFrame | None = None,
    materialize=None,
) -> DataFrame:
    """Per work: ``failed_stage`` (NULL when it loads fully) and ``process_error``.

    ``stored_keywords`` (``keyword_id, normalized_name``) are names taken by
    earlier runs; they own their names before any keyword of this batch.
    """
    early_v = paper_failures(works).filter(F.col("stage").isNotNull()).select(
        "source_record_id", "stage", "rule", F.lit(0).alias("_ord")
    )

    a = _Row(auth)
    auth_v = _violations(
        auth.withColumn("_link", F.col("is_first")),
        3,
        q.author_checks(a)
        + [(n, F.col("is_first") & c) for n, c in q.authorship_link_checks(a) + q.authorship_link_length_checks(a)],
        "author_order",
    )
    k = _Row(kw)
    kw_v = _violations(
        kw, 4, q.keyword_checks(k) + [(n, F.col("is_first") & c) for n, c in q.keyword_link_checks(k)], "position"
    )
    t = _Row(tp)
    tp_v = _violations(
        tp, 5, q.topic_checks(t) + [(n, F.col("is_first") & c) for n, c in q.topic_link_checks(t)], "position"
    )

    # Both are read several times below. Written, the children of the works are tested and listed once.
    keep = materialize or scratch.materialize
    broken = keep(early_v.unionByName(auth_v).unionByName(kw_v).unionByName(tp_v).groupBy("source_record_id").agg(
        F.min(F.struct("stage", "_ord", "rule")).alias("f")
    ).select("source_record_id", "f.*"))

    # Keyword ownership (unique normalized names) among works that reach stage 4.
    eligible = keep(kw.select("source_record_id", "normalized_name", "keyword_id", "first_seq", "position").join(
        broken.filter(F.col("stage") <= 4).select("source_record_id"), "source_record_id", "left_anti"
    ))
    self_clash = (
        eligible.groupBy("source_record_id", "normalized_name")
        .agg(F.countDistinct("keyword_id").alias("_ids"))
        .filter(F.col("_ids") > 1)
        .select("source_record_id")
        .distinct()
    )
    claims = eligible.join(self_clash, "source_record_id", "left_anti").select(
        "source_record_id", "normalized_name", "keyword_id",
        F.struct(F.lit(1).alias("batch"), "first_seq", "source_record_id", "position").alias("_rank")
    )
    if stored_keywords is not None:
        rank_type = claims.schema["_rank"].dataType
        stored_rank = F.struct(
            F.lit(0).alias("batch"),
            *[F.lit(None).cast(f.dataType).alias(f.name) for f in rank_type.fields if f.name != "batch"],
        )
        stored = stored_keywords.select(
            F.lit(None).cast("string").alias("source_record_id"), "normalized_name", "keyword_id", stored_rank.alias("_rank")
        )
        claims = claims.unionByName(stored)
    failing = name_clashes(claims, materialize)
    owners = claims.join(failing, "source_record_id", "left_anti").groupBy("normalized_name").agg(
        F.min_by("keyword_id", "_rank").alias("_owner")
    )
    clash = (
        eligible.join(owners, "normalized_name", "left")
        .filter(F.col("_owner").isNull() | (F.col("_owner") != F.col("keyword_id")))
        .select("source_record_id", F.lit(4).alias("stage"), F.lit("keyword_name_taken").alias("rule"), F.col("position").cast("int").alias("_ord"))
    )
    all_v = broken.unionByName(clash).groupBy("source_record_id").agg(F.min(F.struct("stage", "_ord", "rule")).alias("f"))
    all_v = all_v.select("source_record_id", "f.stage", "f.rule")
    return works.select("source_record_id").join(all_v, "source_record_id", "left").select(
        "source_record_id",
        F.col("stage").cast("int").alias("failed_stage"),
        F.col("rule").alias("process_error"),
    )


class _Row:
    """Attribute access to the columns of a DataFrame, for rule builders."""

    def __init__(self, df: DataFrame):
        self._df = df

    def __getitem__(self, name: str):
        return F.col(name)


@dataclass
class ProcessResult:
    outcomes: DataFrame
    tables: dict


def loaded_at(outcomes: DataFrame, stage: int) -> DataFrame:
    """Works whose stage ``stage`` committed: ``failed_stage`` NULL or greater."""
    return outcomes.filter(F.col("failed_stage").isNull() | (F.col("failed_stage") > stage)).select("source_record_id")


def _new_links(rows: DataFrame, links: DataFrame | None, keys: list[str]) -> DataFrame:
    """``is_first`` only where the entry would make a link that is not stored yet."""
    if links is None:
        return rows
    marked = rows.join(links.select(*keys, F.lit(True).alias("_linked")), keys, "left")
    return marked.withColumn("is_first", F.col("is_first") & F.col("_linked").isNull()).drop("_linked")


def _topic_id_links(known: dict) -> DataFrame | None:
    """Stored paper-topic links under every source ID of their topic."""
    links, maps = known.get("paper_topics"), known.get("taxonomy_mappings")
    if links is None or maps is None:
        return None
    ids = maps.filter("level = 'topic'").select(F.col("source_record_id").alias("topic_id"), F.col("node_key").alias("topic_key"))
    return links.select("source_record_id", "topic_key").join(ids, "topic_key")


def process_works(
    works: DataFrame,
    run_id: str,
    run_ts: dt.datetime,
    state: dict | None = None,
    raw_ids: DataFrame | None = None,
    materialize=None,
    stored: dict | None = None,
) -> ProcessResult:
    """Load parsed pending works into the core tables.

    ``works`` are parsed current works (``source_record_id, seq, first_seq, w, keys``).
    ``state`` holds the current core tables (missing ones count as empty).
    Returns the outcome per work and the next state of every touched table.
    With ``stored`` the works are judged against those tables instead, and the
    returned ones hold this batch's rows alone, for the caller to merge.
    """
    state = state or {}
    known = state if stored is None else stored
    stamp = wall_time(run_ts)
    keep = materialize or (lambda df: df)
    auth, kw, tp = child_rows(works)
    # A link that is stored is never written again, so its rules are not tested.
    auth = _new_links(auth, known.get("paper_authors"), ["source_record_id", "author_id"])
    kw = _new_links(kw, known.get("paper_keywords"), ["source_record_id", "keyword_id"])
    tp = _new_links(tp, _topic_id_links(known), ["source_record_id", "topic_id"])
    stored_kw = known.get("keywords")
    if stored_kw is not None:
        stored_kw = stored_kw.select("keyword_id", "normalized_name")
    outcomes = keep(evaluate_stages(works, auth, kw, tp, stored_kw, materialize).withColumn(
        "processed_status", F.when(F.col("failed_stage").isNull(), F.lit("processed")).otherwise(F.lit("failed"))
    ))

    tables = {}
    # Stage 1: venue types and journals.
    at1 = loaded_at(outcomes, 1)
    stubs = projections.project_journal_stubs(works.join(at1, "source_record_id")).join(
        works.select("source_record_id", "seq"), "source_record_id"
    )
    tables["journal_types"] = catalog.merge_journal_types(state.get("journal_types"), stubs.select("type_code"), stamp)
    tables["journals"], tables["journal_source_mappings"] = catalog.merge_journal_stubs(
        state.get("journals"), state.get("journal_source_mappings"), stubs, stamp
    )
    # Stage 2: papers.
    at2 = works.join(loaded_at(outcomes, 2), "source_record_id")
    papers = projections.project_papers(at2, full=True).join(
        at2.select("source_record_id", "seq", "first_seq", "first_primary_topic_id"), "source_record_id"
    ).withColumn("raw_work_id", surrogate_key("raw_work", F.col("source_record_id")))
    # The mapping keeps the primary topic of the work's first sighting.
    papers = papers.withColumn("primary_topic_id", F.col("first_primary_topic_id")).drop("first_primary_topic_id")
    if raw_ids is not None:
        papers = papers.drop("raw_work_id").join(raw_ids, "source_record_id", "left")
    tables["papers"], tables["paper_source_mappings"] = catalog.merge_papers(
        state.get("papers"), state.get("paper_source_mappings"), papers, stamp
    )
    # Stage 3: authors and paper-author links.
    a3 = auth.join(loaded_at(outcomes, 3), "source_record_id")
    tables["authors"], tables["author_source_mappings"] = catalog.merge_author_stubs(
        state.get("authors"), state.get("author_source_mappings"), a3, stamp
    )
    tables["paper_authors"] = catalog.link_paper_authors(state.get("paper_authors"), a3, stamp)
    # Stage 4: keywords and links.
    k4 = kw.join(loaded_at(outcomes, 4), "source_record_id")
    tables["keywords"], tables["keyword_source_mappings"] = catalog.merge_keywords(
        state.get("keywords"), state.get("keyword_source_mappings"), k4, stamp
    )
    tables["paper_keywords"] = catalog.link_paper_keywords(state.get("paper_keywords"), k4, stamp)
    # Stage 5: taxonomy and paper-topic links.
    t5 = tp.join(loaded_at(outcomes, 5), "source_record_id").withColumn(
        "_order", F.struct("first_seq", "source_record_id", "position")
    )
    resolved, nodes, maps = taxonomy.build_topic_hierarchy(t5, "_order", known.get("taxonomy_mappings"), materialize, known)
    tax = taxonomy.taxonomy_tables(
        nodes, maps, stamp,
        {lvl: state.get(f"research_{lvl}s") for lvl in taxonomy.LEVELS} | {"mappings": state.get("taxonomy_mappings")},
    )
    for lvl in taxonomy.LEVELS:
        tables[f"research_{lvl}s"] = tax[lvl]
    tables["taxonomy_mappings"] = tax["mappings"]
    tables["paper_topics"] = taxonomy.link_paper_topics(state.get("paper_topics"), resolved, stamp)
    return ProcessResult(outcomes.select("source_record_id", "processed_status", "failed_stage", "process_error"), tables)
