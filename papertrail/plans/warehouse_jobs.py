"""End-to-end jobs that write the warehouse: create tables, land and process
works, re-process them, and sync keyword scopes.

A job reads the previous state folder (if any) and writes its next state to a
new run folder under the session's checkpoint folder: the internal tables under
``state/`` (the form the next job continues from) and the warehouse tables under
``warehouse/`` in their fixed schemas. Nothing is updated in place, so a retried
job rewrites its own folder and a replay starts from the same inputs.
"""

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from papertrail.functions import surrogate_key, wall_time
from papertrail.operators import raw as RAW
from papertrail.operators.catalog import OPENALEX, SEED_SOURCES, register_sources, source_id
from papertrail.plans import crawl
from papertrail.plans import process as PROC
from papertrail.plans.common import DEFAULT_RUN_TS, landed
from papertrail.plans.scratch import materialize, run_folder
from papertrail.plans.warehouse import TABLES, Warehouse
from papertrail.sources import pages as P

RAW_RENAMES = {"record_id": "source_record_id", "entity": "source_entity"}
LEVEL_TABLE = {"domain": "research_domains", "field": "research_fields", "subfield": "research_subfields", "topic": "research_topics"}
PARENT = {"domain": None, "field": "domain", "subfield": "field", "topic": "subfield"}


class State:
    """The internal tables of one run folder, read back for the next job."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.warehouse = Warehouse(spark, f"{self.folder}/warehouse")
        # The parsed works of the run that wrote this state, for jobs that go on in its session.
        self.works: DataFrame | None = None
        self._places: dict[str, str] | None = None

    def path(self, name: str) -> str:
        return f"{self.folder}/state/{name}"

    def write(self, name: str, df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(self.path(name))

    def _carried(self) -> dict[str, str]:
        """Where the tables are that this run took over as they were."""
        if self._places is None:
            places = self._read(self.path("places"))
            self._places = {} if places is None else {r.table_name: r.path for r in places.collect()}
        return self._places

    def read(self, name: str) -> DataFrame | None:
        """The table, or None if it was never written; any other failure is raised."""
        own = self._read(self.path(name))
        if own is None and name in self._carried():
            return self._read(self._carried()[name])
        return own

    def _read(self, path: str) -> DataFrame | None:
        try:
            return self.spark.read.parquet(path)
        except AnalysisException as e:
            if e.getCondition() == "PATH_NOT_FOUND":
                return None
            raise

    def carry(self, earlier: "State") -> None:
        """Takes over every table of an earlier state that this one has not written.

        Run folders never change once written, so only the tables' places are noted.
        """
        places = dict(self._carried())
        for name in [*CORE_STATE, *OTHER_STATE]:
            if name in places or self._read(self.path(name)) is not None:
                continue
            if earlier._read(earlier.path(name)) is not None:
                places[name] = earlier.path(name)
            elif name in earlier._carried():
                places[name] = earlier._carried()[name]
        if places:
            self.write("places", self.spark.createDataFrame(list(places.items()), "table_name string, path string").coalesce(1))
        self._places = places

    def tables(self, names) -> dict:
        out = {}
        for n in names:
            df = self.read(n)
            if df is not None:
                out[n] = df
        return out


CORE_STATE = [
    "journal_types", "journals", "journal_source_mappings", "papers", "paper_source_mappings", "authors",
    "author_source_mappings", "paper_authors", "keywords", "keyword_source_mappings", "paper_keywords",
    "research_domains", "research_fields", "research_subfields", "research_topics", "taxonomy_mappings", "paper_topics",
]


# What later jobs add to the core tables, and the raw layer.
OTHER_STATE = ["journal_topics", "paper_source_checks", "raw_work", "raw_author", "raw_venue", "raw_registry"]


def write_core_warehouse(wh: Warehouse, tables: dict) -> None:
    """Write the core tables of an internal state in their warehouse shape."""
    simple = {
        "journal_types": {}, "journals": {}, "journal_source_mappings": {}, "papers": {}, "paper_source_mappings": {},
        "authors": {"author_pk": "author_id"}, "author_source_mappings": {"author_pk": "author_id"},
        "paper_authors": {"author_pk": "author_id"}, "keywords": {"keyword_pk": "keyword_id"},
        "keyword_source_mappings": {"keyword_pk": "keyword_id"}, "paper_keywords": {"keyword_pk": "keyword_id"},
        "paper_topics": {"topic_key": "topic_id"},
    }
    writes = [(f"core.{name}", tables[name], renames) for name, renames in simple.items() if name in tables]
    for level, table in LEVEL_TABLE.items():
        if table in tables:
            ren = {f"{level}_key": f"{level}_id"}
            if PARENT[level]:
                ren[f"{PARENT[level]}_key"] = f"{PARENT[level]}_id"
            writes.append((f"core.{table}", tables[table], ren))
    if "taxonomy_mappings" in tables:
        m = tables["taxonomy_mappings"]
        for level in LEVEL_TABLE:
            writes.append((
                f"core.{level}_source_mappings",
                m.filter(F.col("level") == level).withColumn("source_id", source_id(OPENALEX)),
                {"node_key": f"{level}_id"},
            ))
    # Side by side, so that small tables and the last tasks of large ones don't leave the cluster idle.
    with ThreadPoolExecutor(8) as pool:
        list(pool.map(lambda table: wh.write(*table), writes))


def raw_from_state(state: State | None, entity: str) -> DataFrame | None:
    if state is None:
        return None
    df = state.read(f"raw_{entity}")
    return None if df is None else df.drop("_change")


RAW_TABLE = {
    "work": ("raw.openalex_works", "raw_work_id"),
    "author": ("raw.openalex_authors", "raw_author_id"),
    "venue": ("raw.openalex_sources", "raw_source_id"),
    "registry": ("raw.crossref_works", "raw_crossref_work_id"),
}


def write_raw(state: State, entity: str, raw: DataFrame) -> None:
    """Write a raw table to the state folder and to the warehouse."""
    state.write(f"raw_{entity}", raw.drop("_change"))
    name, key = RAW_TABLE[entity]
    src = "Crossref" if entity == "registry" else OPENALEX
    state.warehouse.write(
        name, state.read(f"raw_{entity}").withColumn("source_id", source_id(src)), {**RAW_RENAMES, "raw_id": key}
    )


def job_run_row(spark, run_id: str, name: str, job_type: str, run_ts, counts: DataFrame, status: str | None = None) -> DataFrame:
    """One ``ops.job_runs`` row from a one-row counts frame (``records_in``,
    ``records_out``, ``records_failed``); the status follows the job type's rules."""
    from papertrail.plans.ops import job_status

    stamp = wall_time(run_ts)
    st = F.lit(status) if status else job_status(F.lit(job_type), F.col("records_in"), F.col("records_failed"))
    return counts.select(
        F.lit(run_id).alias("job_run_id"), F.lit(name).alias("job_name"), F.lit(job_type).alias("job_type"),
        st.alias("status"), stamp.alias("started_at"), stamp.alias("finished_at"),
        "records_in", "records_out", "records_failed",
    )


def load_works(
    spark: SparkSession,
    pages: DataFrame | None,
    out: State,
    run_id: str,
    run_ts: dt.datetime | None = None,
    prev: State | None = None,
    only_pending: DataFrame | None = None,
    raw_before: DataFrame | None = None,
) -> DataFrame:
    """Land ``pages`` into the raw works table and process every pending work
    into the core tables; write raw, core, job run and log rows to ``out``.
    Without ``pages`` the raw works stay as they are.

    ``only_pending`` (record IDs) restricts processing to those pending rows;
    ``raw_before`` replaces the previous state's raw works table (a re-queued copy).
    Returns the outcome per processed work.
    """
    ts = run_ts or DEFAULT_RUN_TS
    stamp = wall_time(ts)
    before = raw_before if raw_before is not None else raw_from_state(prev, "work")
    if pages is None:
        raw = before
    else:
        raw = materialize(RAW.merge_raw(before, RAW.work_raw_sightings(pages), run_id).drop("_change"))
    pending = raw.filter(F.col("processed_status") == "pending")
    if only_pending is not None:
        pending = pending.join(only_pending.select(F.col("record_id")), "record_id", "left_semi")
    works = P.parse_works(
        pending.select(
            F.col("record_id").alias("source_record_id"), "seq", "first_seq", "first_primary_topic_id",
            F.col("raw_data").alias("payload"),
        )
    ).drop("payload")
    works = out.works = materialize(works)
    state = prev.tables(CORE_STATE) if prev is not None else {}
    raw_ids = pending.select(F.col("record_id").alias("source_record_id"), F.col("raw_id").alias("raw_work_id"))
    result = PROC.process_works(works, run_id, ts, state, raw_ids=raw_ids, materialize=materialize)
    outcomes = result.outcomes  # already read from its written copy
    raw_next = RAW.apply_process_outcomes(
        raw, outcomes.select(F.lit("work").alias("entity"), F.col("source_record_id").alias("record_id"), "processed_status", "process_error")
    )
    write_raw(out, "work", raw_next)
    with ThreadPoolExecutor(8) as pool:
        list(pool.map(lambda table: out.write(table[0], table[1].drop("_change")), result.tables.items()))
    write_core_warehouse(out.warehouse, out.tables(CORE_STATE))
    out.warehouse.write("raw.api_sources", register_sources(spark, None, SEED_SOURCES, stamp))
    counts = outcomes.agg(
        F.count(F.lit(1)).cast("int").alias("records_in"),
        F.count_if(F.col("processed_status") == "processed").cast("int").alias("records_out"),
        F.count_if(F.col("processed_status") == "failed").cast("int").alias("records_failed"),
    )
    earlier = prev.warehouse if prev is not None else None
    out.warehouse.add("ops.job_runs", job_run_row(spark, run_id, "process_works", "process", ts, counts), earlier)
    ok = F.col("processed_status") == "processed"
    logs = outcomes.select(
        F.xxhash64(F.lit(run_id), "source_record_id").alias("log_id"),
        F.lit(run_id).alias("job_run_id"),
        F.when(ok, F.lit("INFO")).otherwise(F.lit("ERROR")).alias("log_level"),
        F.when(ok, F.lit("work processed")).otherwise(F.concat(F.lit("work failed: "), "process_error")).alias("message"),
        F.lit("work").alias("source_entity"), "source_record_id",
        F.when(~ok, F.col("process_error")).alias("error_detail"), stamp.alias("created_at"),
    )
    out.warehouse.add("ops.job_logs", logs, earlier)
    if prev is not None:
        out.carry(prev)
    out.write("outcomes", outcomes)
    return out.read("outcomes")


def process_works(spark: SparkSession, tables_dir: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """Land every landed work page and load all pending works into the core
    tables, recording per work whether it was processed or failed."""
    out = State(spark, run_folder(spark, "process"))
    o = load_works(spark, landed(spark, tables_dir, "work_pages"), out, "process-1", run_ts)
    return o.select("source_record_id", "processed_status", "failed_stage", "process_error")


def reprocess_works(
    spark: SparkSession, tables_dir: str, limit: int | None = 0, record_id: str | None = None,
    run_ts: dt.datetime | None = None, prev_folder: str | None = None,
) -> DataFrame:
    """Re-queue stored raw works (all, the ``limit`` first fetched earliest, or one
    ID) and rebuild their core rows from the stored payloads.

    ``prev_folder`` is the state folder of an earlier load; without it the
    landed pages are loaded first.
    """
    if prev_folder is None:
        first = State(spark, run_folder(spark, "process"))
        load_works(spark, landed(spark, tables_dir, "work_pages"), first, "process-1", run_ts)
    else:
        first = State(spark, prev_folder)
    marked = materialize(RAW.requeue_raw(first.read("raw_work"), limit, record_id))
    selected = marked.filter("requeued").select("record_id")
    out = State(spark, run_folder(spark, "reprocess"))
    o = load_works(
        spark, None, out, "reprocess-1", run_ts, prev=first, only_pending=selected,
        raw_before=marked.drop("requeued"),
    )
    n_in = selected.agg(F.count(F.lit(1)).cast("int").alias("records_in")).withColumns(
        {"records_out": F.col("records_in"), "records_failed": F.lit(0)}
    )
    out.warehouse.add("ops.job_runs", job_run_row(spark, "reprocess-1", "reprocess_works", "reprocess", run_ts or DEFAULT_RUN_TS, n_in))
    return o.select("source_record_id", "processed_status", "failed_stage")


def sync_works(
    spark: SparkSession, tables_dir: str, keywords: list[str] | None = None, run_ts: dt.datetime | None = None
) -> DataFrame:
    """Incremental keyword ingest: land the requested scopes' pages into the raw
    works table, set unreadable pages aside, record an ingest run per scope,
    advance the bookmarks and process what changed. Returns the per-scope counts."""
    from papertrail.plans.works import normalize_keyword_list

    ts = run_ts or DEFAULT_RUN_TS
    scopes = normalize_keyword_list(keywords)
    pages = landed(spark, tables_dir, "work_pages")
    sel = pages.filter(crawl.scope_key(F.col("scope_value")).isin(*scopes))
    out = State(spark, run_folder(spark, "sync"))
    report = materialize(crawl.sync_report(pages, scopes))
    out.write("quarantined_pages", P.quarantined_pages(P.parse_pages(sel)))
    stamp = wall_time(ts)
    runs = report.select(
        surrogate_key("pipeline_run", F.lit(str(ts)), F.col("scope_value")).alias("run_id"),
        source_id(OPENALEX).alias("source_id"), F.lit("works").alias("source_entity"),
        F.col("scope_value").alias("query_keyword"),
        F.when(F.col("failed_pages") > 0, F.lit("failed")).otherwise(F.lit("success")).alias("status"),
        stamp.alias("started_at"), stamp.alias("finished_at"),
        F.col("records_fetched").alias("records_fetched"), F.col("records_changed").alias("records_inserted"),
        F.col("failed_pages").alias("records_failed"),
    )
    out.warehouse.write("raw.pipeline_runs", runs)
    marks = crawl.advance_watermarks(spark, tables_dir, ts).filter(crawl.scope_key(F.col("scope_value")).isin(*scopes))
    out.warehouse.write(
        "ops.crawl_watermarks",
        marks.select(
            surrogate_key("watermark", F.col("scope_value")).alias("watermark_id"), source_id(OPENALEX).alias("source_id"),
            F.lit("works").alias("source_entity"), F.lit("keyword").alias("scope_type"), "*",
        ).withColumn("created_at", stamp),
    )
    load_works(spark, sel, out, "sync-1", ts)
    return report


def warehouse_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create the missing warehouse tables under their fixed schemas, land the
    raw layer from the landed tables, and list every table with its row count."""
    from papertrail.plans.raw import merged_raw

    out = State(spark, run_folder(spark, "warehouse"))
    created = out.warehouse.ensure()
    for entity in ("work", "author", "venue", "registry"):
        write_raw(out, entity, merged_raw(spark, tables_dir, entity))
    rows = []
    for name in TABLES:
        df = out.warehouse.read(name)
        rows.append(
            df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name.split(".")[0]).alias("layer"), F.lit(name.split(".")[1]).alias("table_name"),
                F.lit(len(df.columns)).alias("column_count"), F.lit(name in created).alias("created"), "row_count",
            )
        )
    out_df = rows[0]
    for r in rows[1:]:
        out_df = out_df.unionByName(r)
    return out_df

