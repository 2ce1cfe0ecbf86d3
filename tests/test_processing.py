"""Loading works into the core tables: stages, raw merges, links, jobs and the stream."""

from pyspark.sql import functions as F

from tests.builders import at, page_body, rows, work

from papertrail.operators.raw import merge_raw, work_raw_sightings
from papertrail.plans import catalog
from papertrail.plans.scratch import run_folder
from papertrail.plans.warehouse_jobs import State, load_works, reprocess_works
from papertrail.streaming import works_stream


def staged_pages(landing):
    ok = work("W1")
    ok["authorships"].append(ok["authorships"][0])  # the same author listed twice
    no_title = work("W2", title="")
    old = work("W3", year=1400)
    clash = work("W4")
    clash["keywords"] = [{"id": "https://ids.example.org/keywords/graphs-2", "display_name": " graphs", "score": 0.4}]
    bad_position = work("W5")
    bad_position["authorships"][0]["author_position"] = "middle-ish"
    bad_score = work("W6")
    bad_score["keywords"] = [{"id": "https://ids.example.org/keywords/trees", "display_name": "Trees", "score": 1.5}]
    return landing.pages(
        [
            (1, "graphs", at(0), 200, page_body([ok, no_title, old])),
            (2, "graphs", at(1), 200, page_body([clash, bad_position, bad_score])),
        ]
    ).empty_rest()


EXPECTED = [
    ("W1", "processed", None, None),
    ("W2", "failed", 0, "missing_title"),
    ("W3", "failed", 2, "year_range"),
    ("W4", "failed", 4, "keyword_name_taken"),
    ("W5", "failed", 3, "position_enum"),
    ("W6", "failed", 4, "score_range"),
]


def test_stages_fail_in_order_and_earlier_stages_stay_loaded(spark, landing):
    lp = staged_pages(landing)
    got = catalog.process_works(spark, lp.root)
    assert rows(got, "source_record_id", "processed_status", "failed_stage", "process_error") == EXPECTED
    papers = {r["source_record_id"] for r in catalog.merge_papers(spark, lp.root).collect()}
    assert papers == {"W1", "W4", "W5", "W6"}
    journals = catalog.merge_journal_stubs(spark, lp.root).collect()
    assert [(r["venue_id"], r["works_naming"], r["type_code"]) for r in journals] == [("S1", 5, "journal")]
    links = rows(catalog.link_paper_authors(spark, lp.root), "source_record_id", "author_id", "author_order")
    assert links == [("W1", "A1", 1), ("W4", "A1", 1), ("W6", "A1", 1)]
    kws = rows(catalog.merge_keywords(spark, lp.root), "keyword_id", "normalized_name", "works_linked")
    assert kws == [("graphs", "graphs", 1)]
    assert catalog.check_references(spark, lp.root).count() == 0


def test_papers_are_decided_without_their_children(spark, landing, monkeypatch):
    lp = staged_pages(landing)

    def unused(*_):
        raise AssertionError("authors, keywords and topics don't decide on a paper")

    with monkeypatch.context() as m:
        m.setattr(catalog, "child_rows", unused)
        papers = catalog.merge_papers(spark, lp.root)
    loaded = [w for w, _, stage, _ in EXPECTED if stage is None or stage > 2]
    assert rows(papers, "source_record_id") == [(w,) for w in loaded]
    assert rows(catalog.loaded_children(spark, lp.root)["papers"], "source_record_id") == [(w,) for w in loaded]


def test_late_sightings_leave_the_newest_payload(spark, landing):
    old, new = work("W1", title="Old"), work("W1", title="New")
    lp = landing.pages(
        [
            (1, "x", at(0), 200, page_body([old])),
            (2, "y", at(2), 200, page_body([old])),
            (3, "z", at(5), 200, page_body([new])),
        ]
    ).empty_rest()
    pages = spark.read.parquet(f"{lp.root}/work_pages.parquet")
    seen = {n: work_raw_sightings(pages.filter(f"page_id = {n}")) for n in (1, 2, 3)}
    stored = merge_raw(merge_raw(None, seen[2], "r"), seen[3], "r").withColumn("processed_status", F.lit("processed"))
    late, once = merge_raw(stored, seen[1], "r").first(), merge_raw(None, work_raw_sightings(pages), "r").first()
    kept = ["raw_data", "fingerprint", "query_keyword", "fetched_at", "last_seen_at", "sightings", "seq", "first_seq"]
    assert [late[c] for c in kept] == [once[c] for c in kept]
    assert (late["fetched_at"], late["last_seen_at"], late["processed_status"]) == (at(0), at(5), "processed")


def test_load_job_writes_tables_and_a_replay_changes_nothing(spark, landing):
    lp = staged_pages(landing)
    pages = spark.read.parquet(f"{lp.root}/work_pages.parquet")
    first = State(spark, run_folder(spark, "t-first"))
    out = load_works(spark, pages, first, "r1")
    assert rows(out, "source_record_id", "processed_status", "failed_stage", "process_error") == EXPECTED
    wh = first.warehouse
    assert wh.read("core.papers").count() == 4
    assert wh.read("core.paper_authors").count() == 3
    statuses = rows(wh.read("raw.openalex_works"), "source_record_id", "processed_status")
    assert statuses == [(w, s) for w, s, _, _ in EXPECTED]
    assert wh.read("ops.job_runs").first()["status"] == "failed"
    assert wh.read("ops.job_logs").count() == 6
    second = State(spark, run_folder(spark, "t-second"))
    again = load_works(spark, pages, second, "r2", prev=first)
    assert again.count() == 0
    assert second.read("raw_work").filter("processed_status = 'pending'").count() == 0
    assert second.warehouse.read("core.papers").count() == 4


def test_reprocess_rebuilds_the_selected_works(spark, landing):
    lp = staged_pages(landing)
    first = State(spark, run_folder(spark, "t-first"))
    load_works(spark, spark.read.parquet(f"{lp.root}/work_pages.parquet"), first, "r1")
    got = reprocess_works(spark, lp.root, limit=2, prev_folder=first.folder)
    assert rows(got, "source_record_id", "processed_status", "failed_stage") == [("W1", "processed", None), ("W2", "failed", 0)]
    one = reprocess_works(spark, lp.root, record_id="W4", prev_folder=first.folder)
    assert rows(one, "source_record_id", "failed_stage") == [("W4", 4)]


def test_stream_restart_equals_one_batch(spark, landing, tmp_path):
    lp = staged_pages(landing)
    pages = spark.read.parquet(f"{lp.root}/work_pages.parquet")
    src = tmp_path / "arrivals"
    folder = str(tmp_path / "stream-state")
    # First arrival: page 1 only; the stream stops after taking it.
    pages.filter("page_id = 1").coalesce(1).write.parquet(str(src / "work_pages.parquet"), mode="append")
    works_stream.run_stream(spark, str(src), folder)
    # Second arrival: page 2, and page 1 delivered again.
    pages.coalesce(1).write.parquet(str(src / "work_pages.parquet"), mode="append")
    works_stream.run_stream(spark, str(src), folder)
    assert works_stream.committed_batches(spark, folder) == [0, 1]
    got = works_stream.stream_state(spark, folder)
    assert rows(got, "source_record_id", "processed_status") == [(w, s) for w, s, _, _ in EXPECTED]
    assert {r["times_seen"] for r in got.collect()} == {1}


def test_files_that_arrived_together_are_one_batch(spark, landing, tmp_path):
    pages = spark.read.parquet(f"{staged_pages(landing).root}/work_pages.parquet")
    src, folder = tmp_path / "arrivals", str(tmp_path / "stream-state")
    for page in (1, 2):
        pages.filter(f"page_id = {page}").coalesce(1).write.parquet(str(src / "work_pages.parquet"), mode="append")
    works_stream.run_stream(spark, str(src), folder)
    assert works_stream.committed_batches(spark, folder) == [0]
    got = works_stream.stream_state(spark, folder)
    assert rows(got, "source_record_id", "processed_status") == [(w, s) for w, s, _, _ in EXPECTED]


def test_tables_left_as_they_were_are_not_copied(spark):
    first, second, third = (State(spark, run_folder(spark, f"t-{n}")) for n in (1, 2, 3))
    first.write("papers", spark.range(3))
    second.write("authors", spark.range(2))
    second.carry(first)
    third.carry(State(spark, second.folder))
    last = State(spark, third.folder)
    assert last.read("papers").count() == 3 and last.read("authors").count() == 2
    assert last.read("papers").inputFiles() == first.read("papers").inputFiles()


def test_a_failing_work_takes_no_keyword_names(spark, landing):
    def kw(kid, name):
        return {"id": f"https://ids.example.org/keywords/{kid}", "display_name": name, "score": 0.5}

    w0, w1, w2 = work("W0"), work("W1"), work("W2")
    w0["keywords"] = [kw("k0", "trees")]
    w1["keywords"] = [kw("k1", "Trees"), kw("k5", "graphs")]  # k1 clashes with k0, so W1 fails
    w2["keywords"] = [kw("k6", "graphs ")]  # free again: W1 never took "graphs"
    lp = landing.pages(
        [(1, "x", at(0), 200, page_body([w0])), (2, "x", at(1), 200, page_body([w1])), (3, "x", at(2), 200, page_body([w2]))]
    ).empty_rest()
    got = catalog.process_works(spark, lp.root)
    assert rows(got, "source_record_id", "failed_stage", "process_error") == [
        ("W0", None, None), ("W1", 4, "keyword_name_taken"), ("W2", None, None)
    ]
    kws = rows(catalog.merge_keywords(spark, lp.root), "keyword_id", "normalized_name")
    assert kws == [("k0", "trees"), ("k6", "graphs")]


def named(wid, *keywords):
    return work(wid, keywords=[{"id": f"https://ids.example.org/keywords/{k}", "display_name": n, "score": 0.5} for k, n in keywords])


def test_late_pages_and_given_up_names_reopen_decisions(spark, landing, tmp_path):
    """W2 takes a name before the late page of W1 arrives; W3 waits for a name that W4 gives up."""
    lp = landing.pages([
        (1, "x", at(1), 200, page_body([named("W1", ("k1", "Trees"))])),
        (2, "x", at(2), 200, page_body([named("W2", ("k2", "trees ")), named("W4", ("k4", "owls"))])),
        (3, "x", at(3), 200, page_body([named("W3", ("k3", "Owls"))])),
        (4, "x", at(4), 200, page_body([named("W4", ("k4", "hawks"))])),
    ]).empty_rest()
    pages = spark.read.parquet(f"{lp.root}/work_pages.parquet")
    once = rows(catalog.process_works(spark, lp.root), "source_record_id", "processed_status")
    src, folder = tmp_path / "arrivals", str(tmp_path / "late-state")
    for batch in ("page_id in (2, 3)", "page_id in (1, 4)"):
        pages.filter(batch).coalesce(1).write.parquet(str(src / "work_pages.parquet"), mode="append")
        works_stream.run_stream(spark, str(src), folder)
    assert rows(works_stream.stream_state(spark, folder), "source_record_id", "processed_status") == once
    assert once == [("W1", "processed"), ("W2", "failed"), ("W3", "processed"), ("W4", "processed")]
    keywords = works_stream.latest_store(spark, folder).read("keywords")
    assert rows(keywords, "keyword_id", "keyword_name") == [("k1", "Trees"), ("k3", "Owls"), ("k4", "hawks")]


def test_an_id_loses_once_for_each_name(spark, landing):
    """k9 loses on "trees", which W1 loaded, and on "owls", which no work loads but k5 had first."""
    lp = landing.pages([
        (1, "x", at(0), 200, page_body([named("W0", ("k5", "owls"), ("k6", "Owls")), named("W1", ("k7", "trees"))])),
        (2, "x", at(1), 200, page_body([named("W2", ("k9", "Trees"), ("k9", "OWLS"))])),
    ]).empty_rest()
    got = catalog.check_unique_keys(spark, lp.root)
    assert rows(got, "table_name", "key_value", "record_id") == [
        ("keywords", "owls", "k6"), ("keywords", "owls", "k9"), ("keywords", "trees", "k9"),
    ]
