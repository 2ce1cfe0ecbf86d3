"""Per-scope accounting of a keyword sync and of weekly ingest runs on made-up pages."""

import datetime as dt

from tests.builders import at, page_body, rows, work

from papertrail.plans import crawl


def sync_landing(landing):
    a, b = work("W1", title="A"), work("W1", title="B")
    return landing.pages(
        [
            (1, "Graphs ", at(0), 200, page_body([a, work("W2")])),
            (1, "Graphs ", at(0), 200, page_body([a, work("W2")])),  # delivered twice
            (2, "graphs", at(7), 200, page_body([a, b])),
            (3, "graphs", at(7), 500, None),
            (4, "trees", at(8), 200, '{"results": ['),  # cut off on purpose
            (5, "other", at(8), 200, page_body([work("W9")])),
        ]
    ).empty_rest()


def test_sync_counts_pages_and_changes_per_requested_scope(spark, landing):
    lp = sync_landing(landing)
    got = crawl.sync_works(spark, lp.root, keywords=[" GRAPHS", "trees", "absent"])
    assert rows(got, "scope_value", "pages_landed", "failed_pages", "records_fetched", "records_changed") == [
        ("absent", 0, 0, 0, 0), ("graphs", 2, 1, 4, 3), ("trees", 0, 1, 0, 0),
    ]


def test_ingest_runs_are_weekly_per_scope(spark, landing):
    lp = sync_landing(landing)
    got = crawl.ingest_run_totals(spark, lp.root)
    d = dt.date
    assert rows(got, "scope_value", "run_date", "records_fetched", "records_inserted", "records_failed", "status") == [
        ("Graphs ", d(2024, 1, 1), 2, 2, 0, "success"),
        ("graphs", d(2024, 1, 8), 2, 1, 1, "failed"),
        ("other", d(2024, 1, 8), 1, 1, 0, "success"),
        ("trees", d(2024, 1, 8), 0, 0, 1, "failed"),
    ]
