"""Queries compared with their reference SQL run by DuckDB over the same landed tables."""

import glob
import os

import duckdb
import pytest

from papertrail.plans import details, registry, works
from papertrail.plans.oracles import ORACLE_SQL

QUERIES = {
    "scan_author_details": details.scan_author_details,
    "scan_venue_details": details.scan_venue_details,
    "scan_registry_responses": registry.scan_registry_responses,
    "format_page_ranges": works.format_page_ranges,
    "split_issns": works.split_issns,
    "normalize_dois": works.normalize_dois,
    "explode_keywords": works.explode_keywords,
    "explode_authorships": works.explode_authorships,
}


def duck(tables_dir, sql):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def norm(rows):
    return sorted((tuple(None if v is None else str(v) for v in r) for r in rows), key=lambda t: tuple(x or "" for x in t))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_reference_sql(spark, data_root, folder, name):
    tables_dir = os.path.join(data_root, folder)
    got = QUERIES[name](spark, tables_dir)
    expected = duck(tables_dir, ORACLE_SQL[name])
    assert norm(got.collect()) == norm(expected)
