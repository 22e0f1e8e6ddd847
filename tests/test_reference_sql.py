"""Queries against their reference SQL, run by DuckDB over the same Parquet tables."""

import os

import duckdb
import pytest

from gridtally.plans import client, server

TABLES = ["dn_lists", "inbox", "spec_observations"]


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(sf001, t + '.parquet')}')")
    return con


def _rows(rows):
    return sorted(tuple(r) for r in rows)


def test_allowed_dns(spark, sf001, duck):
    got = _rows(server.allowed_dn_list(spark, sf001).collect())
    assert got == _rows(duck.execute(server.ALLOWED_DNS_SQL).fetchall())


def test_authorise_messages(spark, sf001, duck):
    got = _rows(server.authorise_messages(spark, sf001).collect())
    assert got == _rows(duck.execute(server.AUTHORISED_MESSAGES_SQL).fetchall())


def test_benchmark_history(spark, sf001, duck):
    got = _rows(client.benchmark_history(spark, sf001).collect())
    assert got == _rows(duck.execute(client.BENCHMARK_HISTORY_SQL).fetchall())


def test_current_benchmarks(spark, sf001, duck):
    got = _rows(client.current_benchmarks(spark, sf001).collect())
    assert got == _rows(duck.execute(client.CURRENT_BENCHMARKS_SQL).fetchall())
