"""Run the catalog queries on three captures, comparing results with the reference SQL where it exists."""

from functools import partial

import pytest

from tests.comparing import assert_matches_sql, checks_started
from tests.hostile import write_empty_capture
from wakeline.queries.catalog import all_queries

QUERIES = all_queries()


def rows_after_check(spark, folder, name):
    query = QUERIES[name]
    result = query.run(spark, str(folder))
    return (
        assert_matches_sql(result, query.sql, folder)
        if query.sql
        else len(result.collect())
    )


@pytest.fixture(scope="module")
def on_sample(request, spark, data_root):
    with checks_started(
        request, partial(rows_after_check, spark, data_root / "sf0.01")
    ) as checks:
        yield checks


@pytest.fixture(scope="module")
def on_hostile(request, cramped, hostile_capture):
    with checks_started(
        request, partial(rows_after_check, cramped, hostile_capture)
    ) as checks:
        yield checks


@pytest.fixture(scope="module")
def on_empty(request, spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    write_empty_capture(folder)
    with checks_started(request, partial(rows_after_check, spark, folder)) as checks:
        yield checks


@pytest.mark.parametrize("name", [name for name, query in QUERIES.items() if query.sql])
def test_sample_capture(on_sample, name):
    on_sample[name].result()


@pytest.mark.parametrize("name", QUERIES)
def test_hostile_capture_on_large_data_code_paths(on_hostile, name):
    assert on_hostile[name].result() > 0, "the capture gives this query nothing to find"


@pytest.mark.parametrize("name", QUERIES)
def test_empty_capture(on_empty, name):
    on_empty[name].result()
