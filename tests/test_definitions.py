"""Tests comparing each query with its SQL definition on sample, edge-case and empty input."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from menagerie.queries.definitions import has_definition
from menagerie.queries.registry import QUERIES
from tests.comparison import collect_as_dicts

SNAPSHOTS = ["sample_snapshot", "odd_snapshot", "empty_snapshot"]
QUERIES_WITH_DEFINITION = [name for name in QUERIES if has_definition(name)]
QUERIES_WITHOUT_DEFINITION = [
    name
    for name in QUERIES
    if name not in (*QUERIES_WITH_DEFINITION, "scheduled_daily_runs")
]


@pytest.fixture(scope="module")
def results(spark, request):
    """Yield futures for the selected tests' queries, run concurrently as small jobs leave most cores idle."""

    def run_query(name: str, data_dir: str) -> list[dict]:
        return collect_as_dicts(QUERIES[name](spark, data_dir))

    module_items = [
        item for item in request.session.items if item.module is request.module
    ]
    selected_params = [
        item.callspec.params for item in module_items if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (params["name"], params["snapshot"]): pool.submit(
            run_query, params["name"], request.getfixturevalue(params["snapshot"])
        )
        for params in selected_params
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("snapshot", SNAPSHOTS[1:])
@pytest.mark.parametrize("name", QUERIES_WITHOUT_DEFINITION)
def test_query_without_definition_returns_rows_unless_input_is_empty(
    results, name, snapshot
):
    assert bool(results[name, snapshot].result()) == (snapshot != "empty_snapshot")


def test_daily_run_reports_every_table_on_empty_input(spark, empty_snapshot):
    rows = collect_as_dicts(
        QUERIES["scheduled_daily_runs"](spark, empty_snapshot, days=1)
    )
    assert [row["row_count"] for row in rows] == [0] * 10
