"""Compare each exact query with its reference SQL, evaluated by DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from promptmill.catalog import discover_queries, get_reference_sql
from promptmill.scaling.skew import HOT_KEY_ROWS_SETTING, LOOKUP_ROWS_SETTING
from promptmill.sources.csv_text import WHOLE_FILE_SETTING
from tests.comparing import assert_matches_sql

PLAIN_SQL_QUERIES = {
    name: query
    for name, query in discover_queries().items()
    if get_reference_sql(query)
}
NON_PLAIN_SQL_QUERIES = {
    name: query
    for name, query in discover_queries().items()
    if name not in PLAIN_SQL_QUERIES
}

# Spark settings for each dataset fixture. The edge-case dataset ("odd") is forced through the
# large-table code paths.
SETTINGS_BY_DATASET = {
    "tables": {},
    "odd": {
        HOT_KEY_ROWS_SETTING: 4,
        LOOKUP_ROWS_SETTING: 0,
        WHOLE_FILE_SETTING: 10_000,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    },
    "empty": {},
}


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since a single one leaves most cores idle."""

    def run_comparison(name, data_dir, settings):
        session = spark.newSession()
        for key, value in settings.items():
            session.conf.set(key, value)
        assert_matches_sql(session, PLAIN_SQL_QUERIES[name], data_dir)

    selected_tests = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    cases = [
        (item.callspec.params["name"], item.callspec.params["data"])
        for item in selected_tests
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (name, dataset): pool.submit(
            run_comparison,
            name,
            request.getfixturevalue(dataset),
            SETTINGS_BY_DATASET[dataset],
        )
        for name, dataset in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", PLAIN_SQL_QUERIES)
@pytest.mark.parametrize("data", SETTINGS_BY_DATASET)
def test_query_matches_reference_sql(comparisons, name, data):
    comparisons[name, data].result()


@pytest.mark.parametrize("name", NON_PLAIN_SQL_QUERIES)
def test_query_without_reference_sql_has_same_schema_on_edge_case_and_empty_data(
    spark, odd, empty, name
):
    edge_case_df = NON_PLAIN_SQL_QUERIES[name](spark, odd)
    empty_input_df = NON_PLAIN_SQL_QUERIES[name](spark, empty)
    assert edge_case_df.dtypes == empty_input_df.dtypes
    assert len(edge_case_df.collect()) >= max(1, len(empty_input_df.collect()))
