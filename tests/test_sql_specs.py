"""Every query that SQL can state returns the columns, types and rows of its SQL."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress

import pytest

from millwright.catalog import QUERIES
from millwright.sql_specs import has_sql
from tests.support import NO_BROADCAST_SETTINGS, assert_matches_sql_spec, create_session

# With few partitions no key counts as hot, and New York changes its clocks within the data's span.
SCENARIOS = {
    "plants": ("plant_data", {}),
    "messy_in_another_zone": (
        "messy_data",
        {
            "spark.sql.shuffle.partitions": "2",
            "spark.sql.session.timeZone": "America/New_York",
        },
    ),
    "messy_with_hot_keys": ("messy_data", NO_BROADCAST_SETTINGS),
    "empty": ("empty_data", {}),
}


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """The selected comparisons, started side by side, since small queries leave most cores idle."""

    def compare(name: str, data_dir: str, settings: dict) -> None:
        assert_matches_sql_spec(
            QUERIES[name](create_session(spark, settings), data_dir), data_dir, name
        )

    pool = ThreadPoolExecutor(max_workers=4)
    started = {}
    for item in request.session.items:
        if item.originalname == test_query_matches_its_sql.__name__:
            name, scenario = (
                item.callspec.params["name"],
                item.callspec.params["scenario"],
            )
            data, settings = SCENARIOS[scenario]
            with suppress(pytest.skip.Exception):
                started[name, scenario] = pool.submit(
                    compare, name, request.getfixturevalue(data), settings
                )
    yield started
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in QUERIES if has_sql(name)])
@pytest.mark.parametrize("scenario", SCENARIOS)
def test_query_matches_its_sql(request, comparisons, name, scenario):
    request.getfixturevalue(SCENARIOS[scenario][0])
    comparisons[name, scenario].result()
