"""Every query that SQL can state returns what its SQL returns."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.stated_results import EXPECTED_SQL
from tests.support import assert_matches_sql, physical_plan

UNWANTED_OPERATORS = re.compile("CartesianProduct|BroadcastNestedLoopJoin|EvalPython")


@pytest.mark.parametrize("query", EXPECTED_SQL, ids=lambda query: query.__name__)
def test_query_matches_its_sql_on_given_odd_and_empty_tables(spark, data_dirs, query):
    def check(data_dir):
        result = query(spark, data_dir)
        assert not UNWANTED_OPERATORS.search(physical_plan(result))
        assert_matches_sql(result, EXPECTED_SQL[query], data_dir)

    with ThreadPoolExecutor() as side_by_side:
        list(side_by_side.map(check, data_dirs.values()))
