"""Compare each plan's output with its reference SQL query."""

import os
import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from lotflow.plans import get_all_plans, load_plan_sql
from lotflow.settings import MIN_SLICE_ROWS
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    run_sql,
    setting,
    write_dataset,
)

PLANS = get_all_plans()
PLANS_WITH_SQL = [name for name, plan in PLANS.items() if load_plan_sql(plan)]


@pytest.fixture(scope="module")
def folders(request, awkward_dir, tmp_path_factory) -> dict[str, str]:
    data_dirs = {
        "awkward": awkward_dir,
        "empty": write_dataset(tmp_path_factory.mktemp("empty")),
    }
    if "TEST_DATA_DIR" in os.environ:
        data_dirs["sample"] = str(request.getfixturevalue("data_root") / "sf0.01")
    return data_dirs


@pytest.fixture(scope="module")
def outcome(request, spark, folders):
    """Run the selected tests' plans concurrently, since a single plan leaves most cores idle on small data."""

    def run_plan(dataset: str, plan_name: str):
        if dataset not in folders:
            pytest.skip("TEST_DATA_DIR does not name the folder of sample tables")
        session = spark.newSession()
        if dataset == "awkward":
            # Lower the threshold so that even a few hundred rows trigger skew handling.
            session.conf.set(MIN_SLICE_ROWS.key, "10")
        result_df = PLANS[plan_name](session, folders[dataset])
        return result_df.toArrow(), get_physical_plan(result_df)

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "outcome" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(5)
    futures = {
        (case["plant"], case["name"]): pool.submit(
            run_plan, case["plant"], case["name"]
        )
        for case in selected_cases
    }
    yield lambda dataset, plan_name: futures[dataset, plan_name].result()
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", PLANS_WITH_SQL)
@pytest.mark.parametrize("plant", ["sample", "awkward"])
def test_plan_matches_reference_sql(outcome, folders, plant, name):
    actual, physical_plan = outcome(plant, name)
    expected = run_sql(folders[plant], load_plan_sql(PLANS[name]))
    assert actual.column_names == expected.column_names
    assert [dtype.id for dtype in actual.schema.types] == [
        dtype.id for dtype in expected.schema.types
    ]
    assert actual.num_rows > 0
    assert_same_rows(actual, expected)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", physical_plan
    )


@pytest.mark.parametrize("name", PLANS)
@pytest.mark.parametrize("plant", ["empty"])
def test_plan_handles_empty_input(outcome, plant, name):
    fixed_row_counts = {"monthly_stage_duration": 1, "refresh_summaries": 3}
    assert outcome(plant, name)[0].num_rows == fixed_row_counts.get(name, 0)


@pytest.mark.parametrize(
    "plan", ["stage_visits", "split_reused_lots", "operator_work_sessions"]
)
def test_chained_windows_over_skewed_groups_scan_source_once(
    spark, awkward_dir, tiny_slices, plan
):
    # More shuffle partitions lower the size at which a group is treated as skewed.
    with setting(spark, "spark.sql.shuffle.partitions", 64):
        file_scans = re.findall(
            r"FileScan parquet \[(.*?)\]",
            get_physical_plan(PLANS[plan](spark, awkward_dir)),
        )
    assert sorted("_slice" in columns for columns in file_scans) == [False, True, True]


def test_all_plans_have_docstrings():
    assert all(plan.__doc__ for plan in PLANS.values())
