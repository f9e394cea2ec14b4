"""Every deterministic job matches its reference SQL, and every job handles empty input."""

import inspect
import os
from itertools import product

import pytest

from tastevote.plans.catalog import jobs
from tastevote.plans.sql import statement, statement_names
from tests.comparison import assert_tables_equal, run_sql
from tests.helpers import run_ahead

DATA_DIR_JOBS = [
    name
    for name, job in jobs().items()
    if "data_dir" in inspect.signature(job).parameters
]
DATA_DIR_JOBS.remove("fit_model")
DATA_DIR_JOBS.remove("embed_synopses")
INPUTS = ["awkward", "sample"] if "TEST_DATA_DIR" in os.environ else ["awkward"]

EMPTY_INPUT_ROW_COUNTS = {
    "baseline_comparison": 4,
    "confidence_threshold_sweep": 7,
    "confusion_matrix": 4,
    "cross_validation": 6,
    "dataset_drop_report": 7,
    "evaluate_saved_model": 1,
    "explore_tables": 6,
    "half_life_sweep": 3,
    "holdout_metrics": 1,
    "hybrid_share_sweep": 5,
    "leave_one_out_evaluation": 2,
    "metric_confidence_intervals": 4,
    "paired_auc_difference": 1,
    "retrain_and_promote_model": 2,
    "roc_curve": 1,
    "smoothing_sweep": 5,
    "support_filter_comparison": 2,
    "support_threshold_sweep": 25,
    "survey_cold_start_evaluation": 3,
    "train_model": 1,
    "user_holdout_evaluation": 2,
}


@pytest.fixture(scope="module")
def job_results(request, spark, awkward_dir, empty_dir):
    data_dirs = {"awkward": awkward_dir, "empty": empty_dir}
    if "sample" in INPUTS:
        data_dirs["sample"] = f"{request.getfixturevalue('data_root')}/sf0.001"

    def run_job(data, name):
        return data_dirs[data], jobs()[name](spark, data_dirs[data]).toArrow()

    with run_ahead(request, run_job) as results:
        yield results


@pytest.mark.parametrize(("data", "name"), list(product(INPUTS, statement_names())))
def test_job_matches_reference_sql(job_results, data, name):
    data_dir, result = job_results[data, name].result()
    assert len(result) > 0 or data == "sample"
    assert_tables_equal(result, run_sql(data_dir, statement(name)))


@pytest.mark.parametrize(("data", "name"), [("empty", name) for name in DATA_DIR_JOBS])
def test_job_runs_on_empty_tables(job_results, data, name):
    _, result = job_results[data, name].result()
    assert len(result) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
