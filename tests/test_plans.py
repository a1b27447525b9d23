"""Plan shape: filters and column lists reach the Parquet scan; no row-wise Python or Cartesian steps."""

from __future__ import annotations

import contextlib
import io

import pytest

from coursegraph import jobs
from coursegraph.functions.recency import EXPORT_CLOCK
from coursegraph.plans import models
from coursegraph.sources.tables import Exports
from tests.conftest import data


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_filters_pushed_to_scan(spark):
    exports = Exports(spark, data("sf0.001"))
    users = _plan(models.user_user_details(exports.get("core_user")))
    assert "PushedFilters: [IsNotNull(register_date)]" in users
    languages = _plan(models.user_user_language(exports.get("core_setting_user")))
    assert "EqualTo(path_name,ui.language)" in languages and "PushedFilters" in languages


def test_columns_pruned_at_scan(spark):
    plan = _plan(jobs.course_completion_rates(spark, data("sf0.001")))
    assert "ReadSchema: struct<customer_name:string,idUser:bigint,idCourse:bigint,status:int>" in plan


@pytest.mark.parametrize("name", ["graph_edges", "recommend_courses", "tenant_behaviour",
                                  "check_source_quality", "course_content_history"])
def test_no_row_wise_python_or_cartesian_steps(spark, name):
    _assert_plain(_plan(getattr(jobs, name)(spark, data("sf0.001"))))


def test_no_python_or_cartesian_steps_before_rejects_are_stored(spark):
    _assert_plain(_plan(jobs.knowledge_graph(spark, data("sf0.001"), EXPORT_CLOCK).rejects))


def _assert_plain(plan: str) -> None:
    for step in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert step not in plan, step
