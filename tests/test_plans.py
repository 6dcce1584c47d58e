"""Physical plans: no Python in the hot path, no cartesian products, pruned scans."""

from datetime import datetime, timezone

from trellis.operators import hierarchy
from trellis.plans import extract_jobs, extracts, incremental, load_jobs, report_jobs
from trellis.settings import DEFAULT_AS_OF
from trellis.sources.tables import read_sources


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_teaching_extract_plan_is_jvm_only_and_has_no_cartesian_product(spark, sf001):
    plan = _plan(extract_jobs.build_enseignement(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(report_jobs.enrolment_flag_mismatch(spark, sf001))
    assert "credit_ects" not in plan and "chemin" not in plan


def test_load_staging_plans_have_no_python(spark, sf001):
    for job in (load_jobs.stage_actions, load_jobs.merge_preview_teachings, load_jobs.stale_target_actions):
        plan = _plan(job(spark, sf001))
        assert "EvalPython" not in plan and "CartesianProduct" not in plan


BAD_OPERATORS = ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython")


def _jobs(module):
    return [
        getattr(module, name) for name in dir(module)
        if not name.startswith("_") and callable(getattr(module, name))
        and getattr(getattr(module, name), "__module__", "") == module.__name__
    ]


def test_extract_and_report_plans_have_no_nested_loops_or_python(spark, sf001):
    jobs = _jobs(extract_jobs) + _jobs(report_jobs)
    assert len(jobs) > 20
    for job in jobs:
        plan = _plan(job(spark, sf001))
        assert not [b for b in BAD_OPERATORS if b in plan], job.__name__


def test_incremental_refresh_plan_has_no_nested_loops(spark, sf001):
    src = read_sources(spark, sf001)
    previous = extracts.build_enseignement(extracts.current_teaching_plan(src, DEFAULT_AS_OF))
    since = datetime(2025, 6, 30, tzinfo=timezone.utc)
    plan = _plan(incremental.refresh_enseignement(previous, src, DEFAULT_AS_OF, since))
    assert not [b for b in BAD_OPERATORS if b in plan]


def test_only_placements_of_current_units_are_exploded(spark, sf001):
    plan = extracts.current_teaching_plan(read_sources(spark, sf001), DEFAULT_AS_OF)
    optimized = plan.elements._jdf.queryExecution().optimizedPlan().toString()
    above, below = optimized.split("Generate explode(chemin", 1)
    assert "LeftSemi" not in above and "LeftSemi" in below


def test_repeated_rows_read_their_input_once(spark):
    out = hierarchy.repeat_rows(spark.range(5).selectExpr("id", "id as n"), "n")
    assert _plan(out).count("Range (") == 1
