import pytest

from quarry.plans import issues
from tests.oracle import check_against_sql, rows_of_spark

CASES = [
    (issues.issue_durations, issues.ISSUE_DURATIONS_SQL),
    (issues.issue_duration_profile, issues.ISSUE_DURATION_PROFILE_SQL),
    (issues.issue_valid_durations, issues.ISSUE_VALID_DURATIONS_SQL),
    (issues.issue_priority_frequencies, issues.ISSUE_PRIORITY_FREQUENCIES_SQL),
    (issues.issue_top_projects, issues.ISSUE_TOP_PROJECTS_SQL),
    (issues.issue_priorities_per_project, issues.ISSUE_PRIORITIES_PER_PROJECT_SQL),
    (issues.issue_priority_coverage, issues.ISSUE_PRIORITY_COVERAGE_SQL),
    (issues.issue_median_by_priority, issues.ISSUE_MEDIAN_BY_PRIORITY_SQL),
    (issues.issue_reliable_medians, issues.ISSUE_RELIABLE_MEDIANS_SQL),
    (issues.issue_priority_matrix, issues.ISSUE_PRIORITY_MATRIX_SQL),
    (issues.issue_paired_win_rate, issues.ISSUE_PAIRED_WIN_RATE_SQL),
    (issues.issue_priority_ladder, issues.ISSUE_PRIORITY_LADDER_SQL),
    (issues.issue_quartiles, issues.ISSUE_QUARTILES_SQL),
    (issues.issue_project_search, issues.ISSUE_PROJECT_SEARCH_SQL),
    (issues.issue_open_age, issues.ISSUE_OPEN_AGE_SQL),
    (issues.issue_survival, issues.ISSUE_SURVIVAL_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_matches_sql(spark, request, which, query, sql):
    check_against_sql(spark, request.getfixturevalue(which), query, sql, query.__name__)


def test_approx_quartiles_within_rank_tolerance(spark, mid_dir):
    """Each approximate quartile is a real value whose rank is within 1% of the exact rank."""
    import math

    from pyspark.sql import functions as F

    approx = {(r[0], r[1]): r for r in issues.issue_quartiles_approx(spark, mid_dir).collect()}
    core = issues._core_resolved(spark, mid_dir)
    values = core.groupBy("project", "priority").agg(F.sort_array(F.collect_list("days")).alias("v")).collect()
    assert len(values) == len(approx)
    for project, priority, v in values:
        row = approx[(project, priority)]
        n = len(v)
        assert row["issues"] == n
        tol = max(1, math.ceil(0.01 * n))
        for p, got in ((0.25, row["q1"]), (0.5, row["median_days"]), (0.75, row["q3"])):
            ranks = [i + 1 for i, x in enumerate(v) if x == got]
            assert ranks, (project, priority, p, got)
            assert min(abs(r - p * n) for r in ranks) <= tol
        assert row["q1"] <= row["median_days"] <= row["q3"]


def test_study_exports_tables(spark, mid_dir, scratch_dir):
    out = issues.issue_resolution_study(spark, mid_dir, out_dir=scratch_dir)
    matrix = spark.read.option("header", True).csv(f"{scratch_dir}/priority_matrix")
    assert matrix.columns[0] == "project"
    assert matrix.count() == out.select("project").distinct().count()
    assert spark.read.option("header", True).csv(f"{scratch_dir}/largest_project_quartiles").count() >= 1
    assert sorted(rows_of_spark(out)) == sorted(rows_of_spark(issues.issue_reliable_medians(spark, mid_dir)))


def test_search_ignores_accents_and_case(spark, odd_dir):
    base = {r[0] for r in issues.issue_project_search(spark, odd_dir, "nandu").collect()}
    for variant in ("ÑANDÚ", "Ñandú", "nandú"):
        assert {r[0] for r in issues.issue_project_search(spark, odd_dir, variant).collect()} == base
