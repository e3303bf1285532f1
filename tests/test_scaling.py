"""Tests for the physical plan properties that jobs rely on at scale."""

import re

import pytest
from pyspark.sql import functions as F

from almoner.operators.cleaning import filter_grants
from almoner.operators.ordering import top_n_per_group
from almoner.plans import stages
from almoner.plans.landing import ingest_csv_files
from almoner.queries import discover_jobs
from almoner.queries.overview import funding_by_year_and_sector
from almoner.session import temporary_settings
from almoner.sources.deliveries import watch_deliveries
from almoner.streaming.control import drain
from almoner.streaming.inbox import load_workbook_stream
from tests.comparing import assert_tables_equal, expected, get_final_plan

QUERIES = discover_jobs()


def capture_query_plans(spark, action):
    """Run `action` and return the physical plan of each query it executes, read from Spark's SQL status store."""

    def get_executions():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return spark._jsparkSession.sharedState().statusStore().executionsList()

    spark.range(1).collect()
    baseline_id = get_executions().last().executionId()
    action()
    newest_first = get_executions().reverseIterator()
    plans = []
    while (execution := newest_first.next()).executionId() > baseline_id:
        plans.append(execution.physicalPlanDescription())
    return plans


def get_shuffled_columns(plans):
    """Return the names of all columns that pass through a shuffle."""
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: \[(.*)\]", "\n".join(plans)
    )
    return set(re.findall(r"(\w+)#", " ".join(exchange_inputs)))


def get_grant_scan_columns(plan):
    """Return the columns read by each scan of the raw grants."""
    return [
        re.findall(r"(\w+):", schema)
        for schema in re.findall(r"grants_raw.*ReadSchema: struct<(.*)>", plan)
    ]


@pytest.fixture(autouse=True)
def unabridged_plans(spark):
    with temporary_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield


def test_index_scans_four_columns_once_and_aggregates_before_shuffle(sample):
    plan = get_final_plan(sample.index())
    assert get_grant_scan_columns(plan) == [
        ["year", "country", "sector_description", "usd_disbursements_defl"]
    ]
    post_agg_plan, pre_agg_plan = plan[: plan.index("grants_raw")].split(
        "functions=[partial_sum"
    )
    assert (post_agg_plan.count("Exchange"), pre_agg_plan.count("Exchange")) == (2, 0)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "column_completeness",
        "funding_kpis",
        "goal_bundles",
        "donor_exit_impact",
        "donor_specialization",
        "label_cardinality",
        "label_variants",
        "top_donors",
        "unmapped_codes",
    ],
)
def test_reports_scan_grants_once_without_python_udfs_or_cross_joins(
    spark, odd_folder, name
):
    plan = get_final_plan(QUERIES[name](spark, odd_folder))
    assert len(get_grant_scan_columns(plan)) == 1
    assert not re.search("EvalPython|MapIn|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize("name", ["donor_profile", "funding_shortfalls"])
def test_multi_step_reports_scan_grants_once(spark, odd_folder, name):
    plans = capture_query_plans(
        spark, lambda: QUERIES[name](spark, odd_folder).collect()
    )
    (plan,) = (plan for plan in plans if "grants_raw" in plan)
    scans = re.findall(
        r"(\(\d+\)) Scan parquet.*\n(?:.+\n)*?Location: .*grants_raw", plan
    )
    assert sum(scan in plan.split("== Initial Plan ==")[0] for scan in scans) == 1


def test_materialized_stage_is_read_once_for_export_and_once_for_ungrouped_reports(
    spark, odd, workspace
):
    plans = capture_query_plans(
        spark, lambda: stages.tag(workspace, odd.raw(), odd.goal_maps()).publish()
    )
    sources = [
        set(re.findall("Location: .*(grants_raw|store/tagged)", plan)) for plan in plans
    ]
    assert sorted(name for names in sources for name in names) == [
        "grants_raw",
        "store/tagged",
        "store/tagged",
    ]


def test_csv_ingestion_scans_once_without_python_udfs_or_shuffling_records(
    spark, odd, workspace
):
    folder = odd.csv_folder()
    plans = capture_query_plans(spark, lambda: ingest_csv_files(workspace, folder))
    assert sum("Scan csv" in plan for plan in plans) == 1 and not re.search(
        "Arrow|Pandas|Python", "".join(plans)
    )
    shuffled_cols = get_shuffled_columns(plans)
    assert "file" in shuffled_cols and not shuffled_cols & {
        "record",
        "fields",
        "project_title",
    }


def test_workbook_inbox_does_not_shuffle_file_content(spark, odd, workspace):
    deliveries = watch_deliveries(
        spark, odd.workbook_folder(), "xlsx", files_per_batch=5
    )
    shuffled_cols = get_shuffled_columns(
        capture_query_plans(
            spark, lambda: drain(load_workbook_stream(deliveries, workspace))
        )
    )
    assert "digest" in shuffled_cols and "content" not in shuffled_cols
    assert len(workspace.table("inbox_receipts").parts()) == 1


def test_dashboard_filters_are_pushed_down_to_table_scan(odd, workspace):
    main_df = workspace.store("main", odd.cleaned())
    plan = get_final_plan(
        funding_by_year_and_sector(
            filter_grants(main_df, years=[2021], regions=["Thalune", "Veldara"])
        )
    )
    assert "EqualTo(year_clean,2021)" in plan and "In(region_macro" in plan


def test_top_n_applies_partial_limit_before_shuffle(spark):
    df = spark.range(0, 100, 1, 4).withColumn("key", F.col("id") % 2)
    assert re.search(
        r"Exchange.*\n.*WindowGroupLimit.*Partial",
        get_final_plan(top_n_per_group(df, ["key"], ["id"], 3)),
    )


@pytest.mark.parametrize(
    "name",
    [
        "goal_adequacy_index",
        "donor_profile",
        "donor_concentration",
        "multi_country_allocation",
    ],
)
def test_results_do_not_depend_on_broadcasts_adaptive_execution_or_ansi_mode(
    spark, odd_folder, name
):
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.ansi.enabled": "false",
    }
    with temporary_settings(spark, conf_overrides):
        assert_tables_equal(
            QUERIES[name](spark, odd_folder), expected(odd_folder, name)
        )
