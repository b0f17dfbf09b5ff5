"""Test the physical plan properties that determine whether the jobs scale."""

import re
from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrameWriter

from feedwarden.plans.admissions import deliveries, rejections
from feedwarden.plans.admissions import queries as admissions
from feedwarden.plans.landing import queries as landing
from feedwarden.plans.stays import queries as stays
from feedwarden.plans.trips import queries as trips
from feedwarden.sinks import named_files
from tests.rows import ADMISSION_RECORD_SPEC, create_df, values


@pytest.fixture
def plan_of(spark, small_dir, configured):
    configured(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.maxMetadataStringLength": "9999",
        }
    )
    return lambda query: query(spark, small_dir)._jdf.queryExecution().executedPlan()


@pytest.fixture
def stored_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of each DataFrame written to Parquet during the test."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


@pytest.mark.parametrize(
    "query",
    [
        trips.trips_enrich,
        trips.trips_text_enrich,
        admissions.admissions_validate,
        landing.landing_file_guards,
    ],
)
def test_row_wise_jobs_have_no_shuffles_or_python_udfs(plan_of, query):
    assert not re.search("Exchange|Python|Arrow", plan_of(query).toString())


@pytest.mark.parametrize(
    "query",
    [
        trips.trips_rule_table_audit,
        trips.trips_column_profile,
        trips.trips_category_cube,
    ],
)
def test_audits_scan_trips_once(plan_of, query):
    assert plan_of(query).toString().count("/trips.parquet") == 1


@pytest.mark.parametrize("query", [stays.stays_overlaps, stays.stays_ward_census])
def test_quality_gate_and_stays_share_one_admissions_scan(plan_of, query):
    assert plan_of(query).toString().count("/admissions.parquet") == 1


def test_filtering_rejected_deliveries_does_not_shuffle_stays(
    plan_of, stored_plans, configured
):
    configured({"spark.sql.autoBroadcastJoinThreshold": "1k"})
    plans = "".join([plan_of(stays.stays_ward_census).toString(), *stored_plans])
    assert "Exchange hashpartitioning(_group" not in plans
    assert plans.count("/admissions.parquet") == 1


def test_stay_deduplication_prunes_unused_columns(plan_of):
    plan = plan_of(stays.stays_ward_census).toString()
    (agg_inputs,) = re.findall(r"partial_min_by\((.*)", plan)
    assert "ward" in agg_inputs and not re.search(
        "diagnosis|doctor_id|insurance|gender", agg_inputs
    )


def test_census_explodes_days_after_the_last_shuffle(plan_of):
    last_stage = plan_of(stays.stays_ward_census).toString().partition("Exchange")[0]
    assert re.search(r"Generate explode.*\[day#", last_stage)


def test_writing_many_outputs_shuffles_lines_once(
    plan_of, stored_plans, configured, monkeypatch
):
    configured({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(named_files, "_FEW_OUTPUTS", 0)
    plan_of(admissions.admissions_compact_outputs)
    (write_plan,) = (plan for plan in stored_plans if "to_csv" in plan)
    # Expect one shuffle for the lines and one for the output keys.
    assert write_plan.count("Exchange") == 2 and "Broadcast" not in write_plan


def test_only_small_deliveries_are_partitioned_by_delivery_id_alone(
    spark, stored_plans, monkeypatch
):
    by_delivery, by_stay = (
        rf"hashpartitioning\(delivery_id#\w+, {suffix}"
        for suffix in (r"\d", "patient_id")
    )
    records = create_df(spark, ADMISSION_RECORD_SPEC, {}, {}, {"delivery_id": 2})
    deliveries.assess_deliveries(records)
    monkeypatch.setattr(deliveries, "_SMALL_DELIVERY", 1)
    deliveries.assess_deliveries(records)
    all_small_plan, mixed_plan = (plan for plan in stored_plans if "min_by" in plan)
    assert (
        re.search(by_delivery, all_small_plan) and all_small_plan.count("Exchange") == 1
    )
    assert re.search(by_delivery, mixed_plan) and re.search(by_stay, mixed_plan)


def test_recovery_sorts_only_admissions_with_a_rejected_record(spark, monkeypatch):
    over_later_spy = Mock(wraps=rejections.over_later)
    monkeypatch.setattr(rejections, "over_later", over_later_spy)
    valid_records = ({"patient_id": f"P000{i}"} for i in range(1, 6))
    rejections.match_recovered_records(
        create_df(spark, ADMISSION_RECORD_SPEC, {"age": "?"}, *valid_records)
    )
    assert values(over_later_spy.call_args.args[0], "admission.patient_id") == ["P0001"]


def test_top_values_are_limited_before_the_shuffle(plan_of):
    plan = plan_of(admissions.admissions_top_bad_values).toString()
    assert re.search("WindowGroupLimit.*Partial", plan)


@pytest.mark.parametrize(
    "query", [admissions.admissions_validate, trips.trips_text_enrich]
)
def test_codegen_methods_are_below_jit_size_limit(spark, plan_of, query):
    debug_package = spark._jvm.org.apache.spark.sql.execution.debug.package
    stages = debug_package.codegenStringSeq(plan_of(query))
    assert all(
        stages.apply(i)._3().maxMethodCodeSize() < 8000 for i in range(stages.size())
    )
