"""Tests for the admissions jobs: output files, reruns and late-arriving deliveries."""

import json
from datetime import datetime

import pytest

from feedwarden.errors import MissingColumnsError, PublishError
from feedwarden.plans.admissions import deliveries, outputs
from feedwarden.plans.admissions.deliveries import process_records
from feedwarden.plans.admissions.records import validate
from feedwarden.plans.admissions.redelivery import NamedOutputStore
from feedwarden.plans.admissions.rejections import draw_review_sample
from feedwarden.plans.runs.ledger import RunLedger, parse_states
from feedwarden.plans.runs.staged import resume_staged
from feedwarden.plans.stays.current import StayTable, current_stays
from feedwarden.sinks.versioned import VersionedTable
from feedwarden.sources.tables import load_table
from tests.comparing import assert_same_tables
from tests.rows import ADMISSION_RECORD_SPEC, create_df, values

STAY_OVER_ONE_YEAR = {"discharge_date": "2026-03-02"}


def make_delivery_record(index: int, **overrides) -> dict:
    received = {"received_at": datetime(2025, 4, index)}
    return {"record_id": index, "delivery_id": index} | received | overrides


@pytest.fixture
def areas(tmp_path) -> tuple[str, str]:
    return str(tmp_path / "output"), str(tmp_path / "error")


def test_validation_reports_all_missing_columns(spark):
    with pytest.raises(MissingColumnsError, match="age, ward"):
        validate(create_df(spark, ADMISSION_RECORD_SPEC).drop("ward", "age"))


def test_age_group_upper_bounds_are_inclusive(spark):
    group_by_age = {
        "0": "child",
        "18": "child",
        "18.5": "young_adult",
        "50": "adult",
        "120": "senior",
    }
    records = [
        {"age": age, "delivery_id": delivery_id}
        for delivery_id, age in enumerate(group_by_age)
    ]
    actual = values(
        process_records(create_df(spark, ADMISSION_RECORD_SPEC, *records)),
        "age",
        "age_group",
    )
    assert actual == [(float(age), group) for age, group in group_by_age.items()]


def test_deduplication_ignores_invalid_records(spark):
    records_df = create_df(
        spark,
        ADMISSION_RECORD_SPEC,
        {"gender": "?"},
        {"cost_eur": "1"},
        {"cost_eur": "2"},
    )
    assert values(process_records(records_df), "record_id") == [2]


def test_unselected_columns_are_still_validated(spark):
    invalid_records = [
        {"name": None},
        {"doctor_id": "?"},
        {"insurance": " "},
        {"patient_id": None},
    ]
    records_df = create_df(
        spark,
        ADMISSION_RECORD_SPEC,
        *invalid_records,
        *[{"record_id": 5, "ward": "South"}] * 2,
    )
    stays_df = current_stays(records_df, ["ward"])
    assert values(stays_df, "record_id", "ward", "times_delivered") == [(5, "South", 1)]
    assert current_stays(records_df.limit(0), ["ward"]).isEmpty()


@pytest.mark.parametrize("broadcast_limit", ["10m", "0"])
def test_failed_delivery_yields_no_stays_regardless_of_broadcast_threshold(
    spark, configured, broadcast_limit
):
    configured({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    null_delivery_id = {"delivery_id": None}
    records_df = create_df(
        spark,
        ADMISSION_RECORD_SPEC,
        *[make_delivery_record(1)] * 2,
        make_delivery_record(2, site_id=None),
        make_delivery_record(3, **null_delivery_id),
        make_delivery_record(4, **null_delivery_id, **STAY_OVER_ONE_YEAR),
        make_delivery_record(5),
        make_delivery_record(6, delivery_id=5, discharge_date="2025-03-04 12:00:00"),
    )
    assert values(current_stays(records_df), "record_id", "times_delivered") == [
        (1, 1),
        (2, 1),
    ]
    assert current_stays(records_df.where("record_id > 6")).isEmpty()


@pytest.mark.parametrize("small_delivery", [2, 100])
def test_counts_null_keys_and_duplicates_regardless_of_delivery_size(
    spark, monkeypatch, small_delivery
):
    monkeypatch.setattr(deliveries, "_SMALL_DELIVERY", small_delivery)
    records_df = create_df(
        spark,
        ADMISSION_RECORD_SPEC,
        *[make_delivery_record(1, delivery_id=None)] * 3,
        *[make_delivery_record(2, patient_id=None)] * 2,
        make_delivery_record(3),
    )
    summary_columns = (
        "delivery_id",
        "total_rows",
        "invalid_rows",
        "duplicates_removed",
        "processed_rows",
    )
    assert values(
        deliveries.assess_deliveries(records_df).summary, *summary_columns
    ) == [
        (None, 3, 0, 2, 1),
        (2, 2, 1, 1, 0),
        (3, 1, 0, 0, 1),
    ]
    assert deliveries.assess_deliveries(records_df.limit(0)).summary.isEmpty()


def test_writes_expected_files_for_published_and_failed_deliveries(
    spark, tmp_path, areas
):
    records_df = create_df(
        spark,
        ADMISSION_RECORD_SPEC,
        {"name": '=Tova, "Q"'},
        {},
        {"cost_eur": "-5", "ward": " "},
        {"delivery_id": 2} | STAY_OVER_ONE_YEAR,
    )
    for _ in range(2):
        outputs.publish_deliveries(records_df, *areas)

    def read_data_lines(relative_path: str) -> list[str]:
        return (tmp_path / relative_path).read_text().splitlines()[1:]

    assert sorted(path.name for path in tmp_path.glob("output/*")) == [
        "1_clean.csv",
        "1_summary.json",
    ]
    assert read_data_lines("output/1_clean.csv") == [
        '1,1,P0001,"\'=Tova, ""Q""",40.0,F,2025-03-01,2025-03-04,Mirror fever,North,DR001,900.0,'
        "Plan A,false,3,adult,300.0"
    ]
    (rejected_line,) = read_data_lines("error/1_invalid.csv")
    assert rejected_line.endswith(',,DR001,-5.0,Plan A,false,"cost,required_text"')
    assert read_data_lines("error/2_invalid.csv") == []
    summary = json.loads((tmp_path / "output/1_summary.json").read_text())
    assert len(summary) == 19
    assert (
        summary.items()
        >= {"total_rows": 3, "duplicates_removed": 1, "output_rows": 1}.items()
    )
    failures_df = spark.read.parquet(f"{areas[1]}/failures")
    assert (
        values(failures_df, "delivery_id", "failure") == [(2, "stay_out_of_bounds")] * 2
    )


def test_mirror_write_error_is_recorded_without_failing_publish(spark, tmp_path, areas):
    (tmp_path / "mirror/march_clean.csv/in the way").mkdir(parents=True)
    publication = outputs.publish_deliveries(
        create_df(spark, ADMISSION_RECORD_SPEC, {}), *areas, f"{tmp_path}/mirror"
    )
    assert values(publication.mirrored, "kind") == ["invalid", "summary"]
    assert values(spark.read.parquet(f"{areas[1]}/mirror_failures"), "kind") == [
        "clean"
    ]
    output_path = tmp_path / "output/1_summary.json"
    mirror_path = tmp_path / "mirror/march_summary.json"
    assert mirror_path.read_bytes() == output_path.read_bytes()


def test_unreachable_mirror_does_not_fail_publish(spark, areas):
    publication = outputs.publish_deliveries(
        create_df(spark, ADMISSION_RECORD_SPEC, {}), *areas, "nowhere://mirror"
    )
    assert publication.mirrored.isEmpty()
    assert spark.read.parquet(f"{areas[1]}/mirror_failures").count() == 3


def test_compaction_is_idempotent_and_detects_missing_rows(spark, tmp_path, areas):
    outputs.publish_deliveries(
        create_df(
            spark,
            ADMISSION_RECORD_SPEC,
            make_delivery_record(1),
            make_delivery_record(2),
        ),
        *areas,
    )
    for _ in range(2):
        assert (
            outputs.compact_outputs(spark, areas[0], f"{tmp_path}/table").count() == 2
        )
    (tmp_path / "output/2_clean.csv").write_text("")
    with pytest.raises(PublishError, match="promise 2 rows"):
        outputs.compact_outputs(spark, areas[0], f"{tmp_path}/table")


def test_late_duplicate_and_failed_redeliveries_preserve_latest_output(spark, tmp_path):
    store = NamedOutputStore(spark, f"{tmp_path}/output", f"{tmp_path}/register")
    store.load(
        create_df(
            spark,
            ADMISSION_RECORD_SPEC,
            make_delivery_record(2),
            make_delivery_record(3),
        )
    )
    store.load(
        create_df(
            spark,
            ADMISSION_RECORD_SPEC,
            make_delivery_record(1),
            make_delivery_record(2),
            make_delivery_record(4, **STAY_OVER_ONE_YEAR),
        )
    )
    assert values(store.read(), "delivery_id", "replaced_deliveries") == [(3, 2)]


def test_stay_merge_handles_late_data_replays_and_partial_failure(
    spark, tmp_path, monkeypatch
):
    table = StayTable(spark, str(tmp_path))
    newer = make_delivery_record(2, ward="South")
    older = make_delivery_record(1)
    table.merge(create_df(spark, ADMISSION_RECORD_SPEC, newer))
    original_write = VersionedTable.write

    def fail_on_stays_write(self, *args):
        return 1 / 0 if self.key else original_write(self, *args)

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(VersionedTable, "write", fail_on_stays_write)
        table.merge(create_df(spark, ADMISSION_RECORD_SPEC, older))
    assert values(table.read(), "times_delivered") == [1]
    table.merge(create_df(spark, ADMISSION_RECORD_SPEC, older, newer))
    merged = values(table.read(), "ward", "times_delivered", "first_received_at")
    assert merged == [("South", 2, older["received_at"])]


def test_rejected_record_sample_escapes_csv_formulas(spark, tmp_path):
    records_df = create_df(
        spark,
        ADMISSION_RECORD_SPEC,
        *[{"age": "old", "name": "@x"}] * 7,
        {"gender": "?"},
        {},
    )
    sample_df = draw_review_sample(records_df, str(tmp_path))
    assert values(sample_df, "rule_name", "failed_rows", "draw_no") == [
        *(("age", 7, draw_no) for draw_no in range(1, 6)),
        ("gender", 1, 1),
    ]
    assert (tmp_path / "site_1_review.csv").read_text().count(",'@x,") == 5


def test_ledger_append_is_idempotent(spark, tmp_path, odd_dir):
    ledger = RunLedger(spark, str(tmp_path))
    states_df = parse_states(load_table(spark, odd_dir, "run_states"))
    ledger.append(states_df)
    initial_runs = ledger.runs().toArrow()
    ledger.append(states_df)
    assert_same_tables(ledger.runs().toArrow(), initial_runs)


def test_second_resume_skips_published_runs(spark, tmp_path, odd_dir):
    ledger = RunLedger(spark, f"{tmp_path}/ledger")
    staged_dfs = [
        load_table(spark, odd_dir, name) for name in ("staged_runs", "staged_stays")
    ]
    first_resume_df = resume_staged(*staged_dfs, ledger, f"{tmp_path}/output")
    published_ids = values(first_resume_df.where("outcome = 'published'"), "run_id")
    assert published_ids and {path.name for path in tmp_path.glob("output/*")} == {
        f"{run_id}_{suffix}"
        for run_id in published_ids
        for suffix in ("clean.csv", "summary.json")
    }
    second_resume_df = resume_staged(*staged_dfs, ledger, f"{tmp_path}/output")
    assert values(
        second_resume_df.where("outcome <> 'failed'"), "run_id", "outcome"
    ) == [(run_id, "already_done") for run_id in published_ids]
