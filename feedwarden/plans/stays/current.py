"""The current version of each stay, fully recomputed or maintained incrementally by upsert."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from feedwarden.batch_planning import tune_for_tables
from feedwarden.operators.groups import join_groups, keep_last
from feedwarden.operators.running import (
    order_by_time,
    running_max,
    with_preceding_aggregates,
    with_running_aggregates,
    running_min,
    total,
)
from feedwarden.plans.admissions.deliveries import get_publishable_stays
from feedwarden.plans.admissions.records import DERIVED_COLUMNS, FIELDS, STAY_DEDUP_KEY
from feedwarden.scratch import materialize
from feedwarden.session import run_concurrently
from feedwarden.sinks.versioned import VersionedTable

STAY_KEY = ("site_id", *STAY_DEDUP_KEY)
DELIVERY_CLUSTER_EXPR = "shiftright(delivery_id, 12)"
_VERSION_ORDER = ("received_at", "record_id")

STAY_SCHEMA = (
    "site_id bigint, record_id bigint, delivery_id bigint, received_at timestamp_ntz, "
    "first_received_at timestamp_ntz, times_delivered bigint, patient_id string, name string, "
    "age double, gender string, admission_date string, discharge_date string, diagnosis string, "
    "ward string, doctor_id string, cost_eur double, insurance string, readmission boolean, "
    "length_of_stay_days bigint, age_group string, cost_per_day double"
)


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    """Keep each stay's latest version. Associative and commutative, so any merge order works."""
    return keep_last(
        versions,
        STAY_KEY,
        _VERSION_ORDER,
        first_received_at=F.min("first_received_at"),
        times_delivered=F.sum("times_delivered"),
    )


def current_stays(
    records: DataFrame, columns: Sequence[str] = (*FIELDS, *DERIVED_COLUMNS)
) -> DataFrame:
    """Return the most recently received record for each stay in the publishable deliveries.

    Spark cannot prune columns inside the selected row, so pass fewer `columns` to shuffle less.
    """
    return _get_latest_versions(
        get_publishable_stays(records, columns).selectExpr(
            *STAY_KEY,
            *_VERSION_ORDER,
            "delivery_id",
            "received_at AS first_received_at",
            "1L AS times_delivered",
            *(name for name in columns if name not in STAY_DEDUP_KEY),
        )
    )


@dataclass(frozen=True)
class StayChange:
    """Before and after images of the stays affected by a merge. New stays have no before image."""

    before: DataFrame
    after: DataFrame


class StayTable:
    """A table of current stays. A merge writes only the stays affected by its deliveries."""

    def __init__(self, spark: SparkSession, location: str):
        self._stays = VersionedTable(
            spark,
            f"{location}/stays",
            STAY_SCHEMA,
            STAY_KEY,
            clustered_by="admission_date",
        )
        self._merged = VersionedTable(
            spark,
            f"{location}/deliveries",
            "delivery_id bigint",
            clustered_by=DELIVERY_CLUSTER_EXPR,
        )

    def read(self) -> DataFrame:
        """Return the current stays."""
        return self._stays.read()

    def merge(self, records: DataFrame, version: int | None = None) -> StayChange:
        """Upsert complete deliveries, skipping those already merged.

        Streaming callers pass their batch ID as `version`. The merge is atomic: the stays are
        written last and their version acts as the commit, so an interrupted merge has no effect.
        """
        version = self._stays.next_version() if version is None else version
        delivery_ids = records.select("delivery_id").distinct()
        if version > 0:
            delivery_ids = materialize(delivery_ids)
            merged_ids = materialize(self._merged.lookup(delivery_ids, before=version))
            records = join_groups(records, merged_ids, ["delivery_id"], "left_anti")
            delivery_ids = delivery_ids.join(merged_ids, "delivery_id", "left_anti")
        incoming, _ = run_concurrently(
            records.sparkSession,
            lambda: materialize(current_stays(records)),
            lambda: self._merged.write(version, delivery_ids),
        )
        tune_for_tables(incoming)
        existing = self._stays.lookup(incoming.select(*STAY_KEY), before=version)
        return StayChange(
            existing,
            self._stays.write(
                version, _get_latest_versions(existing.unionByName(incoming))
            ),
        )


def build_change_history(records: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each stay. Unchanged redeliveries add no version."""
    content = struct(*(field for field in FIELDS if field not in STAY_DEDUP_KEY)).alias(
        "content"
    )
    versions = materialize(
        get_publishable_stays(records).select(*STAY_KEY, *_VERSION_ORDER, content)
    )
    order = order_by_time(*_VERSION_ORDER)
    previous_version = running_max(struct(*_VERSION_ORDER, "content"))
    changes = materialize(
        with_preceding_aggregates(versions, STAY_KEY, order, previous=previous_version)
        .where("content IS DISTINCT FROM previous.content")
        .select(*STAY_KEY, *_VERSION_ORDER, "content.ward", "content.cost_eur")
    )
    return with_running_aggregates(
        changes,
        STAY_KEY,
        order,
        earlier={"earlier_versions": total(lit(1))},
        later={"valid_to": running_min(col("received_at"))},
    ).selectExpr(
        *STAY_KEY,
        "int(earlier_versions + 1) AS version_no",
        "record_id",
        "ward",
        "cost_eur",
        "received_at AS valid_from",
        "valid_to",
    )
