"""Publishes one output per file name, overwritten by any later successful delivery of that name."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from feedwarden.functions.paths import to_safe_file_name
from feedwarden.operators.groups import join_groups, keep_last
from feedwarden.plans.admissions.deliveries import assess_deliveries
from feedwarden.plans.admissions.outputs import Publisher, read_clean
from feedwarden.scratch import materialize
from feedwarden.sinks.versioned import VersionedTable

_REGISTRY_SCHEMA = "delivery_id bigint, source_file string, received_at timestamp_ntz"


@dataclass(frozen=True)
class NamedOutputStore:
    """Clean files keyed by source file name, with a registry of published deliveries."""

    spark: SparkSession
    output_dir: str
    register_dir: str

    @property
    def _register(self) -> VersionedTable:
        return VersionedTable(
            self.spark, self.register_dir, _REGISTRY_SCHEMA, ["delivery_id"]
        )

    def _latest(self) -> DataFrame:
        order_by = ["received_at", "delivery_id"]
        replaced_count = count("*") - 1
        return keep_last(
            self._register.read(),
            ["source_file"],
            order_by,
            replaced_deliveries=replaced_count,
        )

    def load(self, records: DataFrame) -> None:
        """Publish the passing deliveries that are the latest so far for their file name.

        Deliveries are registered before they are written. If the run fails between the two steps,
        an older delivery cannot replace them, and reloading them completes the write.
        """
        assessment = assess_deliveries(records)
        self._register.write(self._register.next_version(), assessment.passed)
        latest_deliveries = assessment.summary.join(
            self._latest(), "delivery_id", "left_semi"
        )
        with_stems = materialize(
            latest_deliveries.withColumn("stem", to_safe_file_name("source_file"))
        )
        Publisher(replace(assessment, summary=with_stems), stem="stem").write_clean(
            self.output_dir
        )

    def read(self) -> DataFrame:
        """Read all output rows, with their `source_file` and `replaced_deliveries`."""
        rows = read_clean(self.spark, self.output_dir)
        with_source = join_groups(rows, self._latest(), ["delivery_id"], "left")
        return with_source.select("source_file", "replaced_deliveries", *rows.columns)
