"""Write-audit-publish quality gate, applied to every table in a run of the daily job.

All tenants are processed by the same Spark jobs, and every table is partitioned by tenant.
Only partitions that pass their checks are published, so a failing tenant keeps its last valid
data without blocking other tenants. Check results are committed with the data, which lets a
restarted run skip completed tables.
"""

import hashlib
import logging
import re
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, concat_ws, lit, sha2, when

from spendloom.models.catalog import MODELS
from spendloom.operators.checks import (
    Check,
    Tables,
    count_failures,
    status_from_failures,
)
from spendloom.operators.frames import collect_bounded, create_small_dataframe
from spendloom.storage.table import Table, Version
from spendloom.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

_SAFE_TENANT_PATTERN = "[a-z][a-z0-9_]{0,63}"
# Suffix of a tenant's second, append-only partition, which holds immutable rows.
_FINAL_SUFFIX = "-final"


def tenant_folder(tenant: str) -> str:
    """Return a tenant's partition name: the tenant name if path-safe, otherwise a hash of it."""
    if re.fullmatch(_SAFE_TENANT_PATTERN, tenant):
        return tenant
    return f"id-{hashlib.sha256(tenant.encode()).hexdigest()}"


def _tenant_folder_column() -> Column:
    tenant = col("tenant")
    digest = concat(lit("id-"), sha2(tenant, 256))
    return when(tenant.rlike(rf"\A{_SAFE_TENANT_PATTERN}\z"), tenant).otherwise(digest)


class QualityGate:
    """Tracks which tables a run has finished and which tenants passed their checks."""

    def __init__(
        self, warehouse: Warehouse, tenants: Sequence[str], run_time: datetime
    ):
        self.warehouse = warehouse
        self.tenants = list(tenants)
        self.run_time = run_time
        self._results: dict[str, dict[str, dict]] = {}
        for name in MODELS:
            self._recall(name)

    def finished(self, name: str) -> bool:
        """Return whether this run, including earlier attempts, has processed the table."""
        return name in self._results

    def status(self, name: str, tenant: str) -> str:
        """Return ``passed``, ``failed``, or ``skipped`` if an upstream table did not pass."""
        result = self._results[name].get(tenant)
        if result is None:
            return "skipped"
        return "passed" if _all_checks_passed(result) else "failed"

    def ready(self, name: str) -> list[str]:
        """Return the tenants for which all upstream tables passed."""
        inputs = MODELS[name].inputs
        return [
            t
            for t in self.tenants
            if all(self.status(i, t) == "passed" for i in inputs)
        ]

    def published_for(self, name: str) -> list[str]:
        """Return the tenants for which any run has published the table, even if empty."""
        return self._table(name).progress("published") or []

    def version(self, name: str) -> Version | None:
        """Return the table's current published version, if any."""
        return self._table(name).current()

    def rows(self, source: str, target: str) -> DataFrame | None:
        """Read the published rows of ``source`` for the tenants ready to build ``target``."""
        version = self._table(source).current()
        if version is None:
            return None
        return self.read(source, version.only(map(tenant_folder, self.ready(target))))

    def read(self, name: str, version: Version | None = None) -> DataFrame:
        """Read the given version or draft, defaulting to the published rows of all tenants."""
        return self._table(name).read(version).drop("tenant_folder")

    def draft(self, name: str, df: DataFrame, final: Column | None = None) -> Version:
        """Write ``df`` as an unpublished draft of the table.

        Rows matching ``final`` go to the append-only partition, which ``rows()`` does not read.
        Models declared as date-partitioned are sorted by date within each tenant's files, so date
        filters can skip row groups without needing a directory per tenant and day.
        """
        partition = _tenant_folder_column()
        if final is not None:
            partition = concat_ws("", partition, when(final, _FINAL_SUFFIX))
        df = df.withColumn("tenant_folder", partition)
        if date_column := MODELS[name].partition_by:
            df = df.sortWithinPartitions("tenant_folder", date_column)
        return self._table(name).draft(df)

    def draft_where(
        self, name: str, df: DataFrame, condition: Column, columns: Sequence[str]
    ) -> tuple[Version, DataFrame]:
        """Call ``Table.draft_where`` with the rows partitioned by tenant."""
        partitioned_df = df.withColumn("tenant_folder", _tenant_folder_column())
        return self._table(name).draft_where(partitioned_df, condition, columns)

    def quarantine(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the quarantine partitions of this run's tenants and return the new rows."""
        table = self.warehouse.table(MODELS[name].quarantine, partition_by="sender")
        draft = table.draft(df.withColumn("sender", _tenant_folder_column()))
        table.publish(draft, replacing=map(tenant_folder, self.tenants))
        return table.read(draft)

    def publish(
        self,
        name: str,
        draft: Version,
        extra_checks: Sequence[Check] = (),
        related: Tables | None = None,
        blocking: bool = True,
    ) -> None:
        """Validate a draft and publish it for the tenants that pass.

        If ``blocking`` is false, failing tenants are published too. Tenants outside the run keep
        their existing files.
        """
        checks = [*MODELS[name].checks, *extra_checks]
        candidate = draft
        if current := self.version(name):
            candidate = draft.plus(
                current.only(tenant_folder(t) + _FINAL_SUFFIX for t in self.ready(name))
            )
        counts_df = count_failures(
            self.read(name, candidate), checks, related or {}, by=["tenant"]
        )
        counts_by_tenant = {
            row.tenant: row[1:] for row in collect_bounded(counts_df, "tenants")
        }
        results = {}
        for tenant in self.ready(name):
            row_count, failures = counts_by_tenant.get(tenant, (0, [0] * len(checks)))
            outcomes = [(c.column, c.name, count) for c, count in zip(checks, failures)]
            results[tenant] = {"row_count": row_count, "checks": outcomes}
            if any(failures):
                failed_checks = [outcome for outcome in outcomes if outcome[-1]]
                log.warning("%s failed for tenant %r: %s", name, tenant, failed_checks)

        to_publish = [
            tenant
            for tenant, result in results.items()
            if _all_checks_passed(result) or not blocking
        ]
        published = sorted({*self.published_for(name), *to_publish})
        progress = {
            "run_time": str(self.run_time),
            "results": results,
            "published": published,
        }
        partitions = [tenant_folder(tenant) for tenant in to_publish]
        added = draft.only(
            [*partitions, *(partition + _FINAL_SUFFIX for partition in partitions)]
        )
        self._table(name).publish(added, replacing=partitions, progress=progress)
        self._results[name] = results

    def table_statuses(self) -> DataFrame:
        """Return one status row per tenant and table, with the row count if it passed."""
        rows = []
        for tenant in self.tenants:
            for name, results in self._results.items():
                status = self.status(name, tenant)
                row_count = results[tenant]["row_count"] if status == "passed" else None
                rows.append((tenant, name, status, row_count))
        schema = "tenant string, table_name string, status string, row_count bigint"
        return create_small_dataframe(self.warehouse.spark, rows, schema)

    def check_results(self) -> DataFrame:
        """Return one row per tenant and executed check."""
        rows = [
            (tenant, name, *outcome)
            for name, results in self._results.items()
            for tenant, result in results.items()
            for outcome in result["checks"]
        ]
        schema = (
            "tenant string, table_name string, column_name string, check_name string,"
            " failures bigint"
        )
        checks = create_small_dataframe(self.warehouse.spark, rows, schema)
        return checks.withColumn("status", status_from_failures(col("failures")))

    def _table(self, name: str) -> Table:
        return self.warehouse.table(MODELS[name].table, partition_by="tenant_folder")

    def _recall(self, name: str) -> None:
        version = self._table(name).current()
        if version is None:
            return
        built_at = datetime.fromisoformat(version.progress["run_time"])
        if built_at > self.run_time:
            raise ValueError(
                f"{name} is from the run of {built_at}, later than {self.run_time}"
            )
        if built_at == self.run_time:
            log.info("%s is already built for the run of %s", name, built_at)
            self._results[name] = version.progress["results"]


def _all_checks_passed(result: dict) -> bool:
    return not any(failures for _, _, failures in result["checks"])
