"""Catalog of the ten core warehouse tables: their layers, dependencies and data quality checks."""

from collections.abc import Iterable
from dataclasses import dataclass

from spendloom.functions.tiers import TIERS
from spendloom.operators.checks import (
    AcceptedValues,
    Check,
    ExpressionIsTrue,
    NotNull,
    Relationship,
    Unique,
)
from spendloom.sources.feeds import AD_FEEDS, PLATFORMS
from spendloom.storage.table import Table
from spendloom.storage.warehouse import Warehouse

CHANNEL_LOOKUP = "channel_mapping"
CHANNELS_TABLE = f"bronze.{CHANNEL_LOOKUP}"


@dataclass(frozen=True)
class Model:
    """The definition of a warehouse table."""

    layer: str
    name: str
    inputs: tuple[str, ...] = ()
    checks: tuple[Check, ...] = ()
    lookups: tuple[str, ...] = ()
    partition_by: str | None = None

    @property
    def table(self) -> str:
        """The qualified table name."""
        return f"{self.layer}.{self.name}"

    @property
    def quarantine(self) -> str:
        """The name of the quarantine table for rows rejected during the build."""
        return f"quarantine.{self.name}"

    def stored_in(self, warehouse: Warehouse) -> Table:
        """Return the model's table with the partitioning that all writers must use."""
        return warehouse.table(self.table, self.partition_by)

    def checks_of(self, check_type: type) -> list[Check]:
        """Return the checks of the given type, in declaration order."""
        return [check for check in self.checks if isinstance(check, check_type)]


def _not_null_checks(*columns: str) -> tuple[NotNull, ...]:
    return tuple(NotNull(column) for column in columns)


_MODEL_DEFINITIONS = (
    Model(
        "raw",
        "meta_ads_spend",
        checks=_not_null_checks("campaign_id", "date", "spend_cents"),
    ),
    Model(
        "raw", "google_ads_spend", checks=_not_null_checks("ad_group_id", "report_date")
    ),
    Model("raw", "customers", checks=_not_null_checks("customer_id")),
    Model("gold", "dim_date", checks=(NotNull("date_key"), Unique("date_key"))),
    Model(
        "silver",
        "stg_spend",
        inputs=tuple(feed.table for feed in AD_FEEDS),
        checks=(
            *_not_null_checks("campaign_id", "spend_date", "platform"),
            *_not_null_checks("spend_usd", "impressions", "clicks"),
            AcceptedValues("platform", PLATFORMS),
        ),
    ),
    Model(
        "silver",
        "stg_customers",
        inputs=("customers",),
        checks=(
            *_not_null_checks("customer_id", "email", "plan_tier"),
            Unique("customer_id"),
            AcceptedValues("plan_tier", TIERS),
        ),
    ),
    Model("snapshots", "snap_customers", inputs=("customers",)),
    Model(
        "gold",
        "dim_campaign",
        inputs=("stg_spend",),
        checks=(
            *_not_null_checks("campaign_key", "campaign_id", "platform"),
            Unique("campaign_key"),
        ),
    ),
    Model(
        "gold",
        "fct_daily_spend",
        inputs=("stg_spend",),
        checks=(
            *_not_null_checks("spend_key", "campaign_key", "date_key", "spend_usd"),
            Unique("spend_key"),
            Relationship("campaign_key", parent="dim_campaign"),
            Relationship("date_key", parent="dim_date"),
            ExpressionIsTrue("spend_usd", "spend_usd >= 0"),
            ExpressionIsTrue("spend_usd", "spend_usd >= 0", name="non_negative"),
        ),
        partition_by="date_key",
    ),
    Model(
        "gold",
        "agg_channel_performance",
        inputs=("fct_daily_spend", "dim_campaign", "dim_date"),
        checks=_not_null_checks("date_day", "platform", "total_spend_usd"),
        lookups=(CHANNEL_LOOKUP,),
    ),
)

# In topological order: each table follows its inputs and any tables its checks reference.
MODELS = {model.name: model for model in _MODEL_DEFINITIONS}


def get_downstream_tables(changed: Iterable[str]) -> set[str]:
    """Return the changed tables and lookups, plus all tables that transitively depend on them."""
    stale = set(changed)
    if unknown := stale - {*MODELS, CHANNEL_LOOKUP}:
        raise ValueError(f"no such table: {', '.join(sorted(unknown))}")
    for model in _MODEL_DEFINITIONS:
        if stale & {*model.inputs, *model.lookups}:
            stale.add(model.name)
    return stale
