"""Feed definitions that drive loading, conforming and freshness checks."""

from dataclasses import dataclass

from spendloom.functions.dates import parse_day
from spendloom.functions.numbers import checked_cents, checked_count, rounded_cents
from spendloom.operators.conform import Field


@dataclass(frozen=True)
class Feed:
    """A source feed. ``name`` identifies its deliveries and, for ad feeds, is the platform name."""

    name: str
    table: str
    fields: tuple[Field, ...]
    id_column: str
    warn_hours: int
    error_hours: int

    @property
    def columns(self) -> list[str]:
        """The column names expected in the feed's file headers."""
        return [field.name for field in self.fields]

    @property
    def raw_schema(self) -> str:
        """The DDL schema of the feed's raw table, which always includes ``_loaded_at``."""
        column_types = {field.name: field.raw_type for field in self.fields}
        column_types.setdefault("_loaded_at", "timestamp_ntz")
        return ", ".join(
            f"{name} {data_type}" for name, data_type in column_types.items()
        )

    def source_of(self, conformed_name: str) -> str:
        """Return the source column name for a conformed column."""
        return next(
            field.name for field in self.fields if field.conformed == conformed_name
        )


META = Feed(
    name="meta",
    table="meta_ads_spend",
    fields=(
        Field("date", "string", "spend_date", parse_day),
        Field("campaign_id", "string", "campaign_id"),
        Field("campaign_name", "string", "campaign_name"),
        Field("impressions", "bigint", "impressions", checked_count),
        Field("clicks", "bigint", "clicks", checked_count),
        Field("spend_cents", "bigint", "spend_cents", checked_cents),
    ),
    id_column="campaign_id",
    warn_hours=25,
    error_hours=49,
)

GOOGLE = Feed(
    name="google",
    table="google_ads_spend",
    fields=(
        Field("report_date", "string", "spend_date", parse_day),
        Field("ad_group_id", "string", "campaign_id"),
        Field("ad_group_name", "string", "campaign_name"),
        Field("imps", "bigint", "impressions", checked_count),
        Field("clks", "bigint", "clicks", checked_count),
        Field("cost_usd", "double", "spend_cents", rounded_cents),
    ),
    id_column="ad_group_id",
    warn_hours=25,
    error_hours=49,
)

CUSTOMERS = Feed(
    name="customers",
    table="customers",
    fields=(
        Field("customer_id", "bigint", "customer_id"),
        Field("email", "string", "email"),
        Field("full_name", "string", "full_name"),
        Field("plan_tier", "string", "plan_tier"),
        Field("signup_date", "string", "signup_date", parse_day),
        Field("_loaded_at", "timestamp_ntz", "_loaded_at"),
    ),
    id_column="customer_id",
    warn_hours=49,
    error_hours=73,
)

AD_FEEDS = (META, GOOGLE)
FEEDS = (*AD_FEEDS, CUSTOMERS)
PLATFORMS = tuple(feed.name for feed in AD_FEEDS)
