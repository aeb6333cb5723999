"""Plan tiers. Matching is exact: any other spelling is an unknown tier."""

from pyspark.sql import Column
from pyspark.sql.functions import array_position, lit, nullif

# Available plans, ordered from lowest to highest.
TIERS = ("free", "starter", "growth", "enterprise")


def tier_rank(tier: Column) -> Column:
    """Return the tier's rank, starting at 1 for the lowest, or null for an unknown tier."""
    return nullif(array_position(lit(list(TIERS)), tier), lit(0))


def is_paying(tier: Column) -> Column:
    """Return true for every known tier except the free tier."""
    return tier.isin(*TIERS[1:])
