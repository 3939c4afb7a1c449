"""Prescriber segmentation and field-force planning on Apache Spark."""

from rxreach.config import (
    EXPORT_POLICY,
    STANDARD_RULES,
    WAREHOUSE_POLICY,
    CleaningRules,
    TierPolicy,
)

__all__ = [
    "EXPORT_POLICY",
    "STANDARD_RULES",
    "WAREHOUSE_POLICY",
    "CleaningRules",
    "TierPolicy",
]
