"""Test business rules on small tables with hand-calculated results. All provider data is synthetic."""

import random
from dataclasses import replace
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from rxreach import (
    EXPORT_POLICY,
    STANDARD_RULES,
    WAREHOUSE_POLICY,
    CleaningRules,
    TierPolicy,
)
from rxreach.functions.arithmetic import round_quotient
from rxreach.operators import dashboard, summaries
from rxreach.operators.cleaning import clean_prescribers
from rxreach.operators.joins import create_local_table
from rxreach.operators.segmentation import segment, with_tiers
from rxreach.schemas import SOURCE_COLUMNS, TABLE_SCHEMAS
from rxreach.sources.tables import read_cleaning_rules
from tests.support import assert_same_rows, create_table_df

# Input: NPI, last name, first name, state, type, claims, fills. Expected: name, region, specialty, TRx, NRx.
CLEANING_CASES = [
    (
        ("1", "Stone", "Ada", "NY", "Cardiology", 500, 1000),
        ("Dr. Ada Stone", "East", "Cardiology", 500, 220),
    ),
    (
        ("2", "Clinic", None, "CA", "Hematology-Oncology", 100, None),
        ("Dr.  Clinic", "West", "Oncology", 100, 7),
    ),
    (
        ("3", None, "Bo", "MD", "Neurology", 60, 75),
        ("Dr. Bo ", "South", "Neurology", 60, 16),
    ),
    (
        ("4", "Reed", "Cy", None, "Neurology", 20, 25),
        ("Dr. Cy Reed", "South", "Neurology", 20, 6),
    ),
    (
        ("5", "Vale", "Di", "OH", "Cardiology", 11, 1e300),
        ("Dr. Di Vale", "North", "Cardiology", 11, 10),
    ),
    (
        ("6", "Fox", "Ed", "TX", "Cardiology", 1, 2),
        ("Dr. Ed Fox", "South", "Cardiology", 1, 1),
    ),
    (
        ("7", "Lund", "Hal", "WA", "Neurology", 12.9, 12.5),
        ("Dr. Hal Lund", "West", "Neurology", 12, 3),
    ),
    (("8", "Park", "Flo", "TX", "Cardiology", None, 50), None),
    (("9", "Moss", "Gil", "TX", "Interventional Cardiology", 90, 120), None),
    (("10", "Hale", "Ivy", "TX", "Cardiology", float("nan"), 50), None),
]

# The two policies differ on these rows: tie-breaking (H3, H4), remainder allocation (H6) and rounding (H1 to H4).
PRESCRIBERS = [
    ("H1", "East", "Cardiology", 320, 180),
    ("H2", "South", "Cardiology", 320, 100),
    ("H3", "South", "Neurology", 96, 30),
    ("H4", "West", "Oncology", 96, 30),
    ("H5", "North", "Neurology", 50, 10),
    ("H6", "South", "Oncology", 40, 5),
    ("H7", "East", "Neurology", 11, 3),
    ("H8", "West", "Cardiology", 0, 1),
]


@pytest.fixture(scope="module")
def extract(spark):
    rows = [
        dict(zip(SOURCE_COLUMNS, raw, strict=True), row_no=int(raw[0]))
        for raw, _ in CLEANING_CASES
    ]
    return create_table_df(spark, "provider_extract", rows)


@pytest.fixture(scope="module")
def prescribers(spark):
    return create_local_table(
        spark,
        [(row_no, row[0], *row) for row_no, row in enumerate(PRESCRIBERS)],
        TABLE_SCHEMAS["prescribers"],
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_cleaning_returns_expected_rows(extract, setting, ansi):
    with setting("spark.sql.ansi.enabled", ansi):
        cleaned_df = clean_prescribers(extract, keep=())
        assert_same_rows(
            cleaned_df,
            [
                (f"HCP{raw[0]}", *expected)
                for raw, expected in CLEANING_CASES
                if expected
            ],
        )


def test_cleaning_applies_custom_rules(extract):
    rules = CleaningRules(
        {"Neurology": "Brain"},
        {"MD": "Coast"},
        default_region="Other",
        new_per_fill=0.5,
    )
    assert_same_rows(
        clean_prescribers(extract, rules).select(
            "row_no", "region", "specialty", "nrx_count"
        ),
        [
            (3, "Coast", "Brain", 38),
            (4, "Other", "Brain", 12),
            (7, "Other", "Brain", 6),
        ],
    )


def test_cleaning_reports_missing_columns(extract):
    with pytest.raises(ValueError, match="prscrbr_type, tot_clms"):
        clean_prescribers(extract.drop("tot_clms", "prscrbr_type"))


def test_standard_rules_match_delivered_state_lookup(spark, datasets):
    assert read_cleaning_rules(spark, datasets["delivered"]) == STANDARD_RULES


@pytest.mark.parametrize(
    ("policy", "tiles", "ratios", "visits"),
    [
        (
            WAREHOUSE_POLICY,
            [1, 1, 1, 2, 2, 2, 3, 3],
            [0.563, 0.313, 0.313, 0.313, 0.2, 0.125, 0.273, None],
            20,
        ),
        (
            EXPORT_POLICY,
            [1, 1, 2, 1, 2, 3, 3, 3],
            [0.562, 0.312, 0.312, 0.312, 0.2, 0.125, 0.273, None],
            19,
        ),
    ],
)
def test_segmentation_applies_policy(prescribers, policy, tiles, ratios, visits):
    targets = (
        segment(prescribers.withColumn("note", lit("kept")), policy)
        .orderBy("row_no")
        .collect()
    )
    assert [row.trx_rank for row in targets] == [1, 1, 3, 3, 5, 6, 7, 8]
    assert [row.nrx_rank for row in targets] == [1, 2, 3, 3, 5, 6, 7, 8]
    assert [row.volume_tile for row in targets] == tiles
    assert [row.nrx_to_trx_ratio for row in targets] == ratios
    assert sum(row.monthly_visit_target for row in targets) == visits
    assert {row.note for row in targets} == {"kept"}


def test_regional_workload_uses_custom_tiers(prescribers):
    policy = TierPolicy(labels=["Gold", "Rest"], visit_quotas=[3, 0], rep_capacity=8)
    workload_df = summaries.regional_workload(with_tiers(prescribers, policy), policy)
    assert workload_df.first() == ("South", 3, 456, 135, 2, 1, 6, 0.75)


def test_slice_by_tier_preserves_tier_assignments(prescribers):
    lower_tiers_df = dashboard.slice_by_tier(
        with_tiers(prescribers, EXPORT_POLICY), [2, 3]
    )
    assert dashboard.kpi_cards(
        dashboard.region_workload_pivot(lower_tiers_df)
    ).collect() == [(5, 197, 7, 0.175)]


@pytest.mark.parametrize(
    "change",
    [
        {"rep_capacity": 0},
        {"visit_quotas": (4, 2)},
        {"visit_quotas": (4, 2, -1)},
        {"method": "x"},
        {"rounding": "x"},
    ],
)
def test_rejects_invalid_policies(change):
    with pytest.raises(ValueError):
        replace(WAREHOUSE_POLICY, **change)


@pytest.mark.parametrize("places", [1, 2, 3])
def test_round_quotient_matches_decimal_and_numpy(spark, places):
    rng = random.Random(places)
    pairs = [
        (dividend, divisor)
        for dividend in range(-500, 3000)
        for divisor in (40, 2000, -16)
    ]
    pairs += [
        (rng.randrange(-(2**63), 2**63), rng.randrange(2**30, 2**45))
        for _ in range(200)
    ]
    rounded_cols = [
        round_quotient(col("a"), col("b"), places, mode)
        for mode in ("half_up", "half_even")
    ]
    for dividend, divisor, half_up, half_even in (
        create_local_table(spark, pairs, "a long, b long")
        .select("*", *rounded_cols)
        .collect()
    ):
        assert half_up == float(
            (Decimal(dividend) / divisor).quantize(
                Decimal(10) ** -places, ROUND_HALF_UP
            )
        )
        assert half_even == np.round(np.float64(dividend) / divisor, places)
