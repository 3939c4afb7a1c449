"""Test operators against hand-calculated results. All provider data is synthetic."""

from rxreach.operators import history, linking, markets, summaries
from rxreach.operators.segmentation import with_tiers
from tests.support import assert_same_rows, create_table_df


def six_providers(spark):
    """Return six providers, two per tier, with visit targets of 4, 4, 2, 2, 1 and 1."""
    rows = [
        ("A", "East", "Cardiology", 500),
        (None, "West", "Cardiology", 300),
        ("C", "East", "Oncology", 100),
        ("D", "East", "Cardiology", 75),
        ("E", None, "Oncology", 25),
        ("F", "North", "Oncology", None),
    ]
    records = [
        dict(zip(["hcp_id", "region", "specialty", "trx_count"], row, strict=True))
        for row in rows
    ]
    return with_tiers(
        create_table_df(
            spark,
            "prescribers",
            [row | {"row_no": row_no} for row_no, row in enumerate(records)],
        )
    )


def create_yearly_snapshots(spark, ids_by_year):
    """Create one snapshot per year from provider IDs listed in descending TRx order."""
    rows = [
        {
            "row_no": year * 100 + position,
            "snapshot_year": year,
            "hcp_id": hcp_id,
            "trx_count": 100 - position,
        }
        for year, ids in ids_by_year.items()
        for position, hcp_id in enumerate(ids)
    ]
    return create_table_df(spark, "prescriber_snapshots", rows)


def test_specialty_report_counts_non_null_ids_and_summary_counts_rows(spark):
    tiered_df = six_providers(spark)
    oncology_row = ("Oncology", 3, 125, 62.5, 0)
    assert summaries.specialty_report(tiered_df).collect() == [
        ("Cardiology", 2, 875, 291.7, 2),
        oncology_row,
    ]
    assert summaries.specialty_summary(tiered_df).collect() == [
        ("Cardiology", 3, 875, 291.7, 2),
        oncology_row,
    ]


def test_specialty_shares(spark):
    assert_same_rows(
        markets.specialty_shares(six_providers(spark)),
        [
            ("Cardiology", 3, 875, 2, 0.5, 0.875, 1.0),
            ("Oncology", 3, 125, 0, 0.5, 0.125, 0.0),
        ],
    )


def test_regions_with_equal_workload_have_same_rank(spark):
    assert_same_rows(
        markets.regional_concentration(six_providers(spark)),
        [
            ("East", 3, 1, 1 / 3, 3 / 6, 8 / 14, 0.2, 1),
            ("West", 1, 1, 1.0, 1 / 6, 4 / 14, 0.1, 2),
            ("North", 1, 0, 0.0, 1 / 6, 1 / 14, 0.025, 3),
            (None, 1, 0, 0.0, 1 / 6, 1 / 14, 0.025, 3),
        ],
    )


def test_decile_profile_computes_cumulative_shares(spark):
    assert_same_rows(
        markets.decile_profile(six_providers(spark), tiles=3),
        [
            (1, 2, 300, 500, 800, 0.8, 0.8),
            (2, 2, 75, 100, 175, 0.175, 0.975),
            (3, 2, 25, 25, 25, 0.025, 1.0),
        ],
    )


def test_stable_tier_changes_only_beyond_boundary_margin(spark):
    """The margin is one position out of nine. C and D cross a tier boundary within it; A and I exceed it."""
    stable_df = history.stable_tiers(
        create_yearly_snapshots(spark, {2023: "ABCDEFGHI", 2024: "IBDCEXFGA"}),
        margin_percent=12,
    )
    assert {
        row.hcp_id: (row.previous_tile, row.volume_tile, row.stable_tile)
        for row in stable_df.collect()
    } == {
        "I": (3, 1, 1),
        "B": (1, 1, 1),
        "D": (2, 1, 2),
        "C": (1, 2, 1),
        "E": (2, 2, 2),
        "X": (None, 2, 2),
        "F": (2, 3, 2),
        "G": (3, 3, 3),
        "A": (1, 3, 3),
    }


def test_tracks_tier_changes_over_fifteen_years(spark):
    """A and B swap the top two tiers in 2020, and C is missing from the 2012 snapshot."""
    ids_by_year = {
        year: "ABC" if year < 2020 else "BAC" for year in range(2010, 2025)
    } | {2012: "AB"}
    snapshots_df = history.with_yearly_tiers(
        create_yearly_snapshots(spark, ids_by_year)
    )
    records_df = history.yearly_records(
        snapshots_df, list(ids_by_year), ["volume_tile"]
    )
    lagged_df = records_df.selectExpr(
        "*", f"{history.in_adjacent_year('volume_tile', -1)} AS earlier"
    )
    assert records_df.count() == 44
    assert_same_rows(
        lagged_df.where("snapshot_year > 2010 AND NOT earlier <=> volume_tile"),
        [("C", 2013, 3, None), ("A", 2020, 2, 1), ("B", 2020, 1, 2)],
    )


def test_linked_records_are_deduplicated_and_summed(spark):
    """Records 1 to 4 are one provider: 2 duplicates 1, 3 shares its NPI, and 4 matches 3 on name and address."""
    records = [
        ("7", "Ash", "10001", 30),
        ("7", "Ash", "10001", 30),
        ("7", "Ash", "20002", 35),
    ]
    records += [
        ("8", "ASH ", "20002", 40),
        ("9", "Birch", "10001", 100),
        ("10", "Cedar", "10001", 50),
    ]
    rows = [
        dict(
            zip(
                ["prscrbr_npi", "prscrbr_last_org_name", "prscrbr_zip5", "tot_clms"],
                record,
                strict=True,
            )
        )
        | {"row_no": row_no, "prscrbr_first_name": "Kim", "prscrbr_type": "Neurology"}
        for row_no, record in enumerate(records, 1)
    ]
    tiered_df = linking.tier_linked_providers(
        create_table_df(spark, "provider_extract", rows)
    )
    assert_same_rows(
        tiered_df.select(
            "group_row_no",
            "record_count",
            "trx_count",
            "best_record_tile",
            "volume_tile",
        ),
        [(1, 4, 105, 2, 1), (5, 1, 100, 1, 2), (6, 1, 50, 1, 3)],
    )
