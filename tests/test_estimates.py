"""Compare sample-based and sketch-based estimates with exact results."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from rxreach.operators import selection
from rxreach.operators.markets import MARKET
from rxreach.operators.sampling import sample_fixed, sample_stratified
from rxreach.queries import estimates, intake, sql_parts
from rxreach.scratch import stage
from rxreach.sources.tables import read_table
from tests.support import CLEANED_LINES_SQL, assert_same_rows, read_rows, run_sql


@pytest.fixture(params=["delivered", "awkward", "empty"])
def data_dir(request, datasets):
    return datasets[request.param]


def compute_ks_statistic(sample, population):
    """Return the maximum absolute difference between the two empirical CDFs at the sample values."""
    sample, population = [
        sorted(value for value in values if value is not None)
        for values in (sample, population)
    ]
    cdf_diffs = [
        bisect_right(sample, x) / len(sample)
        - bisect_right(population, x) / len(population)
        for x in sample
    ]
    return max(map(abs, cdf_diffs), default=0)


def test_simple_sample_has_exact_size_and_is_uniform(spark, data_dir):
    rows = [tuple(row.values()) for row in read_rows(data_dir, "prescribers")]
    sample = estimates.sample_fixed(spark, data_dir).collect()
    assert len(sample) == len(set(sample)) == min(500, len(rows)) and set(
        sample
    ) <= set(rows)
    assert (
        compute_ks_statistic([row.row_no for row in sample], [row[0] for row in rows])
        < 0.1
    )


def test_cleaned_file_sample_has_exact_size_and_is_uniform(spark, data_dir):
    _, rows = run_sql(CLEANED_LINES_SQL, data_dir)
    sample = intake.clean_and_sample_files(spark, data_dir).collect()
    assert len(sample) == len(set(sample)) == min(500, len(rows)) and set(
        sample
    ) <= set(rows)
    for column in (0, 3, 4):
        assert (
            compute_ks_statistic(
                [row[column] for row in sample], [row[column] for row in rows]
            )
            < 0.05
        )


def test_stratified_sample_uses_proportional_allocation(spark, data_dir):
    rows = read_rows(data_dir, "prescribers")
    sample = estimates.stratified_sample(spark, data_dir).collect()
    stratum_sizes = Counter((row["region"], row["specialty"]) for row in rows)
    sample_sizes = Counter((row.region, row.specialty) for row in set(sample))
    assert sample_sizes == {
        key: min(size, math.ceil(500 * size / len(rows)))
        for key, size in stratum_sizes.items()
    }
    assert {row[:-1] for row in sample} <= {tuple(row.values()) for row in rows}
    for row in sample:
        assert (
            row.sample_weight
            == stratum_sizes[row.region, row.specialty]
            / sample_sizes[row.region, row.specialty]
        )
    for column in ("row_no", "trx_count"):
        assert (
            compute_ks_statistic(
                [row[column] for row in sample], [row[column] for row in rows]
            )
            < 0.12
        )


def test_samples_depend_on_seed_but_not_partitioning(spark, datasets, monkeypatch):
    df = read_table(spark, datasets["delivered"], "prescribers")
    repartitioned_df = stage(df.repartition(5, "hcp_name")).frame
    simple_sample = sample_fixed(df, 50).collect()
    stratified_sample = sample_stratified(df, MARKET, 50).collect()
    assert len(set(simple_sample) & set(sample_fixed(df, 50, seed=43).collect())) < 5
    assert_same_rows(sample_fixed(repartitioned_df, 50), simple_sample)
    monkeypatch.setattr(selection, "MAX_GROUPS", 2)
    assert_same_rows(sample_stratified(repartitioned_df, MARKET, 50), stratified_sample)


def test_sample_plan_approximates_full_plan(spark, data_dir):
    regions = estimates.sample_plan_vs_full(spark, data_dir).collect()
    reps_sql = f"SELECT region, sum(monthly_visit_target) / 40 FROM {sql_parts.WAREHOUSE_TIERS} GROUP BY region"
    _, full_plan = run_sql(reps_sql, data_dir)
    assert_same_rows([row[:2] for row in regions], full_plan)
    n_total = len(read_rows(data_dir, "prescribers"))
    n_sampled = min(500, n_total)
    assert sum(row.sample_rows for row in regions) == n_sampled
    assert (
        sum(row.sample_visits for row in regions)
        == 4 * ((n_sampled + 2) // 3) + 2 * ((n_sampled + 1) // 3) + n_sampled // 3
    )
    for row in regions:
        assert row.scaled_reps == pytest.approx(
            row.sample_visits * n_total / n_sampled / 40
        )
        assert abs(row.scaled_reps - row.full_reps) <= 0.12 * sum(
            reps for _, reps in full_plan
        )


def test_approximate_tiers_differ_only_at_boundaries(spark, data_dir):
    tiered = estimates.approx_tiers(spark, data_dir).collect()
    assert len(tiered) == len(read_rows(data_dir, "prescribers"))
    values = sorted(row.trx_count for row in tiered if row.trx_count is not None)
    assert len({(row.trx_count, row.volume_tile) for row in tiered}) == len(
        {row.trx_count for row in tiered}
    )
    for row in tiered:
        fraction_above = (
            1
            if row.trx_count is None
            else 1 - bisect_right(values, row.trx_count) / len(values)
        )
        assert row.volume_tile in {
            min(max(int(3 * (fraction_above + error)) + 1, 1), 3)
            for error in (-0.005, 0.005)
        }
        assert row.monthly_visit_target == [4, 2, 1][row.volume_tile - 1]


def test_approximate_cutoffs_are_within_one_percent(spark, data_dir):
    claims = defaultdict(list)
    for row in read_rows(data_dir, "provider_extract"):
        if row["tot_clms"] is not None and math.isfinite(row["tot_clms"]):
            claims[row["prscrbr_type"]].append(row["tot_clms"])
    cutoffs = estimates.approx_decile_cutoffs(spark, data_dir).collect()
    expected = [
        (specialty, pct, len(values))
        for specialty, values in claims.items()
        for pct in range(10, 100, 10)
    ]
    assert_same_rows([row[:3] for row in cutoffs], expected)
    for specialty, pct, count, cutoff in cutoffs:
        values = sorted(claims[specialty])
        assert cutoff in values
        assert 100 * bisect_left(values, cutoff) <= (pct + 1) * count
        assert 100 * bisect_right(values, cutoff) >= (pct - 1) * count


def test_approximate_distinct_counts_are_within_five_percent(spark, data_dir):
    _, exact = run_sql(
        """SELECT CASE grouping(region, snapshot_year) WHEN 0 THEN 'region_year' WHEN 1 THEN 'region' ELSE 'total' END,
                  region, snapshot_year, count(*), count(DISTINCT hcp_id)
           FROM prescriber_snapshots GROUP BY ROLLUP (region, snapshot_year)""",
        data_dir,
    )
    estimated = estimates.approx_distinct_providers(spark, data_dir).collect()
    assert_same_rows([row[:4] for row in estimated], [row[:4] for row in exact])
    expected = {row[:4]: row[4] for row in exact}
    assert all(
        abs(row.distinct_hcps - expected[row[:4]]) <= max(2, 0.05 * expected[row[:4]])
        for row in estimated
    )
