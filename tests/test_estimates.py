from collections import Counter, defaultdict

import pytest

from leadmill.queries import reports
from tests.expected import SqlOracle


@pytest.fixture(scope="module", params=["large", "awkward"])
def folder(request, data_root, awkward_dir):
    return str(data_root / "sf0.1") if request.param == "large" else awkward_dir


@pytest.fixture(scope="module")
def sightings(folder):
    oracle = SqlOracle(folder)
    oracle.compute("normalize_company_names")
    rows = oracle.table("""SELECT search_role, scraped_at::DATE::VARCHAR, name_key
        FROM postings JOIN normalize_company_names USING (seq) WHERE usable""")
    return list(zip(*rows.to_pydict().values()))


def test_approx_distinct_employers_is_within_five_percent(spark, folder, sightings):
    keys_by_group = defaultdict(list)
    for role, day, key in sightings:
        keys_by_group[role, day].append(key)
        keys_by_group[role, "all"].append(key)
    estimates = reports.approx_distinct_employers(spark, folder).collect()
    assert sorted(row[:2] for row in estimates) == sorted(keys_by_group)
    for role, period, posting_count, employer_count in estimates:
        assert posting_count == len(keys_by_group[role, period])
        assert employer_count == pytest.approx(
            len(set(keys_by_group[role, period])), rel=0.05, abs=2
        )


def test_approx_frequent_employers_finds_all_heavy_hitters_within_error_bound(
    spark, folder, sightings
):
    counts = Counter(key for *_, key in sightings)
    total = len(sightings)
    estimates = reports.approx_frequent_employers(spark, folder).collect()
    frequent_keys = {key for key, count in counts.items() if count >= 0.004 * total}
    assert frequent_keys and frequent_keys <= {row.name_key for row in estimates}
    for key, estimate, reported_total in estimates:
        assert reported_total == total
        assert counts[key] >= 0.002 * total
        assert abs(estimate - counts[key]) <= max(1, 0.001 * total)


def test_approx_headcount_quantiles_match_nearest_rank(spark, folder):
    headcounts_by_role = SqlOracle(folder).table(
        """SELECT search_role, list(employee_count ORDER BY employee_count)
        FROM jobs JOIN companies c ON c.id = company_id
        WHERE search_role IS NOT NULL AND employee_count IS NOT NULL GROUP BY 1"""
    )
    expected = [
        (role, pct, len(headcounts), headcounts[-(-len(headcounts) * pct // 100) - 1])
        for role, headcounts in zip(*headcounts_by_role.to_pydict().values())
        for pct in (10, 25, 50, 75, 90, 99)
    ]
    assert sorted(
        reports.approx_headcount_quantiles(spark, folder).collect()
    ) == sorted(expected)
