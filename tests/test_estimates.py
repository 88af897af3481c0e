"""Compare sketch-based estimates with exact results."""

from gatesift.queries import clients
from gatesift.reports.sketches import unique_ips_from_sketches
from tests.builders import rows
from tests.comparison import fetch


def test_heavy_hitters_are_complete_and_within_error_bounds(spark, large_sample_dir):
    sql = """-- with: excluded
        SELECT dimension, value, count(*), sum(count(*)) OVER (PARTITION BY dimension)::BIGINT
        FROM (
            SELECT unnest(['ip', 'path', 'agent']) AS dimension,
                unnest([clientIP, clientRequestPath, userAgent]) AS value
            FROM http_requests ANTI JOIN excluded ON clientIP = address WHERE clientIP IS NOT NULL
        )
        WHERE value IS NOT NULL GROUP BY dimension, value"""
    estimates = {
        row[:2]: row[2]
        for row in rows(clients.approx_heavy_hitters(spark, large_sample_dir))
    }
    for dimension, value, count, total in fetch(large_sample_dir, sql):
        estimate = estimates.pop((dimension, value), None)
        if estimate is None:
            assert count < 0.005 * total
        else:
            assert count >= 0.004 * total and abs(estimate - count) <= 0.0005 * total
    assert not estimates
