"""Customer segments: figures against SQL, and segments against many plain k-means searches."""

import duckdb
import numpy as np

from starlens import jobs
from starlens.ml import segments
from starlens.sources.tables import load_star, table_path
from tests.conftest import tables


def least_spread(points, k, starts=60):
    """The smallest sum of squared distances that Lloyd's method reaches from random starting points."""
    rng, best = np.random.default_rng(0), np.inf
    for _ in range(starts):
        means = points[rng.choice(len(points), k, replace=False)]
        for _ in range(60):
            nearest = ((points[:, None] - means) ** 2).sum(2).argmin(1)
            means = np.array([points[nearest == i].mean(0) if (nearest == i).any() else means[i] for i in range(k)])
        best = min(best, ((points[:, None] - means) ** 2).sum(2).min(1).sum())
    return best


def test_segments_are_tight_and_ranked_by_sales(spark):
    rows = jobs.customer_segments(spark, tables("odd")).collect()
    expected = duckdb.execute(
        f"""SELECT CustomerKey, (SELECT max(OrderDate)::DATE FROM f) - max(OrderDate)::DATE,
              count(DISTINCT SalesOrderNumber), coalesce(sum(SalesAmount::DECIMAL(18,4)), 0)::DOUBLE
            FROM f GROUP BY 1""".replace("FROM f", f"FROM (FROM '{table_path(tables('odd'), 'fact_internet_sales')}' WHERE CustomerKey IS NOT NULL)")
    ).fetchall()
    assert sorted(tuple(r)[:4] for r in rows) == sorted(expected)

    figures = np.log1p(np.maximum(np.array([tuple(r)[1:4] for r in rows], dtype=float), 0))
    points = (figures - figures.mean(0)) / figures.std(0)
    segment = np.array([r.segment for r in rows])
    assert set(segment) == set(range(1, 6))
    spread = sum(((points[segment == i] - points[segment == i].mean(0)) ** 2).sum() for i in range(1, 6))
    assert spread <= 1.05 * least_spread(points, 5)
    sales = [np.mean([r.total_sales for r in rows if r.segment == i]) for i in range(1, 6)]
    assert sales == sorted(sales, reverse=True)
    by_figures = {}
    for r in rows:
        assert by_figures.setdefault(tuple(r)[1:4], r.segment) == r.segment


def test_no_customers(spark):
    star = load_star(spark, tables("odd"))
    assert segments.customer_segments(star.replace(sales=star.sales.limit(0))).count() == 0
