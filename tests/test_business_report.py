"""The one-run business report equals the standalone reports, section by section."""

import pytest

from starlens.plans import reports
from starlens.sources.tables import load_star
from tests.conftest import tables

SECTIONS = [
    ("product", reports.product_sales_profit),
    ("category", reports.category_sales_profit),
    ("subcategory", reports.subcategory_sales_profit),
    ("territory", reports.territory_sales),
    ("income", reports.income_sales),
    ("occupation", reports.occupation_sales),
    ("income_category", reports.income_category_sales),
]


def _text(v):
    return None if v is None else str(v)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_sections_equal_standalone_reports(spark, scale):
    star = load_star(spark, tables(scale))
    rows = reports.sales_business_report(star).collect()
    assert [r.report for r in rows] == sorted((r.report for r in rows), key=[s for s, _ in SECTIONS].index)
    for section, report in SECTIONS:
        got = [(r.group_1, r.group_2, r.total_sales, r.profit_margin) for r in rows if r.report == section]
        want = []
        for r in report(star).collect():
            d = r.asDict()
            groups = [v for k, v in d.items() if k not in ("total_sales", "profit_margin")]
            want.append((_text(groups[0]), _text(groups[1]) if len(groups) > 1 else None,
                         d["total_sales"], d.get("profit_margin")))
        assert got == want, section
