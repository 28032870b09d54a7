"""Deep report pages and pairs of styles, each against a plain version on made-up rows."""

from __future__ import annotations

import random
from collections import Counter
from decimal import Decimal as D
from itertools import combinations

import pytest

from tests.util import cols, table
from vitrine.operators import orders as ops


def test_pairs_of_styles_with_a_very_large_order(spark):
    draw = random.Random(5)
    baskets = {(t, o): draw.sample(range(1, 60), draw.randint(1, 6)) for t in "ab" for o in range(60)}
    baskets["a", 99] = list(range(1, 55))
    rows = [(0, o, t, f"B{s}", "k", 1, D("1.00")) for (t, o), styles in baskets.items() for s in styles * 2]
    rows += [(0, 500, "a", None, "K7", 1, D("1.00")), (0, 500, "a", "B8", "x", 1, D("1.00")), (0, 500, "a", "unknown", "x", 1, D("1.00"))]
    baskets["a", 500] = [7, 8]
    styles = cols(spark, [(f"B{s}", s) for s in range(1, 60)], "barcode string, style_id long")
    keys = cols(spark, [("K7", "B7")], "sku_key string, barcode string")
    together, alone = Counter(), Counter()
    for held in baskets.values():
        together.update(combinations(sorted(held), 2))
        alone.update(held)
    got = {(r.style_a, r.style_b): r for r in ops.bought_together(table(spark, "order_lines", rows), keys, styles, part=10).collect()}
    assert {k: r.orders for k, r in got.items()} == dict(together)
    for (a, b), r in got.items():
        assert (r.orders_a, r.orders_b) == (alone[a], alone[b])
        assert r.lift == pytest.approx(together[a, b] * len(baskets) / (alone[a] * alone[b]))
