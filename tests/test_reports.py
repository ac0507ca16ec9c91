from __future__ import annotations

import pytest
from orderlake.operators import analytics, keys, quality


def test_pairs_of_a_split_basket_match_brute_force(spark):
    """A basket far larger than the chunk size gives the same pairs as a plain count."""
    import itertools
    from collections import Counter
    rows = [(o, p) for o in range(1, 4) for p in range(1, 41)]          # three big baskets
    rows += [(10 + o, p) for o in range(6) for p in (1, 2, 3, 50)]      # small ones
    rows += [(99, 7), (99, 7)]                                           # a repeated line
    lines = spark.createDataFrame(rows, "order_id long, product_id long")
    got = {(r.product_a, r.product_b): r.orders_together
           for r in analytics.frequent_product_pairs(lines, chunk=7).collect()}
    baskets = {}
    for o, p in rows:
        baskets.setdefault(o, set()).add(p)
    counts = Counter(pair for b in baskets.values()
                     for pair in itertools.combinations(sorted(b), 2))
    assert got == {k: v for k, v in counts.items() if v >= 3}
