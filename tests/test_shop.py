from mlworks.plans import shop
from oracle import assert_same


def test_purchase_kpis_matches_sql(spark, tables):
    assert_same(shop.purchase_kpis(spark, tables), shop.PURCHASE_KPIS_SQL, tables)


def test_frequent_product_sets_equal_brute_force(spark, data_root):
    from itertools import combinations
    root = data_root + "/sf0.001"
    feed = shop.purchases(spark, root)
    baskets = [set(r.items) for r in shop.buyer_baskets(feed).collect()]
    got = {tuple(r.items): r.freq for r in shop.frequent_product_sets(spark, root).collect()}
    need = -(-len(baskets) * 2 // 10)
    items = sorted({i for b in baskets for i in b})
    want = {}
    for size in (1, 2):
        for combo in combinations(items, size):
            f = sum(1 for b in baskets if set(combo) <= b)
            if f >= need:
                want[combo] = f
    assert {k: v for k, v in got.items() if len(k) <= 2} == want


def test_hourly_revenue_matches_sql(spark, tables):
    assert_same(shop.purchase_hourly_revenue(spark, tables), shop.PURCHASE_HOURLY_REVENUE_SQL, tables)
