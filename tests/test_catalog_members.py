"""Catalogue and member jobs against plain-Python restatements."""

from __future__ import annotations

import math

from innkeep.plans import catalog, members, trends
from tests import brute


def _canon_frame(medium_dir):
    sales = brute.decoded(medium_dir)
    cat = brute.catalog(medium_dir)
    types = set(cat.room_type)
    sales["room_type"] = [brute.canonical(t, types) for t in sales["roomType"]]
    return sales, cat


def test_room_type_normalize(spark, medium_dir):
    sales, _ = _canon_frame(medium_dir)
    want = {(r.partition, r.offset): r.room_type for r in sales.itertuples()}
    got = {(r.partition, r.offset): r.room_type for r in catalog.room_type_normalize(spark, medium_dir).collect()}
    assert got == want
    assert "Ｌｏｆｔ＿ｄｏｕｂｌｅ" in set(sales.roomType.dropna())


def test_capacity_and_price_audits(spark, medium_dir):
    sales, cat = _canon_frame(medium_dir)
    m = sales.merge(cat, on="room_type", how="inner")
    over = m[m.guestNumber.notna() & (m.guestNumber > m.max_guests)]
    got = catalog.capacity_violations(spark, medium_dir).collect()
    assert {(r.partition, r.offset) for r in got} == set(zip(over.partition, over.offset))
    diff = m[m.roomPrice.notna() & (m.roomPrice != m.room_price)]
    got = {(r.partition, r.offset): r.diff for r in catalog.price_mismatch_audit(spark, medium_dir).collect()}
    assert got == {(p, o): int(a - b) for p, o, a, b in zip(diff.partition, diff.offset, diff.roomPrice,
                                                             diff.room_price)}


def test_party_mix_and_unbooked(spark, medium_dir):
    sales, cat = _canon_frame(medium_dir)
    typed = sales[sales.room_type.notna()]
    counts = typed.groupby(["room_type", typed.guestNumber.fillna(-1)]).size()
    got = {(r.room_type, -1 if r.guestNumber is None else r.guestNumber): (r.sales, r.share)
           for r in catalog.party_size_mix(spark, medium_dir).collect()}
    assert set(got) == set(counts.index)
    for (rt, g), n in counts.items():
        assert got[(rt, g)][0] == n
        assert math.isclose(got[(rt, g)][1], n / counts[rt].sum())
    unbooked = set(cat.room_type) - set(typed.room_type)
    assert {r.room_type for r in catalog.catalog_unbooked_types(spark, medium_dir).collect()} == unbooked


def test_top_members_per_room(spark, medium_dir):
    sales, _ = _canon_frame(medium_dir)
    sales["member_key"] = [brute.member_key(e) for e in sales.memberEmail]
    s = sales[sales.room_type.notna() & sales.member_key.notna()]
    want = {}
    for rt, grp in s.groupby("room_type"):
        counts = grp.groupby("member_key").size().reset_index(name="n")
        counts = counts.sort_values(["n", "member_key"], ascending=[False, True],
                                    key=lambda c: c.map(lambda v: v.encode()) if c.name == "member_key" else c)
        for rank, row in enumerate(counts.head(10).itertuples(), start=1):
            want[(rt, rank)] = (row.member_key, row.n)
    got = {(r.room_type, r.rank): (r.member_key, r.sales) for r in catalog.top_members_per_room(spark, medium_dir)
           .collect()}
    assert got == want


def test_repriced_and_rollup(spark, medium_dir):
    sales, cat = _canon_frame(medium_dir)
    m = sales[sales.timestamp.notna()].merge(cat, on="room_type", how="inner")
    got = catalog.revenue_repriced(spark, medium_dir).collect()
    assert sum(r.sales for r in got) == len(m)
    assert sum(r.list_revenue for r in got) == int(m.room_price.sum())
    roll = trends.revenue_rollup_room_daypart(spark, medium_dir).collect()
    total = [r for r in roll if r.level == 2]
    assert len(total) == 1 and total[0].sales == len(m)
    assert total[0].revenue == int(m.roomPrice.sum())
    assert sum(r.sales for r in roll if r.level == 1) == len(m)


def test_approx_distinct_within_bounds(spark, medium_dir):
    sales = brute.decoded(medium_dir)
    sales = sales[sales.timestamp.notna()].copy()
    sales["member_key"] = [brute.member_key(e) for e in sales.memberEmail]
    sales["hour"] = sales.timestamp.dt.floor("h")
    exact = sales.groupby("hour").member_key.nunique()
    got = {r.hour: r.members_est for r in members.approx_distinct_members_hourly(spark, medium_dir).collect()}
    for hour, n in exact.items():
        est = got[hour.to_pydatetime()]
        assert abs(est - n) <= (1 if n < 20 else 0.05 * n), (hour, n, est)


def test_heavy_hitters(spark, medium_dir):
    sales = brute.decoded(medium_dir)
    keys = [k for k in (brute.member_key(e) for e in sales.memberEmail) if k]
    import collections

    counts = collections.Counter(keys)
    n = len(keys)
    got = {r.member_key: r.est_sales for r in members.heavy_hitter_members(spark, medium_dir).collect()}
    for k, c in counts.items():
        if c >= 0.01 * n:
            assert k in got
        if c < 0.009 * n:
            assert k not in got
    for k, est in got.items():
        assert abs(est - counts[k]) <= 0.001 * n


def test_member_segments(spark, medium_dir):
    rows = members.member_segments_kmeans(spark, medium_dir).collect()
    assert len({r.member_key for r in rows}) == len(rows)
    assert {r.segment for r in rows} <= set(range(4))
    assert len({r.segment for r in rows}) >= 2


def test_repriced_and_rollup_rows(spark, medium_dir):
    from innkeep.functions.calendar import DAYPARTS

    sales, cat = _canon_frame(medium_dir)
    m = sales[sales.timestamp.notna()].merge(cat, on="room_type", how="inner").copy()
    m["hour"] = m.timestamp.dt.floor("h")
    want = {}
    for (hour, rt), grp in m.groupby(["hour", "room_type"]):
        prices = grp.roomPrice.dropna()
        want[(hour.to_pydatetime(), rt)] = (len(grp), int(grp.room_price.sum()),
                                            int(prices.sum()) if len(prices) else None)
    got = {(r.window_start, r.room_type): (r.sales, r.list_revenue, r.message_revenue)
           for r in catalog.revenue_repriced(spark, medium_dir).collect()}
    assert got == want

    def band(ts):
        weekend = ts.weekday() >= 5
        for name, is_weekend, ranges, _, _ in DAYPARTS:
            if is_weekend == weekend and any(a <= ts.hour <= b for a, b in ranges):
                return name

    m["daypart"] = [band(t) for t in m.timestamp]
    roll = {(r.room_type, r.daypart, r.level): (r.sales, r.revenue)
            for r in trends.revenue_rollup_room_daypart(spark, medium_dir).collect()}
    for (rt, dp), grp in m.groupby(["room_type", "daypart"]):
        assert roll[(rt, dp, 0)] == (len(grp), int(grp.roomPrice.sum()))
    for rt, grp in m.groupby("room_type"):
        assert roll[(rt, None, 1)] == (len(grp), int(grp.roomPrice.sum()))
