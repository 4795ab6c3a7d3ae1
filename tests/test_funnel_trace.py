"""Stage and position of the rows that a recommendation traces through its cuts."""

from cairn.plans.recommend import funnel_trace
from cairn.session import read_table


def test_positions_follow_the_last_cut_entered(spark, sf001):
    cuts = (200, 40, 15, 4)
    rows = funnel_trace(read_table(spark, sf001, "trail_features"), cuts=cuts).collect()
    assert len(rows) == cuts[0]
    places = {n: sorted(r["position"] for r in rows if r["stage"] == n) for n in (1, 2, 3, 4)}
    assert places[1] == list(range(41, 201))
    assert places[2] == list(range(16, 41))
    assert places[4] == [1, 2, 3, 4]
    assert places[3] == list(range(5, 16))
