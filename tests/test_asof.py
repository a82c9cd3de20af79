import random
from datetime import datetime, timedelta

from cashcast.operators.asof import balance_at_forecast


def test_balance_known_at_each_moment(spark):
    rng, start = random.Random(1), datetime(2024, 1, 1)
    lines = [(rng.choice([1, 2]), seq, rng.choice(["5", " 7.50 ", "-3", "1,000", "", None]), start + timedelta(hours=rng.randrange(300))) for seq in range(400)]
    given = spark.createDataFrame([*lines, *lines[:20]], "agent_id long, row_seq long, Balance string, loaded_at timestamp")
    moments = [(i, rng.choice([1, 2, 3]), start + timedelta(hours=rng.randrange(-5, 310))) for i in range(150)]
    log = spark.createDataFrame([*moments, *moments[:9]], "log_id long, agent_id long, logged_at timestamp")
    expected = []
    for i, agent, at in moments:
        known = [(seq, float(b), t) for a, seq, b, t in lines if a == agent and t <= at and b not in ("1,000", "", None)]
        seq, balance, loaded = max(known, default=(None, None, None))
        expected.append((i, agent, at, balance, seq, loaded))
    assert sorted(map(tuple, balance_at_forecast(log, given).collect())) == expected
