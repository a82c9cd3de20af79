import datetime as dt
import os
import tempfile

from cashcast.schema import STATEMENT_LINES_SCHEMA
from cashcast.streaming import deliveries


def _line(agent, seq, day):
    """A made-up statement line that landed on a day of 2024."""
    loaded = None if day is None else dt.datetime(2024, 1, 1) + dt.timedelta(days=day)
    return (agent, seq, 1, "01/01/2024", "10:00:00", "Cash out", f"R{seq}", "100.00", None, None, loaded)


def test_lines_pass_once_while_old_keys_are_forgotten(spark):
    base = tempfile.mkdtemp(prefix="cashcast-deliveries-")
    landing, state = os.path.join(base, "landing"), os.path.join(base, "state")
    batches = [
        [_line(1, s, 0) for s in range(5)] + [_line(1, 0, 0), _line(2, 0, 0), _line(3, 0, None)],
        [_line(1, s, 8) for s in range(5, 9)] + [_line(1, 1, 0)],                     # a copy within ten days
        [_line(1, s, 40) for s in range(9, 12)] + [_line(None, 1, 40)],
        [_line(1, 2, 0), _line(1, 2, 0), _line(1, 20, 1), _line(3, 0, None), _line(None, 1, 40), _line(2, 5, 41)],  # late copies, a late new line
    ]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, STATEMENT_LINES_SCHEMA).coalesce(1).write.parquet(os.path.join(landing, f"statement_lines-{i}.parquet"))
        deliveries.run_deliveries(spark, os.path.join(landing, "*.parquet"), state, days=10)
    every = [r for rows in batches for r in rows]
    got = [tuple(r) for r in deliveries.read_lines(spark, state).collect()]
    assert len(got) == len(set(got)) and set(got) == set(every)
    copies = {r["agent_id"]: tuple(r)[1:] for r in deliveries.read_copies(spark, state).collect()}
    assert copies == {1: (17, 4, 2), 2: (2, 0, 0), 3: (2, 1, 1), None: (2, 1, 0)}
    remembered = spark.read.parquet(os.path.join(state, "recent", "v=3"))
    assert {(r["agent_id"], r["row_seq"]) for r in remembered.collect()} == {(1, 9), (1, 10), (1, 11), (None, 1), (2, 5)}
    again = spark.createDataFrame(batches[3], STATEMENT_LINES_SCHEMA)
    deliveries.add_batch(again, 3, state, days=10)                                    # as after a stop
    assert sorted(map(str, deliveries.read_lines(spark, state).collect())) == sorted(str(r) for r in deliveries.read_lines(spark, state).distinct().collect())
    assert {r["agent_id"]: tuple(r)[1:] for r in deliveries.read_copies(spark, state).collect()} == copies
