import random
from datetime import datetime, timedelta

from cashcast.schema import STATEMENT_LINES_SCHEMA
from cashcast.streaming import reposts


# Made-up lines: few references, so that many postings repeat within or beyond a week.
def lines():
    rng, rows = random.Random(3), []
    for seq in range(300):
        day = datetime(2024, 1, 1) + timedelta(days=seq // 10)
        reference = rng.choice(["W1", "w1", "W2", "D1 RVSL", None])
        rows.append((rng.choice([1, 2]), seq, 1, rng.choice(["2024-01-05", "junk"]) if seq % 9 == 0 else "2024-01-05", None, "x", reference,
                     "0", rng.choice(["100", "200.0", "200"]), None, day))
    return rows + rows[50:60]


def expected(rows):
    rows = [r for r in dict.fromkeys(rows) if r[3] != "junk" and r[6] and "RVSL" not in r[6]]
    found = set()
    for r in rows:
        earlier = [(o[10], o[1]) for o in rows if (o[0], o[6], float(o[8])) == (r[0], r[6], float(r[8])) and (o[10], o[1]) < (r[10], r[1]) and r[10] - o[10] <= timedelta(days=7)]
        if earlier:
            found.add((r[0], r[1], min(earlier)[1]))
    return found


def test_warnings_do_not_depend_on_the_batches(spark, tmp_path):
    rows = sorted(lines(), key=lambda r: r[10])
    for n, cuts in enumerate(([], [95, 96, 200], [15, 155])):
        base = str(tmp_path / f"state{n}")
        for batch, (a, b) in enumerate(zip([0, *cuts], [*cuts, len(rows)])):
            part = spark.createDataFrame(rows[a:b], STATEMENT_LINES_SCHEMA)
            reposts.add_batch(part, batch, base)
            if batch == 1:
                reposts.add_batch(part, batch, base)  # a replay after a stop
        got = [(r["agent_id"], r["row_seq"], r["original_row_seq"]) for r in reposts.read_warnings(spark, base).collect()]
        assert len(got) == len(set(got)) and set(got) == expected(rows)
    remembered = spark.read.parquet(f"{base}/recent/v={len(cuts)}")
    assert remembered.agg({"loaded_at": "min"}).first()[0] >= rows[-1][10] - timedelta(days=7)


def test_stream_over_files_and_no_lines(spark, tmp_path):
    rows = sorted(lines(), key=lambda r: r[10])
    frame = spark.createDataFrame(rows, STATEMENT_LINES_SCHEMA)
    frame.where("false").write.parquet(str(tmp_path / "none.parquet"))
    assert reposts.run_reposted_lines(spark, str(tmp_path / "none.parquet"), str(tmp_path / "s0")).count() == 0
    frame.write.parquet(str(tmp_path / "all.parquet"))
    for _ in range(2):  # a second run finds nothing new
        got = reposts.run_reposted_lines(spark, str(tmp_path / "all.parquet"), str(tmp_path / "s1")).collect()
        assert {(r["agent_id"], r["row_seq"], r["original_row_seq"]) for r in got} == expected(rows) and len(got) == len(expected(rows))
