import tempfile

import pytest

from cardrisk.operators import patterns


@pytest.mark.parametrize("bucket", [1, 15, 600])
def test_bursts_across_buckets(spark, bucket):
    """Invented rows of one hot and some other users; runs go on over any number of buckets."""
    minute, rows = 60_000_000, []
    for user in range(4):
        for i in range(600 if user == 0 else 40):
            rows.append((f"u{user}", i * (7 + user) * minute, (i // 9 + user) % 3 > 0))
    expected = {}
    for user in {r[0] for r in rows}:
        flags = [fast for _, _, fast in sorted(r for r in rows if r[0] == user)]
        expected[user] = sum(now and not before for before, now in zip([False, *flags], flags))
    df = spark.createDataFrame(rows, "user_id string, us long, fast boolean").repartition(5)
    assert {r.user_id: r.burst_count for r in patterns.burst_counts(df, bucket).collect()} == expected
