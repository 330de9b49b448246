"""Needless session starts, against a plain search through made-up polls."""

import random
from datetime import datetime, timedelta, timezone

from pollwise.operators.reuse import missed_session_reuse

DAY = datetime(2024, 5, 1, tzinfo=timezone.utc)
POLLS = "poll_id long, session_id long, cluster string, started_at timestamp, seq long, ts timestamp, state string"


def test_equals_a_search_of_all_sessions(spark):
    """Few instants, so that starts, polls and ends often fall together, also before a session's own start."""
    rng = random.Random(5)
    polls, users = [], {}
    for session in range(40):
        start = rng.randrange(12)
        users[session] = rng.choice(["ann", "Ann", "bo", ""])
        for seq in range(rng.randrange(1, 7)):
            polls.append((len(polls), session, "ab"[session % 2], start, seq, max(0, start + rng.randrange(-2, 9)), rng.choice([" IDLE", "idle", "busy", "", None])))
    expected = {}
    known = {s: (c, at) for _, s, c, at, *_ in polls if users[s]}
    for session, (cluster, at) in known.items():
        free = []
        for other in known:
            if other != session and known[other][0] == cluster and users[other] == users[session]:
                own = [p for p in polls if p[1] == other]
                newest = max(((p[4], p[6].strip().lower()) for p in own if p[6] and p[5] <= at), default=(0, ""))
                if newest[1] == "idle" and max(p[5] for p in own) >= at:
                    free.append(other)
        if free:
            expected[session] = (len(free), max(free))
    assert len(expected) > 5
    time = [DAY + timedelta(microseconds=i) for i in range(30)]
    rows = [(i, s, c, time[at], seq, time[ts], state) for i, s, c, at, seq, ts, state in polls]
    registry = spark.createDataFrame(list(users.items()), "id long, user_name string")
    found = missed_session_reuse(spark.createDataFrame(rows + rows[:50], POLLS), registry).collect()
    assert {r.session_id: (r.idle_sessions, r.reuse_session_id) for r in found} == expected
    assert len(found) == len(expected)
