"""Properties over random payload sets: row counts, containment, invariance, newest-version rule.

Payloads, cities and values are made up by hypothesis for the test.
"""

import datetime as dt
import json
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from isohyet.schemas import BRONZE

UTC = dt.timezone.utc
BASE = dt.datetime(2026, 3, 1)

hour = st.one_of(st.none(), st.integers(min_value=0, max_value=60))
value = st.one_of(
    st.none(),
    st.integers(min_value=-20, max_value=45),
    st.decimals(min_value=-20, max_value=45, places=1).map(lambda d: str(d)),
)
payload = st.fixed_dictionaries(
    {
        "city": st.sampled_from(["a", "b", "são_c"]),
        "run": st.integers(min_value=0, max_value=4),
        "hours": st.lists(hour, max_size=8),
        "temps": st.one_of(st.none(), st.lists(value, max_size=10)),
    }
)


def to_rows(payloads):
    rows = []
    for i, p in enumerate(payloads, start=1):
        times = [None if h is None else (BASE + dt.timedelta(hours=h)).strftime("%Y-%m-%dT%H:%M") for h in p["hours"]]
        hourly = {"time": times}
        if p["temps"] is not None:
            hourly["temperature_2m"] = p["temps"]
        at = dt.datetime(2026, 3, 1, 3, 0, tzinfo=UTC) + dt.timedelta(days=p["run"])
        rows.append((i, p["city"], json.dumps({"hourly": hourly}), at, at))
    return rows


def model_daily_avg(rows):
    """Newest run's mean temperature per (city, day), computed directly from the payloads."""
    groups = {}
    for rid, city, body, at, _ in rows:
        hourly = json.loads(body)["hourly"]
        temps = hourly.get("temperature_2m") or []
        for i, t in enumerate(hourly["time"]):
            if t is None:
                continue
            day = t[:10]
            v = temps[i] if i < len(temps) else None
            groups.setdefault((city, day, at, rid), []).append(None if v is None else Decimal(str(v)))
    best = {}
    for (city, day, at, rid), vals in groups.items():
        if (city, day) not in best or (at, rid) > best[(city, day)][0]:
            present = [v for v in vals if v is not None]
            mean = float(sum(present)) / len(present) if present else None
            best[(city, day)] = ((at, rid), mean)
    return {k: v[1] for k, v in best.items()}


late_row = st.fixed_dictionaries(
    {
        "city": st.sampled_from(["a", "b"]),
        "run_minutes": st.integers(min_value=0, max_value=4 * 24 * 60),
        "delay_minutes": st.integers(min_value=0, max_value=3 * 24 * 60),
    }
)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(late_row, min_size=1, max_size=25))
def test_late_arrivals_match_definition(spark, draws):
    from isohyet.operators.analytics import late_arrivals

    start = dt.datetime(2026, 3, 1, tzinfo=UTC)
    rows = []
    for i, d in enumerate(draws, start=1):
        at = start + dt.timedelta(minutes=d["run_minutes"])
        rows.append((i, d["city"], "{}", at, at + dt.timedelta(minutes=d["delay_minutes"])))
    got = {r.id: r.superseded for r in late_arrivals(spark.createDataFrame(rows, BRONZE)).collect()}
    want = {
        rid: any(c2 == city and at2 > at and made2 <= made for _, c2, _, at2, made2 in rows)
        for rid, city, _, at, made in rows
        if made > at
    }
    assert got == want
