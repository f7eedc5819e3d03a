"""Property tests of column helpers against plain Python on generated text."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tunelake.functions import text

# Generated genre texts: letters, commas and many kinds of white space.
SPACES = " \t\n\r\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0        　"
GENRE_TEXT = st.text(alphabet=st.sampled_from(list("aZé, -") + list(SPACES)), max_size=12)


def python_pieces(value):
    if value is None or value == "":
        return []
    return [p.strip() for p in value.split(",")]


@settings(max_examples=60, deadline=None)
@given(st.lists(GENRE_TEXT, min_size=1, max_size=20))
def test_genre_pieces_match_python_strip(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, g string")
    got = {r.i: list(r.p) for r in df.select("i", text.genre_pieces(F.col("g")).alias("p")).collect()}
    assert got == {i: python_pieces(v) for i, v in enumerate(values)}


@settings(max_examples=30, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(max_size=5)), max_size=6))
def test_join_names_skips_nulls(spark, names):
    df = spark.createDataFrame([(names,)], "a array<string>")
    got = df.select(text.join_names(F.col("a")).alias("j")).first().j
    assert got == ", ".join(n for n in names if n is not None)


def python_play_time(value):
    """The play-time rule in plain Python: (clock, instant) or None."""
    import datetime as dt
    import re

    if value is None:
        return None
    m = re.fullmatch(
        r"(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,6}))?(Z|[+-]\d{2}:\d{2})?", value
    )
    if not m:
        return None
    y, mo, d, h, mi, s, frac, zone = m.groups()
    try:
        clock = dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s))
    except ValueError:
        return None
    offset = dt.timedelta(0)
    if zone and zone != "Z":
        oh, om = int(zone[1:3]), int(zone[4:6])
        if om > 59 or oh > 23:
            return None
        offset = dt.timedelta(hours=oh, minutes=om) * (1 if zone[0] == "+" else -1)
    micros = int((frac or "0").ljust(6, "0"))
    instant = clock + dt.timedelta(microseconds=micros) - offset
    return clock, instant


PLAY_TIME = st.builds(
    lambda y, mo, d, h, mi, s, frac, zone: f"{y:04d}-{mo:02d}-{d:02d}T{h:02d}:{mi:02d}:{s:02d}{frac}{zone}",
    st.integers(2023, 2024),
    st.integers(0, 13),
    st.integers(0, 32),
    st.integers(0, 24),
    st.integers(0, 60),
    st.integers(0, 60),
    st.sampled_from(["", ".5", ".123", ".123456", ".1234567"]),
    st.sampled_from(["", "Z", "+05:30", "-03:00", "+18:00", "-18:30", "+09:60", "+23:59", "-19:00", "+24:00"]),
)


@settings(max_examples=40, deadline=None)
@given(st.lists(st.one_of(PLAY_TIME, st.sampled_from(["", "yesterday", "2024-9-1T1:2:3Z", "1719792000"])), min_size=1, max_size=25))
def test_play_time_rule_matches_python(spark, values):
    import datetime as dt

    from tunelake.functions import time as play_time

    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, p string")
    p = F.col("p")
    rows = df.select(
        "i",
        play_time.is_valid_play_time(p).alias("valid"),
        play_time.play_clock(p).alias("clock"),
        F.unix_micros(play_time.play_instant(p)).alias("instant_us"),
    ).collect()
    epoch = dt.datetime(1970, 1, 1)
    for r in rows:
        want = python_play_time(values[r.i])
        assert r.valid == (want is not None), values[r.i]
        if want is not None:
            assert r.clock == want[0]
            assert r.instant_us == (want[1] - epoch) // dt.timedelta(microseconds=1)


def python_current_lists(rows):
    """The current-list rule in plain Python over (fetch_id, user_id, range,
    page_no, requested_at, fetched_at, body) rows."""
    import json

    usable = []
    for fetch_id, user_id, time_range, page_no, requested_at, fetched_at, body in rows:
        try:
            doc = json.loads(body) if body is not None else None
        except ValueError:
            doc = None
        if isinstance(doc, dict) and isinstance(doc.get("items"), list):
            usable.append((fetch_id, user_id, time_range, page_no, requested_at, fetched_at, doc["items"]))
    out = {}
    for key in {(u, t) for _, u, t, *_ in usable}:
        mine = [r for r in usable if (r[1], r[2]) == key]
        run = max((r[4], r[0]) for r in mine)
        pages = {}
        for r in mine:
            if (r[4], r[0]) == run and (r[3] not in pages or r[5] > pages[r[3]][0]):
                pages[r[3]] = (r[5], r[6])
        items = [i for no in sorted(pages) for i in pages[no][1] if i is not None]
        for rank, item in enumerate(items, 1):
            out[(key[0], key[1], rank)] = (item.get("id"), run[1])
    return out


PAGE_ROW = st.tuples(
    st.integers(1, 3),
    st.sampled_from(["short_term", "long_term"]),
    st.integers(0, 2),
    st.integers(0, 3),
    st.one_of(
        st.lists(st.one_of(st.none(), st.builds(lambda i: {"id": f"t{i}"}, st.integers(0, 9))), max_size=4),
        st.sampled_from(["null_body", "malformed", "no_items"]),
    ),
)


@settings(max_examples=40, deadline=None)
@given(st.lists(PAGE_ROW, min_size=1, max_size=15))
def test_current_lists_match_python(spark, generated):
    import datetime as dt
    import json

    from tunelake.operators.lists import current_top_lists
    from tunelake.schemas import PAGES

    t0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = []
    for fetch_id, time_range, page_no, copy, content in generated:
        if content == "null_body":
            body = None
        elif content == "malformed":
            body = '{"items": ['
        elif content == "no_items":
            body = '{"items": 5}'
        else:
            body = json.dumps({"items": content})
        # Run n starts n days after t0; copy c of a page lands c minutes later.
        requested = t0 + dt.timedelta(days=fetch_id)
        rows.append((fetch_id, 1, time_range, page_no, requested, requested + dt.timedelta(minutes=copy), body))
    # Copies with the same landing time are exact copies in landed data.
    seen = {}
    rows = [seen.setdefault((r[0], r[2], r[3], r[5]), r) for r in rows]
    df = spark.createDataFrame(rows, PAGES)
    got = {
        (r.user_id, r.time_range, r.list_rank): (r.track_id, r.fetch_id)
        for r in current_top_lists(df).collect()
    }
    assert got == python_current_lists(rows)


PLAY_COPY = st.tuples(
    st.integers(1, 2),
    st.sampled_from(["t1", "t2", None]),
    st.sampled_from(
        [
            "2024-07-01T10:00:00Z",
            "2024-07-01T10:00:00.000Z",
            "2024-07-01T15:30:00+05:30",
            "2024-07-01T07:00:00-03:00",
            "2024-07-01T10:00:01Z",
            "2024-07-01T10:00:00",
            "bad",
        ]
    ),
    st.integers(0, 3),
)


@settings(max_examples=40, deadline=None)
@given(st.lists(PLAY_COPY, min_size=1, max_size=12))
def test_dedup_plays_match_python(spark, copies):
    import datetime as dt

    from tunelake.operators.plays import dedup_plays
    from tunelake.schemas import PLAY_LOG

    t0 = dt.datetime(2024, 7, 2, tzinfo=dt.timezone.utc)
    rows = [
        (user, t0 + dt.timedelta(hours=lag), text_, None if track is None else (track, None, None, None, None), None)
        for user, track, text_, lag in copies
    ]
    want = {}
    for user, fetched, text_, track, _ in rows:
        parsed = python_play_time(text_)
        if parsed is None:
            continue
        key = (user, parsed[1], None if track is None else track[0])
        first, n = want.get(key, ((fetched, text_), 0))
        want[key] = (min(first, (fetched, text_)), n + 1)
    epoch = dt.datetime(1970, 1, 1)
    want = {(k[0], (k[1] - epoch) // dt.timedelta(microseconds=1), k[2]): v for k, v in want.items()}
    got = {}
    merged = dedup_plays(spark.createDataFrame(rows, PLAY_LOG)).withColumn("us", F.unix_micros("played_ts"))
    for r in merged.collect():
        got[(r.user_id, r.us, r.track_id)] = ((r.first_fetched_at, r.played_at), r.captures)
    assert {k: (v[0][1], v[1]) for k, v in got.items()} == {k: (v[0][1], v[1]) for k, v in want.items()}
