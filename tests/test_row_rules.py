"""Per-row rules against plain-Python statements of the same rules, on generated odd inputs."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shoplens import schemas
from shoplens.functions.actions import id_tokens, trimmed_id_set
from shoplens.operators import ads, quality

# Id lists built from digits, commas, blanks and a few other characters.
id_lists = st.text(alphabet=st.sampled_from(list("0123456789,, \t") + ["a", "-", "　"]), max_size=12)

# Topic lines built from the characters that matter to the line format; made up
# for the test, many of them deliberately corrupt.
line_parts = st.text(alphabet=st.sampled_from(list("0123456789-,, ab\r")), max_size=8)
topic_lines = st.lists(line_parts, min_size=0, max_size=7).map(",".join)

SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))


def python_tokens(value):
    return [t for t in value.split(",") if t != ""]


def python_trimmed_set(value):
    seen = []
    for t in value.split(","):
        t = t.strip()
        if t and t not in seen:
            seen.append(t)
    return sorted(seen)


def python_problem(value):
    tokens = value.split(",")
    if value == "":
        return "empty"
    if any(ch.isspace() for ch in value):
        return "blank"
    if "" in tokens:
        return "empty_token"
    if any(re.search(r"[^0-9]", t) for t in tokens):
        return "non_digit"
    if len(set(tokens)) < len(tokens):
        return "repeat"
    return None


def python_decode(value):
    fields = value.split(",")
    if len(fields) != 5 or not re.fullmatch(r"-?[0-9]+", fields[0]):
        return None
    return tuple([int(fields[0])] + [f if f != "" else None for f in fields[1:]])


@SETTINGS
@given(st.lists(id_lists, min_size=1, max_size=60))
def test_id_list_rules(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "ids string")
    rows = df.select("ids", id_tokens("ids").alias("t"), trimmed_id_set("ids").alias("s"),
                     quality.list_problem(df["ids"]).alias("p")).collect()
    for r in rows:
        assert r.t == python_tokens(r.ids)
        assert sorted(r.s) == python_trimmed_set(r.ids)
        assert r.p == python_problem(r.ids)


@SETTINGS
@given(st.lists(topic_lines, min_size=1, max_size=60))
def test_line_decoding_rules(spark, values):
    rows = [(v, 0, i, None) for i, v in enumerate(values)]
    lines = spark.createDataFrame(rows, schemas.AD_LINES)
    decoded = {(r.ts, r.area, r.city, r.user_id, r.ads_id) for r in ads.decode_lines(lines).collect()}
    expected = {python_decode(v) for v in values} - {None}
    assert decoded == expected
    flagged = {r.record_offset for r in ads.corrupt_lines(lines).collect()}
    assert flagged == {i for i, v in enumerate(values) if python_decode(v) is None}


# Made-up sessions for the test: few sessions, few distinct times (many ties,
# repeated rows) spread over hour and day boundaries.
session_rows = st.lists(
    st.tuples(st.sampled_from(["s1", "s2", "s3"]),
              st.sampled_from(["2026-03-01 23:59:59", "2026-03-02 00:00:00", "2026-03-02 00:00:00",
                               "2026-03-02 00:59:59", "2026-03-02 01:00:00", "2026-03-02 05:30:00"]),
              st.integers(min_value=1, max_value=4)),
    min_size=1, max_size=40)


def python_lookahead(rows, steps):
    out = []
    for session in {r[0] for r in rows}:
        ordered = sorted((r for r in rows if r[0] == session), key=lambda r: (r[1], r[2]))
        for i, (s, t, p) in enumerate(ordered):
            out.append((s, t, p, tuple(x[2] for x in ordered[i + 1:i + 1 + steps])))
    return sorted(out)


@SETTINGS
@given(session_rows, st.sampled_from([1, 3]))
def test_session_lookahead_matches_brute_force(spark, rows, steps):
    from pyspark.sql import functions as F

    from shoplens.operators.pages import session_lookahead

    df = spark.createDataFrame([(s, t, p, t[:10]) for s, t, p in rows],
                               "session_id string, action_time string, page_id long, date string")
    got = session_lookahead(df, steps).select(
        "session_id", "action_time", "page_id", F.transform("ahead", lambda a: a["page_id"]).alias("nxt"))
    assert sorted((r.session_id, r.action_time, r.page_id, tuple(r.nxt)) for r in got.collect()) == \
        python_lookahead(rows, steps)


def test_odd_ad_lines_are_decoded_or_quarantined(spark):
    from shoplens.operators import ads

    # Made-up lines: stray line ends after the time, a time in nanoseconds, and both ends of a long.
    times = ["123\n", "123\r", "1772409600000000000", str(2 ** 63 - 1), str(-2 ** 63), "-1", "1772409600000"]
    lines = spark.createDataFrame([(f"{t},North,Alder,7,1", 0, i) for i, t in enumerate(times)],
                                  "value string, partition_no int, record_offset long")
    lines = lines.selectExpr("*", "timestamp_seconds(1772409601) AS publish_ts")
    assert {r.record_offset for r in ads.corrupt_lines(lines).collect()} == {0, 1}
    decoded = {r.record_offset: r.day for r in ads.decode_lines(lines, keep=("record_offset",)).collect()}
    assert decoded == {2: None, 3: None, 4: None, 5: "1969-12-31", 6: "2026-03-02"}
    assert ads.hourly_counts(ads.decode_lines(lines)).agg({"clicks": "sum"}).first()[0] == 5
    assert {r.record_offset for r in ads.late_records(lines, 0).collect()} == {5, 6}
