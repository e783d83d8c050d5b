"""Click jobs on hand-built topics, checked against plain-Python counts."""

from collections import Counter

from opsledger.plans import click_jobs

CLICK_SCHEMA = "record_id bigint, kpart int, msg_offset bigint, user_key string, msg_value string"
LOG_SCHEMA = "record_id bigint, kpart int, msg_offset bigint, user_key string, count_value binary"
REQUEST_SCHEMA = "request_id bigint, user_key string"

COMPOSED = "Ren\u00e9"
DECOMPOSED = "Rene\u0301"

# Made-up click events: (user key, message value).
CLICKS = (
    [("alice", "alice:click")] * 7
    + [("ALICE", "ALICE:click"), ("alice ", "alice :click"), ("bob", "anything at all"), ("bob", "bob:click")]
    + [(COMPOSED, f"{COMPOSED}:click"), (DECOMPOSED, f"{DECOMPOSED}:click"), (DECOMPOSED, f"{DECOMPOSED}:click")]
    + [(None, "x:click"), ("carol", None), ("", ":click")]
)


def click_rows():
    rows, offsets = [], Counter()
    for i, (user, value) in enumerate(CLICKS, start=1):
        part = sum(map(ord, user)) % 3 if user is not None else 0
        rows.append((i, part, offsets[part], user, value))
        offsets[part] += 1
    return rows


def expected_counts():
    return dict(Counter(user for user, value in CLICKS if user is not None and value is not None))


def encode(n):
    return bytearray(n.to_bytes(8, "big", signed=True))


# Made-up changelog: alice grows then restarts; bob's copy is redelivered; rows are out of order.
LOG = [
    (1, 0, 0, "alice", encode(1)),
    (2, 0, 1, "alice", encode(5)),
    (3, 1, 0, "bob", encode(2)),
    (5, 0, 3, "alice", encode(2)),
    (4, 0, 2, "alice", encode(9)),
    (6, 1, 1, "bob", encode(3)),
    (3, 1, 0, "bob", encode(2)),
    (7, 2, 0, None, encode(4)),
    (8, 2, 1, "dave", None),
    (9, 2, 2, COMPOSED, encode(1)),
    (10, 2, 3, DECOMPOSED, encode(-2)),
    (11, 0, 4, "alice", encode(2)),
]
LATEST = {"alice": (2, 4), "bob": (3, 1), COMPOSED: (1, 2), DECOMPOSED: (-2, 3)}

REQUESTS = [(1, "alice"), (2, "ALICE"), (3, "zed"), (4, ""), (5, None), (6, "alice"), (7, DECOMPOSED), (8, "bob ")]


def test_publish_keys_every_click_by_user(spark, table_folder):
    folder = table_folder(click_msgs=(click_rows(), CLICK_SCHEMA))
    got = {r.record_id: (r.key, r.value) for r in click_jobs.clicks_publish(spark, folder).collect()}
    want = {r[0]: (r[3], f"{r[3]}:click") for r in click_rows() if r[3] is not None}
    assert got == want


def test_backfill_stream_and_app_count_the_same(spark, table_folder):
    folder = table_folder(
        click_msgs=(click_rows(), CLICK_SCHEMA), lookup_requests=(REQUESTS, REQUEST_SCHEMA), click_count_log=(LOG, LOG_SCHEMA)
    )
    want = expected_counts()
    assert {r.user_id: r.clicks for r in click_jobs.click_counts_backfill(spark, folder).collect()} == want
    for arrivals in (1, 3):
        got = click_jobs.clicks_stream_counts(spark, folder, arrivals=arrivals)
        assert {r.user_id: r.clicks for r in got.collect()} == want
    assert {r.user_id: r.clicks for r in click_jobs.clicks_stream_resume(spark, folder).collect()} == want
    assert {r.user_id: r.clicks for r in click_jobs.click_count_app(spark, folder).collect()} == want


def test_changelog_publishes_totals_as_eight_bytes(spark, table_folder):
    folder = table_folder(click_msgs=(click_rows(), CLICK_SCHEMA))
    changes = click_jobs.clicks_stream_changelog(spark, folder, arrivals=3).orderBy("batch_id").collect()
    assert all(len(r.value_hex) == 16 for r in changes)
    latest = {}
    for r in changes:
        latest[r.user_id] = int(r.value_hex, 16)
    assert latest == expected_counts()
    per_batch = Counter((r.batch_id, r.user_id) for r in changes)
    assert max(per_batch.values()) == 1


def test_tap_counts_records_and_clicks(spark, table_folder):
    folder = table_folder(click_msgs=(click_rows(), CLICK_SCHEMA))
    taps = click_jobs.clicks_stream_tap(spark, folder, arrivals=3).collect()
    assert sum(r.n_records for r in taps) == len(CLICKS)
    assert sum(r.n_clicks for r in taps) == sum(expected_counts().values())


def test_latest_counts_keep_the_latest_not_the_largest(spark, table_folder):
    folder = table_folder(click_count_log=(LOG, LOG_SCHEMA))
    got = {r.user_id: r.clicks for r in click_jobs.clicks_latest_counts(spark, folder).collect()}
    assert got == {user: clicks for user, (clicks, _) in LATEST.items()}


def test_upsert_equals_latest_counts_and_ignores_redelivery(spark, table_folder):
    folder = table_folder(click_count_log=(LOG, LOG_SCHEMA))
    for arrivals in (1, 3):
        got = {r.user_id: (r.clicks, r.msg_offset) for r in click_jobs.click_counts_upsert(spark, folder, arrivals).collect()}
        assert got == LATEST


def test_lookups_answer_every_request(spark, table_folder):
    folder = table_folder(click_count_log=(LOG, LOG_SCHEMA), lookup_requests=(REQUESTS, REQUEST_SCHEMA))
    want = {rid: (user, LATEST[user][0] if user in LATEST else 0) for rid, user in REQUESTS}
    got = {r.request_id: (r.user_key, r.clicks) for r in click_jobs.clicks_lookup(spark, folder).collect()}
    assert got == want
    for arrivals in (1, 3):
        streamed = click_jobs.clicks_lookup_stream(spark, folder, arrivals=arrivals).collect()
        assert {r.request_id: (r.user_key, r.clicks) for r in streamed} == want


def test_hot_user_counts_whole(spark, table_folder):
    rows = [(i, 0, i, "hot", "hot:click") for i in range(1, 5001)]
    rows += [(10000 + i, 1, i, f"u{i}", "x") for i in range(100)]
    folder = table_folder(click_msgs=(rows, CLICK_SCHEMA))
    got = {r.user_id: r.clicks for r in click_jobs.click_counts_backfill(spark, folder).collect()}
    assert got["hot"] == 5000 and len(got) == 101


def test_top_users_rank_by_clicks_then_id(spark, table_folder):
    # Made-up changelog with ties in the counts.
    log = [(i, 0, i, f"user{i % 13}", encode(100 - (i % 13) // 2)) for i in range(1, 40)]
    folder = table_folder(click_count_log=(log, LOG_SCHEMA))
    latest = {}
    for _, _, offset, user, raw in log:
        latest[user] = int.from_bytes(raw, "big", signed=True)
    want = sorted(latest.items(), key=lambda kv: (-kv[1], kv[0]))
    got = [(r.user_id, r.clicks) for r in click_jobs.clicks_top_users(spark, folder).collect()]
    assert got == want[:10]
    assert [(r.user_id, r.clicks) for r in click_jobs.clicks_top_users(spark, folder, k=3).collect()] == want[:3]
