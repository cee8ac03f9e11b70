import datetime as dt

import pytest
from pyspark.sql import functions as F

from basketry import schemas
from basketry.operators import accounts as A
from basketry.sources import distinct_requests, read_account_requests, read_users

from model import replay_accounts, session_users

T0 = dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc)


def ops(requests, op):
    return requests.filter(F.col("op") == op)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_replay_account_log_matches_sequential_model(spark, request, which):
    root = request.getfixturevalue(which)
    users = read_users(spark, root)
    reqs = distinct_requests(read_account_requests(spark, root))
    final, judged = A.replay_account_log(users, ops(reqs, "signup"), ops(reqs, "verify"), ops(reqs, "reset"), ops(reqs, "profile"))
    got = {r["id"]: r.asDict() for r in final.collect()}
    expected, outcomes = replay_accounts([r.asDict() for r in users.collect()], [r.asDict() for r in reqs.collect()])
    assert got == expected
    assert {r["seq"]: r["outcome"] for r in judged.collect()} == outcomes


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_session_identities_match_sequential_model(spark, request, which):
    root = request.getfixturevalue(which)
    users = read_users(spark, root)
    reqs = distinct_requests(read_account_requests(spark, root))
    events = A.identity_events(
        A.judge_signins(ops(reqs, "signin"), users), A.judge_verifications(ops(reqs, "verify"), users), ops(reqs, "logout")
    )
    got = {r["session_id"]: (r["user_id"], r["last_seq"]) for r in A.session_identities(events).collect()}
    assert got == session_users([r.asDict() for r in users.collect()], [r.asDict() for r in reqs.collect()])


def users_df(spark, rows):
    return spark.createDataFrame(rows, schemas.USERS)


def reqs_df(spark, rows):
    full = []
    for i, r in enumerate(rows):
        base = dict(session_id=1, seq=(i + 1) * 10, ts=T0, received_at=T0, op=None, user_id=None, full_name=None,
                    email=None, password_digest=None, confirm_digest=None, token=None, photo_name=None, photo_size=None)
        base.update(r)
        full.append(tuple(base[f.name] for f in schemas.ACCOUNT_REQUESTS.fields))
    return spark.createDataFrame(full, schemas.ACCOUNT_REQUESTS)


# Made-up accounts and requests for the rule cases below.
BASE = [
    (1, "Ann", "ann@example.com", "d1", 1, "t1", None),
    (2, "Bob", "Bob@Example.com", "d2", 0, "t2", None),
    (3, "Cy", "cy@example.com", "d3", 1, "shared", None),
    (4, "Di", "di@example.com", "d4", 0, "shared", None),
    (5, "Ed", "ed@example.com", "d5", 1, "", None),
]


def test_signup_rules(spark):
    reqs = reqs_df(spark, [
        dict(op="signup", email="new@example.com", password_digest="a", confirm_digest="b", full_name="N1", token="n1"),
        dict(op="signup", email="new@example.com", password_digest="a", confirm_digest="a", full_name="N2", token="n2"),
        dict(op="signup", email="NEW@example.com", password_digest="a", confirm_digest="a", full_name="N3", token="n3"),
        dict(op="signup", email="ANN@example.com", password_digest="a", confirm_digest="a", full_name="N4", token="n4"),
        dict(op="signup", email=" ann@example.com", password_digest="a", confirm_digest="a", full_name="N5", token="n5"),
        dict(op="signup", email=None, password_digest="a", confirm_digest=None, full_name="N6", token="n6"),
    ])
    users, judged = A.register_signups(users_df(spark, BASE), reqs)
    assert [r["outcome"] for r in judged.orderBy("seq").collect()] == [
        "password_mismatch", "created", "email_exists", "email_exists", "created", "password_mismatch"]
    created = {r["id"]: (r["status"], r["token"]) for r in users.filter("id >= 10").collect()}
    assert created == {20: (0, "n2"), 50: (0, "n5")}


def test_signin_requires_verified_account(spark):
    reqs = reqs_df(spark, [
        dict(op="signin", email="ANN@example.com", password_digest="d1"),
        dict(op="signin", email="bob@example.com", password_digest="d2"),
        dict(op="signin", email="ann@example.com", password_digest="x"),
        dict(op="signin", email="zed@example.com", password_digest="d1"),
        dict(op="signin", email=None, password_digest="d1"),
    ])
    users = users_df(spark, BASE)
    judged = A.judge_signins(reqs, users)
    assert [r["user_id"] for r in judged.orderBy("seq").collect()] == [1, None, None, None, None]
    reasons = {r["reason"]: r["n_requests"] for r in A.signin_refusal_reasons(judged, users).collect()}
    assert reasons == {"accepted": 1, "unverified": 1, "wrong_password": 1, "unknown_email": 2}


def test_verification_and_resets_by_token(spark):
    users = users_df(spark, BASE)
    verifies = reqs_df(spark, [dict(op="verify", token="shared"), dict(op="verify", token=""), dict(op="verify", token="SHARED")])
    verified, judged = A.verify_accounts(users, verifies)
    assert {r["id"]: r["status"] for r in verified.collect()} == {1: 1, 2: 0, 3: 1, 4: 1, 5: 1}
    assert [r["owner_id"] for r in judged.orderBy("seq").collect()] == [3, None, None]
    again, _ = A.verify_accounts(verified, verifies)
    assert sorted(again.collect()) == sorted(verified.collect())

    resets = reqs_df(spark, [
        dict(op="reset", token="shared", password_digest="p1", confirm_digest="p1"),
        dict(op="reset", token="shared", password_digest="p2", confirm_digest="p2"),
        dict(op="reset", token="t1", password_digest="p3", confirm_digest="typo"),
        dict(op="reset", token=None, password_digest="p4", confirm_digest="p4"),
        dict(op="reset", token="", password_digest="p5", confirm_digest="p5"),
    ])
    reset, judged = A.process_password_resets(users, resets)
    assert {r["id"]: r["password_digest"] for r in reset.collect()} == {1: "d1", 2: "d2", 3: "p2", 4: "p2", 5: "d5"}
    assert [r["outcome"] for r in judged.orderBy("seq").collect()] == [
        "updated", "updated", "password_mismatch", "unknown_token", "unknown_token"]


def test_profile_edit_rules(spark):
    edits = reqs_df(spark, [
        dict(op="profile", user_id=1, full_name="A1", password_digest="x", confirm_digest="x", photo_name="a.png", photo_size=5_242_880),
        dict(op="profile", user_id=1, full_name="A2", password_digest="y", confirm_digest="y", photo_name="b.png", photo_size=5_242_881),
        dict(op="profile", user_id=2, full_name="B1", password_digest="y", confirm_digest="z", photo_name="c.png", photo_size=1),
        dict(op="profile", user_id=None, full_name="C1", password_digest="y", confirm_digest="y", photo_name="", photo_size=0),
        dict(op="profile", user_id=99, full_name="C2", password_digest="y", confirm_digest="y", photo_name=None, photo_size=None),
    ])
    users, judged = A.apply_profile_edits(users_df(spark, BASE), edits)
    assert [r["outcome"] for r in judged.orderBy("seq").collect()] == [
        "updated", "photo_too_big", "password_mismatch", "unknown_user", "unknown_user"]
    ann = users.filter("id = 1").first()
    assert (ann["full_name"], ann["password_digest"], ann["photo"], ann["email"]) == ("A1", "x", "10_a.png", "ann@example.com")


def test_sessions_keep_identity_after_failed_signin(spark):
    users = users_df(spark, BASE)
    reqs = reqs_df(spark, [
        dict(session_id=7, op="signin", email="ann@example.com", password_digest="d1"),
        dict(session_id=7, op="signin", email="ann@example.com", password_digest="bad"),
        dict(session_id=8, op="signin", email="ann@example.com", password_digest="d1"),
        dict(session_id=8, op="verify", token="nope"),
    ])
    events = A.identity_events(A.judge_signins(ops(reqs, "signin"), users), A.judge_verifications(ops(reqs, "verify"), users), ops(reqs, "logout"))
    got = {r["session_id"]: r["user_id"] for r in A.session_identities(events).collect()}
    assert got == {7: 1, 8: None}


def test_outbox_bodies_carry_tokens(spark):
    users = users_df(spark, BASE)
    signups = reqs_df(spark, [dict(op="signup", email="n@example.com", password_digest="a", confirm_digest="a", full_name="N", token="tok-new")])
    forgots = reqs_df(spark, [dict(op="forgot", email="CY@example.com"), dict(op="forgot", email="none@example.com")])
    created = A.judge_signups(signups, users).filter("outcome = 'created'")
    resolved = A.resolve_reset_requests(forgots, users)
    box = A.build_outbox(created, resolved).collect()
    assert sorted((r["kind"], r["recipient"], r["token"]) for r in box) == [
        ("reset", "cy@example.com", "shared"), ("verify", "n@example.com", "tok-new")]
    assert all(r["token"] in r["body"] for r in box)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_repeated_signup_attempts_match_brute_force(spark, request, which):
    root = request.getfixturevalue(which)
    users = [r.asDict() for r in read_users(spark, root).collect()]
    reqs = distinct_requests(read_account_requests(spark, root))
    _, outcomes = replay_accounts(users, [r.asDict() for r in reqs.collect()])
    held = {u["email"].lower() for u in users if u["email"] is not None}
    by_address = {}
    for r in ops(reqs, "signup").collect():
        if r["email"] is not None:
            by_address.setdefault(r["email"].lower(), []).append((r["seq"], outcomes[r["seq"]]))
    expected = set()
    for address, rows in by_address.items():
        created = [seq for seq, o in rows if o == "created"]
        refused = [seq for seq, o in rows if o != "created"]
        if refused:
            first = min(created) if created else None
            expected.add((
                address,
                len(rows),
                sum(o == "password_mismatch" for _, o in rows),
                sum(o == "email_exists" for _, o in rows),
                sum(first is None or seq < first for seq in refused),
                first,
                address in held,
            ))
    got = A.repeated_signup_attempts(A.judge_signups(ops(reqs, "signup"), read_users(spark, root)))
    assert {tuple(r) for r in got.collect()} == expected
    assert expected
