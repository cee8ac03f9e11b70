"""Account requests applied in bulk to a users snapshot.

Each job applies one kind of request to one snapshot, as of that snapshot:
addresses compare ignoring case (spaces count), digests and tokens compare
exactly, null and empty tokens match nothing, and when several accounts
share a key the lowest id answers. Jobs that change accounts return the new
users table and one outcome row per request. Applying the kinds one after
another is not the same as replaying an interleaved log; for that use
``replay_account_log``, which orders every effect by ``seq``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType

from basketry.functions import email_key, usable_token

MAX_PHOTO_BYTES = 5_242_880

USER_COLUMNS = ["id", "full_name", "email", "password_digest", "status", "token", "photo"]

_NEVER = -(2**63)


def _mismatch() -> Column:
    """Password and confirmation differ, or either is missing."""
    d, c = F.col("password_digest"), F.col("confirm_digest")
    return d.isNull() | c.isNull() | (d != c)


# -- sign-in ----------------------------------------------------------------
def judge_signins(signins: DataFrame, users: DataFrame) -> DataFrame:
    """Each sign-in with the lowest verified account matching address and digest."""
    verified = (
        users.filter(F.col("status") == 1)
        .groupBy(email_key("email").alias("_ek"), F.col("password_digest").alias("_pd"))
        .agg(F.min("id").alias("user_id"))
    )
    req = signins.select(
        "session_id", "seq", "ts", "email", email_key("email").alias("_ek"), F.col("password_digest").alias("_pd")
    )
    return req.join(verified, ["_ek", "_pd"], "left").select(
        "session_id", "seq", "ts", "email", "_ek", "_pd", "user_id", F.col("user_id").isNotNull().alias("accepted")
    )


def signin_refusal_reasons(judged: DataFrame, users: DataFrame) -> DataFrame:
    """Counts of sign-ins by reason: accepted, unknown_email, wrong_password, unverified."""
    emails = users.select(email_key("email").alias("_ek")).distinct().withColumn("_known", F.lit(True))
    pairs = (
        users.select(email_key("email").alias("_ek"), F.col("password_digest").alias("_pd"))
        .distinct()
        .withColumn("_right", F.lit(True))
    )
    reason = (
        F.when(F.col("accepted"), "accepted")
        .when(F.col("_known").isNull(), "unknown_email")
        .when(F.col("_right").isNull(), "wrong_password")
        .otherwise("unverified")
    )
    return (
        judged.join(emails, "_ek", "left")
        .join(pairs, ["_ek", "_pd"], "left")
        .groupBy(reason.alias("reason"))
        .agg(F.count("*").alias("n_requests"), F.count_distinct("session_id").alias("n_sessions"))
    )


def failed_signin_sessions(judged: DataFrame, min_refused: int = 20) -> DataFrame:
    """Sessions with at least ``min_refused`` refused sign-ins."""
    return (
        judged.groupBy("session_id")
        .agg(
            F.count("*").alias("attempts"),
            F.count(F.when(~F.col("accepted"), 1)).alias("refused"),
            F.count_distinct("_ek").alias("distinct_emails"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
        .filter(F.col("refused") >= min_refused)
    )


# -- snapshots audits -------------------------------------------------------
def duplicate_user_emails(users: DataFrame) -> DataFrame:
    """Accounts whose address, ignoring case, is shared with another account."""
    keyed = users.select(email_key("email").alias("email_key"), "id", "email")
    counts = keyed.groupBy("email_key").agg(F.count("*").alias("n_accounts")).filter(F.col("n_accounts") > 1)
    return keyed.join(counts, "email_key").select("email_key", "id", "email", "n_accounts")


def shared_verification_tokens(users: DataFrame) -> DataFrame:
    """Tokens held by two or more accounts."""
    return (
        users.filter(usable_token("token").isNotNull())
        .groupBy("token")
        .agg(
            F.count("*").alias("n_users"),
            F.min("id").alias("min_id"),
            F.count(F.when(F.col("status") == 1, 1)).alias("n_verified"),
        )
        .filter(F.col("n_users") >= 2)
    )


# -- sign-up ----------------------------------------------------------------
def judge_signups(signups: DataFrame, users: DataFrame) -> DataFrame:
    """Outcome per sign-up: password_mismatch, email_exists or created.

    The earliest valid request for a free address creates it; later ones
    find it taken. A mismatched request reserves nothing.
    """
    ek = email_key("email")
    req = signups.withColumn("_ek", ek).withColumn("_mismatch", _mismatch())
    taken = users.select(ek.alias("_ek")).distinct().withColumn("_taken", F.lit(True))
    firsts = (
        req.filter(~F.col("_mismatch") & F.col("_ek").isNotNull())
        .groupBy("_ek")
        .agg(F.min("seq").alias("_first"))
    )
    outcome = (
        F.when(F.col("_mismatch"), "password_mismatch")
        .when(F.col("_taken").isNotNull(), "email_exists")
        .when(F.col("_ek").isNotNull() & (F.col("seq") != F.col("_first")), "email_exists")
        .otherwise("created")
    )
    # One row per address, so requests meet a single lookup table.
    per_address = taken.join(firsts, "_ek", "full")
    return req.join(per_address, "_ek", "left").withColumn("outcome", outcome)


def created_accounts(judged_signups: DataFrame) -> DataFrame:
    """New users rows of the created sign-ups: id is the request seq, unverified."""
    return judged_signups.filter(F.col("outcome") == "created").select(
        F.col("seq").alias("id"),
        "full_name",
        "email",
        "password_digest",
        F.lit(0).cast(IntegerType()).alias("status"),
        "token",
        F.lit(None).cast(StringType()).alias("photo"),
    )


def register_signups(users: DataFrame, signups: DataFrame) -> tuple[DataFrame, DataFrame]:
    judged = judge_signups(signups, users)
    return users.select(*USER_COLUMNS).unionByName(created_accounts(judged)), judged


# -- verification -----------------------------------------------------------
def token_owners(users: DataFrame) -> DataFrame:
    """The lowest account id holding each usable token."""
    return (
        users.filter(usable_token("token").isNotNull())
        .groupBy(F.col("token").alias("_tok"))
        .agg(F.min("id").alias("owner_id"))
    )


def judge_verifications(verifies: DataFrame, users: DataFrame) -> DataFrame:
    """Each verification with the lowest account holding its token, or null."""
    req = verifies.withColumn("_tok", usable_token("token"))
    return req.join(token_owners(users), "_tok", "left").withColumn(
        "outcome", F.when(F.col("owner_id").isNotNull(), "verified").otherwise("unknown_token")
    )


def verify_accounts(users: DataFrame, verifies: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every account holding a clicked token becomes verified; idempotent."""
    clicked = verifies.select(usable_token("token").alias("_tok")).filter(F.col("_tok").isNotNull()).distinct()
    hit = clicked.withColumn("_hit", F.lit(True))
    updated = users.join(hit, users["token"] == hit["_tok"], "left").select(
        "id",
        "full_name",
        "email",
        "password_digest",
        F.when(F.col("_hit"), F.lit(1)).otherwise(F.col("status")).cast(IntegerType()).alias("status"),
        "token",
        "photo",
    )
    return updated, judge_verifications(verifies, users)


# -- password reset ---------------------------------------------------------
def _valid_resets(resets: DataFrame) -> DataFrame:
    return resets.withColumn("_tok", usable_token("token")).filter(~_mismatch() & F.col("_tok").isNotNull())


def latest_reset_per_token(resets: DataFrame) -> DataFrame:
    return (
        _valid_resets(resets)
        .groupBy("_tok")
        .agg(F.max(F.struct(F.col("seq").alias("at"), F.col("password_digest").alias("digest"))).alias("_reset"))
    )


def judge_resets(resets: DataFrame, users: DataFrame) -> DataFrame:
    req = resets.withColumn("_tok", usable_token("token")).withColumn("_mismatch", _mismatch())
    held = token_owners(users)
    outcome = (
        F.when(F.col("_mismatch"), "password_mismatch")
        .when(F.col("owner_id").isNull(), "unknown_token")
        .otherwise("updated")
    )
    return req.join(held, "_tok", "left").withColumn("outcome", outcome)


def process_password_resets(users: DataFrame, resets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The latest valid reset per token rewrites the digest of all its holders."""
    latest = latest_reset_per_token(resets)
    updated = users.join(latest, users["token"] == latest["_tok"], "left").select(
        "id",
        "full_name",
        "email",
        F.coalesce(F.col("_reset.digest"), F.col("password_digest")).alias("password_digest"),
        "status",
        "token",
        "photo",
    )
    return updated, judge_resets(resets, users)


# -- profile edits ----------------------------------------------------------
def _photo_ok() -> Column:
    return F.coalesce(F.col("photo_size"), F.lit(0)) <= F.lit(MAX_PHOTO_BYTES)


def judge_profile_edits(edits: DataFrame, users: DataFrame) -> DataFrame:
    known = users.select(F.col("id").alias("user_id")).withColumn("_known", F.lit(True))
    outcome = (
        F.when(_mismatch(), "password_mismatch")
        .when(~_photo_ok(), "photo_too_big")
        .when(F.col("_known").isNull(), "unknown_user")
        .otherwise("updated")
    )
    return edits.join(known, "user_id", "left").withColumn("outcome", outcome)


def stored_photo_name(seq: Column, photo_name: Column) -> Column:
    return F.concat(seq.cast(StringType()), F.lit("_"), F.coalesce(photo_name, F.lit("")))


def passing_edits(edits: DataFrame) -> DataFrame:
    """Edits that pass the form checks and name a user."""
    return edits.filter(~_mismatch() & _photo_ok() & F.col("user_id").isNotNull())


def latest_edit_per_user(edits: DataFrame) -> DataFrame:
    """The latest edit per user among those passing the form checks."""
    latest = F.max(
        F.struct(
            F.col("seq").alias("at"),
            F.col("full_name").alias("name"),
            F.col("password_digest").alias("digest"),
            stored_photo_name(F.col("seq"), F.col("photo_name")).alias("photo"),
        )
    )
    return passing_edits(edits).groupBy("user_id").agg(latest.alias("_edit"))


def apply_profile_edits(users: DataFrame, edits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each user's latest valid edit sets name, digest and photo together."""
    latest = latest_edit_per_user(edits)
    hit = F.col("_edit").isNotNull()
    updated = users.join(latest, users["id"] == latest["user_id"], "left").select(
        "id",
        F.when(hit, F.col("_edit.name")).otherwise(F.col("full_name")).alias("full_name"),
        "email",
        F.when(hit, F.col("_edit.digest")).otherwise(F.col("password_digest")).alias("password_digest"),
        "status",
        "token",
        F.when(hit, F.col("_edit.photo")).otherwise(F.col("photo")).alias("photo"),
    )
    return updated, judge_profile_edits(edits, users)


# -- forgot password and mail ----------------------------------------------
def resolve_reset_requests(forgots: DataFrame, users: DataFrame) -> DataFrame:
    """Each forgot request with the lowest account holding its address."""
    lowest = users.groupBy(email_key("email").alias("_ek")).agg(
        F.min(F.struct("id", "full_name", "token", "email")).alias("_u")
    )
    return forgots.withColumn("_ek", email_key("email")).join(lowest, "_ek", "left").select(
        "session_id",
        "seq",
        "email",
        F.col("_u.id").isNotNull().alias("found"),
        F.col("_u.id").alias("user_id"),
        F.col("_u.full_name").alias("full_name"),
        F.col("_u.token").alias("token"),
        F.col("_u.email").alias("account_email"),
    )


VERIFY_SUBJECT = "Confirm your email address"
VERIFY_BODY = "Hello %s,\n\nPlease confirm your address by opening this link:\n%s?token=%s\n"
RESET_SUBJECT = "Reset your password"
RESET_BODY = "Hello %s,\n\nYou can choose a new password by opening this link:\n%s?token=%s\n"


def build_outbox(
    created: DataFrame | None,
    resolved: DataFrame | None,
    verify_url: str = "https://shop.invalid/verify-email",
    reset_url: str = "https://shop.invalid/reset-password",
) -> DataFrame:
    """Mail rows: one verification per created account, one reset per found request.

    Either input may be None when a job only produces one kind of mail.
    """

    def mail(kind, subject, template, url, recipient, name):
        token = F.coalesce(F.col("token"), F.lit(""))
        return (
            F.col("seq"),
            F.lit(kind).alias("kind"),
            recipient.alias("recipient"),
            F.col("token"),
            F.lit(subject).alias("subject"),
            F.format_string(template, F.coalesce(name, F.lit("")), F.lit(url), token).alias("body"),
        )

    parts = []
    if created is not None:
        parts.append(created.select(*mail("verify", VERIFY_SUBJECT, VERIFY_BODY, verify_url, F.col("email"), F.col("full_name"))))
    if resolved is not None:
        parts.append(
            resolved.filter("found").select(
                *mail("reset", RESET_SUBJECT, RESET_BODY, reset_url, F.col("account_email"), F.col("full_name"))
            )
        )
    if not parts:
        raise ValueError("build_outbox needs created accounts, resolved requests or both")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# -- identities ---------------------------------------------------------------
def identity_events(judged_signins: DataFrame, judged_verifies: DataFrame, logouts: DataFrame) -> DataFrame:
    """(session_id, seq, user_id) of every event that sets a session's user."""
    signed_in = judged_signins.filter("accepted").select("session_id", "seq", "user_id")
    verified = judged_verifies.select("session_id", "seq", F.col("owner_id").alias("user_id"))
    out = logouts.select("session_id", "seq", F.lit(None).cast(LongType()).alias("user_id"))
    return signed_in.unionByName(verified).unionByName(out)


def session_identities(events: DataFrame) -> DataFrame:
    """The user each session is signed in as after its last identity event."""
    last = events.groupBy("session_id").agg(F.max(F.struct("seq", "user_id")).alias("_last"))
    return last.select(
        "session_id",
        F.col("_last.user_id").alias("user_id"),
        F.col("_last.user_id").isNotNull().alias("authenticated"),
        F.col("_last.seq").alias("last_seq"),
    )


def lookup_profiles(identities: DataFrame, users: DataFrame) -> DataFrame:
    """Profile data of signed-in sessions, never the digest or token."""
    u = users.select(F.col("id"), "full_name", "email", "photo")
    return identities.filter("authenticated").join(u, F.col("user_id") == F.col("id")).select(
        "session_id", "id", "full_name", "email", "photo"
    )


# -- the interleaved log -------------------------------------------------------
def replay_account_log(
    users: DataFrame, signups: DataFrame, verifies: DataFrame, resets: DataFrame, edits: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """The users table after every request applied in ``seq`` order.

    No request depends on a result that comes later in a way aggregates
    cannot capture: emails never change, so sign-ups are judged as one
    batch; tokens never change, so an account is verified when some verify
    of its token follows its creation; and the last write by ``seq`` wins
    for digests (resets and edits) and for names and photos (edits), counted
    only after the account exists. Returns (final users, judged sign-ups).
    """
    judged = judge_signups(signups, users)
    base = users.select(*USER_COLUMNS, F.lit(None).cast(LongType()).alias("created_at"))
    created = created_accounts(judged).withColumn("created_at", F.col("id"))
    accounts = base.unionByName(created)

    verified_at = (
        verifies.select(usable_token("token").alias("_tok"), "seq")
        .filter(F.col("_tok").isNotNull())
        .groupBy("_tok")
        .agg(F.max("seq").alias("_verified_at"))
    )
    resets_by_token = latest_reset_per_token(resets)
    latest_edit = latest_edit_per_user(edits)

    def exists_before(at: Column) -> Column:
        return at.isNotNull() & (F.col("created_at").isNull() | (at > F.col("created_at")))

    edit_ok = exists_before(F.col("_edit.at"))
    reset_ok = exists_before(F.col("_reset.at"))
    digest = F.greatest(
        F.struct(F.coalesce("created_at", F.lit(_NEVER)).alias("at"), F.col("password_digest").alias("d")),
        F.when(reset_ok, F.struct(F.col("_reset.at").alias("at"), F.col("_reset.digest").alias("d"))),
        F.when(edit_ok, F.struct(F.col("_edit.at").alias("at"), F.col("_edit.digest").alias("d"))),
    ).getField("d")
    status = F.when(exists_before(F.col("_verified_at")), F.lit(1)).otherwise(F.col("status")).cast(IntegerType())

    # One row per token, so accounts meet a single token lookup table.
    per_token = verified_at.join(resets_by_token, "_tok", "full")
    a = accounts.alias("a")
    final = (
        a.join(per_token, F.col("a.token") == per_token["_tok"], "left")
        .drop("_tok")
        .join(latest_edit, F.col("a.id") == latest_edit["user_id"], "left")
        .select(
            "id",
            F.when(edit_ok, F.col("_edit.name")).otherwise(F.col("full_name")).alias("full_name"),
            "email",
            digest.alias("password_digest"),
            status.alias("status"),
            "token",
            F.when(edit_ok, F.col("_edit.photo")).otherwise(F.col("photo")).alias("photo"),
        )
    )
    return final, judged


def repeated_signup_attempts(judged_signups: DataFrame) -> DataFrame:
    """Per address with a refused sign-up: how often, and why, sign-up failed.

    Columns: address (the address key), attempts, mismatched (password and
    confirmation differed), taken (address already held), refused_before_created
    (refusals before the request that created the account, or all of them when
    none did), created_seq (null when no sign-up created it) and
    registered_before (the address belonged to a user before the log).
    Every judged row already carries its address's creating request. An
    address's attempts are dealt to several tasks, then their counts are added.
    """
    creator = F.when(F.col("_taken").isNull(), F.col("_first"))
    refused = F.col("outcome") != "created"
    before = refused & (creator.isNull() | (F.col("seq") < creator))
    counts = ["attempts", "mismatched", "taken", "refused_before_created"]
    per_part = (
        judged_signups.filter(F.col("_ek").isNotNull())
        .withColumns({"address": F.col("_ek"), "_part": F.pmod(F.col("seq"), F.lit(64))})
        .select("address", "_part", "seq", "outcome", "_first", "_taken")
        .repartition("address", "_part")
        .groupBy("address", "_part")
        .agg(
            F.count("*").alias("attempts"),
            F.count(F.when(F.col("outcome") == "password_mismatch", 1)).alias("mismatched"),
            F.count(F.when(F.col("outcome") == "email_exists", 1)).alias("taken"),
            F.count(F.when(before, 1)).alias("refused_before_created"),
            F.min(F.when(F.col("outcome") == "created", F.col("seq"))).alias("created_seq"),
            F.max(F.col("_taken").isNotNull()).alias("registered_before"),
        )
    )
    per_address = per_part.groupBy("address").agg(
        *[F.sum(c).alias(c) for c in counts],
        F.min("created_seq").alias("created_seq"),
        F.max("registered_before").alias("registered_before"),
    )
    return per_address.filter((F.col("mismatched") + F.col("taken")) > 0)
