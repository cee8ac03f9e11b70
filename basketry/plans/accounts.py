"""Account jobs over a folder of store tables: ``job(spark, root) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions import email_key, usable_token, utc_date
from basketry.operators import accounts as A
from basketry.operators import price_drops
from basketry.operators.carts import cart_values, valid_adds
from basketry.operators.feeds import build_price_history, flatten_feed
from basketry.operators.graph import component_sizes, connected_components, star_edges
from basketry.plans.store import Store

SIGNIN_COLUMNS = ["session_id", "seq", "ts", "user_id", "accepted"]

# Refused sign-ins that mark a session as guessing passwords.
MIN_REFUSED_SIGNINS = 20


def _signins(s: Store) -> DataFrame:
    return A.judge_signins(s.account_ops("signin"), s.users())


def audit_signins(spark: SparkSession, root: str) -> DataFrame:
    """Judge every sign-in: right address (any case), right digest, verified account."""
    return _signins(Store(spark, root)).select(*SIGNIN_COLUMNS)


def signin_refusal_reasons(spark: SparkSession, root: str) -> DataFrame:
    """Sign-ins counted by reason: accepted, unknown address, wrong password, unverified."""
    s = Store(spark, root)
    return A.signin_refusal_reasons(_signins(s), s.users())


def failed_signin_sessions(spark: SparkSession, root: str, min_refused: int = MIN_REFUSED_SIGNINS) -> DataFrame:
    """Sessions with many refused sign-ins, such as password guessing, and the addresses tried."""
    return A.failed_signin_sessions(_signins(Store(spark, root)), min_refused)


def duplicate_user_emails(spark: SparkSession, root: str) -> DataFrame:
    """Accounts sharing an address with another account when case is ignored."""
    return A.duplicate_user_emails(Store(spark, root).users())


def shared_verification_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Tokens held by several accounts, where one link acts on all of them."""
    return A.shared_verification_tokens(Store(spark, root).users())


def register_signups(spark: SparkSession, root: str) -> DataFrame:
    """New users version with the created accounts; outcomes and mails beside it."""
    s = Store(spark, root)
    users, judged = A.register_signups(s.users(), s.account_ops("signup"))
    judged = s.publish("signup_outcomes", judged.select("session_id", "seq", "ts", "email", "outcome", "full_name", "token"))
    s.publish("outbox", A.build_outbox(judged.filter(F.col("outcome") == "created"), None))
    return s.publish("users", users)


def verify_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Apply verification clicks: every account holding a clicked token becomes verified."""
    s = Store(spark, root)
    users, judged = A.verify_accounts(s.users(), s.account_ops("verify"))
    s.publish("verify_outcomes", judged.select("session_id", "seq", "token", F.col("owner_id").alias("user_id"), "outcome"))
    return s.publish("users", users)


def process_password_resets(spark: SparkSession, root: str) -> DataFrame:
    """Apply password resets: the latest valid reset per token rewrites all its holders' digests."""
    s = Store(spark, root)
    users, judged = A.process_password_resets(s.users(), s.account_ops("reset"))
    s.publish("reset_outcomes", judged.select("session_id", "seq", "token", "outcome"))
    s.publish("outbox", A.build_outbox(None, _resolved(s)))
    return s.publish("users", users)


def apply_profile_edits(spark: SparkSession, root: str) -> DataFrame:
    """Apply profile edits: each user's latest valid edit sets name, digest and photo together."""
    s = Store(spark, root)
    users, judged = A.apply_profile_edits(s.users(), s.account_ops("profile"))
    s.publish("profile_outcomes", judged.select("session_id", "seq", "user_id", "outcome"))
    return s.publish("users", users)


def _resolved(s: Store) -> DataFrame:
    return A.resolve_reset_requests(s.account_ops("forgot"), s.users())


def _created(s: Store) -> DataFrame:
    judged = A.judge_signups(s.account_ops("signup"), s.users())
    return judged.filter(F.col("outcome") == "created")


def resolve_reset_requests(spark: SparkSession, root: str) -> DataFrame:
    """Resolve forgot-password requests to the account and stored token the reset mail carries."""
    return _resolved(Store(spark, root)).drop("account_email")


def build_outbox(spark: SparkSession, root: str) -> DataFrame:
    """Verification and reset mail rows, written as the outbox table."""
    s = Store(spark, root)
    return s.publish("outbox", A.build_outbox(_created(s), _resolved(s)))


def account_outcome_summary(spark: SparkSession, root: str) -> DataFrame:
    """Outcome counts of every kind of account request, each kind alone."""
    s = Store(spark, root)
    users = s.users()
    parts = [
        A.judge_signups(s.account_ops("signup"), users).select(F.lit("signup").alias("op"), "outcome"),
        A.judge_verifications(s.account_ops("verify"), users).select(F.lit("verify").alias("op"), "outcome"),
        A.judge_resets(s.account_ops("reset"), users).select(F.lit("reset").alias("op"), "outcome"),
        A.judge_profile_edits(s.account_ops("profile"), users).select(F.lit("profile").alias("op"), "outcome"),
        _signins(s).select(
            F.lit("signin").alias("op"), F.when(F.col("accepted"), "accepted").otherwise("refused").alias("outcome")
        ),
        _resolved(s).select(
            F.lit("forgot").alias("op"), F.when(F.col("found"), "found").otherwise("not_found").alias("outcome")
        ),
    ]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy("op", "outcome").agg(F.count("*").alias("n_requests"))


def _identities(s: Store) -> DataFrame:
    users = s.users()
    events = A.identity_events(
        _signins(s), A.judge_verifications(s.account_ops("verify"), users), s.account_ops("logout")
    )
    return s.publish("session_identities", A.session_identities(events))


def rebuild_session_identities(spark: SparkSession, root: str) -> DataFrame:
    """Each session's signed-in account after the whole log, as a table."""
    return _identities(Store(spark, root))


def lookup_profiles(spark: SparkSession, root: str) -> DataFrame:
    """The profile page data of every signed-in session, without digest or token."""
    s = Store(spark, root)
    return A.lookup_profiles(_identities(s), s.users())


def notify_price_drops(spark: SparkSession, root: str) -> DataFrame:
    """A mail for every signed-in shopper whose cart holds a product that has become cheaper, written as a table."""
    s = Store(spark, root)
    profiles, adds = A.lookup_profiles(_identities(s), s.users()), valid_adds(s.cart_events(), s.products())
    periods = s.publish("price_history", build_price_history(flatten_feed(s.catalog_feed())))
    return s.publish("price_drop_mails", price_drops.notify_price_drops(s.carts(), adds, profiles, s.products(), periods))


def user_cart_values(spark: SparkSession, root: str) -> DataFrame:
    """Cart value per account over all sessions currently signed in as it."""
    s = Store(spark, root)
    signed_in = _identities(s).filter("authenticated").select("session_id", "user_id")
    values = cart_values(signed_in, s.carts(), s.products())
    return (
        values.join(signed_in, "session_id")
        .groupBy("user_id")
        .agg(
            F.count("*").alias("n_sessions"),
            F.sum("n_items").cast("bigint").alias("n_items"),
            F.sum("subtotal").cast("decimal(38,2)").alias("subtotal"),
        )
    )


def _replayed(s: Store) -> tuple[DataFrame, DataFrame]:
    return A.replay_account_log(
        s.users(),
        s.account_ops("signup"),
        s.account_ops("verify"),
        s.account_ops("reset"),
        s.account_ops("profile"),
    )


def replay_account_log(spark: SparkSession, root: str) -> DataFrame:
    """The users table after the whole interleaved log, as the final version."""
    s = Store(spark, root)
    final, _ = _replayed(s)
    return s.publish("users_replayed", final)


def signup_daily_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Per day: sign-ups, accounts created, and those verified by the end of the log."""
    s = Store(spark, root)
    final, judged = _replayed(s)
    final = s.publish("users_replayed", final)
    verified = final.filter(F.col("status") == 1).select(F.col("id").alias("seq"), F.lit(True).alias("_verified"))
    return (
        judged.join(verified, "seq", "left")
        .groupBy(utc_date("ts").alias("day"))
        .agg(
            F.count("*").alias("signups"),
            F.count(F.when(F.col("outcome") == "created", 1)).alias("created"),
            F.count(F.when((F.col("outcome") == "created") & F.col("_verified"), 1)).alias("verified_later"),
        )
    )


def linked_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Accounts tied by a shared token, a shared address or a sign-in session."""
    s = Store(spark, root)
    users = s.users()
    by_token = star_edges(users.select("id", usable_token("token").alias("k")), "k")
    by_email = star_edges(users.select("id", email_key("email").alias("k")), "k")
    by_session = star_edges(
        _signins(s).filter("accepted").select(F.col("user_id").alias("id"), F.col("session_id").alias("k")), "k"
    )
    edges = by_token.unionByName(by_email).unionByName(by_session)
    return component_sizes(connected_components(edges))


def repeated_signup_attempts(spark: SparkSession, root: str) -> DataFrame:
    """Addresses whose sign-ups were refused (mismatch or taken), and whether one finally succeeded."""
    s = Store(spark, root)
    return A.repeated_signup_attempts(A.judge_signups(s.account_ops("signup"), s.users()))
