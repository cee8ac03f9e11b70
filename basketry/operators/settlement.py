"""Every account request answered by the accounts as earlier requests left them.

Addresses and tokens never change and an address is created at most once, so
whether an account exists at a moment follows from its creating request.
Digests and verification at the moment of a sign-in are running values over
the resets, edits and verifications before it, taken in chunks (see ``scan``):
no account, address or token has to fit one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.functions import email_key, usable_token
from basketry.operators import accounts as A
from basketry.operators.scan import running_aggregate, running_aggregates
from basketry.session import durable

ANSWER = ["session_id", "seq", "ts", "op", "outcome", "user_id"]
_NEVER = -(2**63)


def _existed() -> Column:
    return F.col("created_at").isNull() | (F.col("created_at") < F.col("seq"))


def _with_owner(requests: DataFrame, accounts: DataFrame, key: str) -> DataFrame:
    """Add ``owner``, the lowest account id that held the request's key at that moment."""
    held = accounts.groupBy(key).agg(
        F.min(F.when(F.col("created_at").isNull(), F.col("id"))).alias("_old"), F.min("created_at").alias("created_at")
    )
    # A created account's id is the seq of its request.
    created = F.when(F.col("created_at") < F.col("seq"), F.col("created_at"))
    return requests.join(held, key, "left").withColumn("owner", F.least("_old", created))


def _signed_in(signins: DataFrame, accounts: DataFrame, requests: DataFrame, width: int) -> DataFrame:
    """(seq, user_id): accepted sign-ins with the lowest account that had the address and digest and was verified."""
    tried = signins.select("seq", "_address", F.col("password_digest").alias("given"))
    tried = tried.join(accounts, "_address").filter(_existed())
    tried = tried.select("seq", "given", "id", "created_at", "password_digest", "status", F.coalesce("_token", F.lit("")).alias("_token"))

    written = F.struct("seq", F.col("password_digest").alias("digest"))
    passing = (F.col("password_digest") == F.col("confirm_digest")) & F.col("_token").isNotNull()
    links = requests.filter(F.col("_token").isNotNull()).select(
        "_token", "seq",
        F.when(F.col("op") == "verify", F.col("seq")).alias("_verify"),
        F.when((F.col("op") == "reset") & passing, written).alias("_reset"),
    ).filter("_verify is not null or _reset is not null")
    both = tried.unionByName(links, allowMissingColumns=True).transform(durable)
    specs = [("_verify", "verified_at", "max"), ("_reset", "last_reset", "max")]
    tried = running_aggregates(both, ["_token"], "seq", specs, inclusive=False, width=width).filter("id is not null")

    edits = A.passing_edits(requests.filter("op = 'profile'")).select(F.col("user_id").alias("id"), "seq", written.alias("_edit"))
    both = tried.drop("_verify", "_reset").unionByName(edits, allowMissingColumns=True).transform(durable)
    tried = running_aggregate(both, ["id"], "seq", "_edit", "last_edit", "max", inclusive=False, width=width)

    since = F.coalesce("created_at", F.lit(_NEVER))
    digest = F.greatest(
        F.struct(since.alias("seq"), F.col("password_digest").alias("digest")),
        *[F.when(F.col(c)["seq"] > since, F.col(c)) for c in ("last_reset", "last_edit")],
    )["digest"]
    verified = (F.col("status") == 1) | (F.col("verified_at") > since)
    return tried.filter((digest == F.col("given")) & verified).groupBy("seq").agg(F.min("id").alias("user_id"))


def settle_account_requests(users: DataFrame, requests: DataFrame, width: int) -> tuple[DataFrame, DataFrame]:
    """(answers, accounts): one answer per request, and the accounts after all of them.

    ``requests`` holds each request of a known op once. ``user_id`` names the
    account that a successful request created, found or changed.
    """
    requests = requests.withColumn("_token", usable_token("token")).withColumn("_address", email_key("email")).transform(durable)
    of = {op: requests.filter(F.col("op") == op) for op in ("signup", "signin", "verify", "forgot", "reset", "profile", "logout")}
    after, signups = A.replay_account_log(users, of["signup"], of["verify"], of["reset"], of["profile"])
    created = A.created_accounts(signups).withColumn("created_at", F.col("id"))
    accounts = users.select(*A.USER_COLUMNS).unionByName(created, allowMissingColumns=True)
    accounts = accounts.select(
        "id", "created_at", "password_digest", "status", usable_token("token").alias("_token"), email_key("email").alias("_address")
    ).transform(durable)

    def answers(df: DataFrame, outcome: Column, user: Column, success: str) -> DataFrame:
        return df.withColumn("outcome", outcome).withColumn("user_id", F.when(F.col("outcome") == success, user)).select(*ANSWER)

    owner = F.col("owner")
    found = lambda yes, no: F.when(owner.isNotNull(), yes).otherwise(no)
    mismatch = ~F.coalesce(F.col("password_digest") == F.col("confirm_digest"), F.lit(False))
    accepted = _signed_in(of["signin"], accounts, requests, width).withColumnRenamed("user_id", "owner")
    holders = accounts.select(F.col("id").alias("user_id"), "created_at", F.lit(True).alias("_known"))
    edits = A.judge_profile_edits(of["profile"], holders.select(F.col("user_id").alias("id")))
    edits = edits.withColumnRenamed("outcome", "_outcome").drop("_known").join(holders, "user_id", "left")
    too_early = (F.col("_outcome") == "updated") & ~_existed()
    parts = [
        answers(signups, F.col("outcome"), F.col("seq"), "created"),
        answers(of["signin"].join(accepted, "seq", "left"), found("accepted", "refused"), owner, "accepted"),
        answers(_with_owner(of["verify"], accounts, "_token"), found("verified", "unknown_token"), owner, "verified"),
        answers(_with_owner(of["forgot"], accounts, "_address"), found("found", "not_found"), owner, "found"),
        answers(
            _with_owner(of["reset"], accounts, "_token"),
            F.when(mismatch, "password_mismatch").otherwise(found("updated", "unknown_token")), owner, "updated",
        ),
        answers(edits, F.when(too_early, "unknown_user").otherwise(F.col("_outcome")), F.col("user_id"), "updated"),
        answers(of["logout"], F.lit("signed_out"), F.lit(None).cast("long"), ""),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out, after


def identity_changes(answers: DataFrame) -> DataFrame:
    """The answers that set or clear the account a session is signed in to."""
    return answers.filter((F.col("outcome") == "accepted") | F.col("op").isin("verify", "logout"))
