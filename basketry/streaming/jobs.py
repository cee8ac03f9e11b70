"""Streaming jobs over the request logs, each ending equal to its batch job.

The logs are read as file streams with their declared schemas, in stored
order, where rows may arrive late or twice. Copies are dropped by a
streaming ``dropDuplicates`` on the request (or event) key, which is exact
under any arrival order; its state holds one key per request, hash-partitioned
by ``seq`` (use the RocksDB state store on a cluster). Every query runs under a checkpoint, so
a restart resumes without loss or double counting.

Jobs whose answer for a session can change when an older event arrives
late (live carts, checkout judgments) keep the events in a table: each
micro-batch appends its new events as one committed version and re-derives
the sessions it touched from their whole history with the batch operators.
Writes are keyed by the batch id, so a replayed batch rewrites nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from basketry import schemas
from basketry.functions import email_key, hour_start
from basketry.operators import accounts as A
from basketry.operators.cart_events import EVENT_COLUMNS, decode_cart_requests, distinct_events
from basketry.operators.carts import replay_carts
from basketry.operators.checkouts import audit_checkouts
from basketry.session import new_run_folder
from basketry.sources import read_products, read_users, table_path
from basketry.sources.versions import committed_versions, subfolders, write_version

_BATCH = "_batch"

#: Bytes of log files that one micro-batch of any stream takes; None: all that have
#: arrived. Every micro-batch commits all state stores and reads the history of the
#: sessions it touches, so a long log in many micro-batches costs its length squared.
BATCH_BYTES: int | None = None

#: The same for streams that forget requests as time passes. They do so between
#: micro-batches, so these bound the requests held at once.
FORGETFUL_BATCH_BYTES = 512 * 1024 * 1024


# -- sources ------------------------------------------------------------------
def read_log_stream(spark: SparkSession, path: str, schema, batch_bytes: int | None = None) -> DataFrame:
    """A request log read as a stream of files, oldest first.

    A micro-batch takes files up to ``batch_bytes`` and ``BATCH_BYTES``, where
    they are set, and at least one.

    ``path`` is a folder of Parquet files or a single file. A file stream
    source lists folders, so a single file is named through a glob that
    matches only that file.
    """
    reader = spark.readStream.schema(schema).option("latestFirst", False)
    limits = [n for n in (batch_bytes, BATCH_BYTES) if n]
    if limits:
        reader = reader.option("maxBytesPerTrigger", min(limits))
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.isFile(hpath):
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)


def shop_stream(spark: SparkSession, root: str, batch_bytes: int | None = None) -> DataFrame:
    return read_log_stream(spark, table_path(root, "shop_requests"), schemas.SHOP_REQUESTS, batch_bytes)


def account_stream(spark: SparkSession, root: str, batch_bytes: int | None = None) -> DataFrame:
    return read_log_stream(spark, table_path(root, "account_requests"), schemas.ACCOUNT_REQUESTS, batch_bytes)


def cart_event_stream(shop: DataFrame, account: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Copy-free cart events decoded from the two log streams."""
    cart = shop.filter(F.col("query").getItem("page") == F.lit("cart"))
    logouts = account.filter(F.col("op") == F.lit("logout"))
    return distinct_events(decode_cart_requests(cart, logouts, keep))


def run_until_caught_up(writer, checkpoint: str) -> None:
    """Process everything available now, then stop; resumable from ``checkpoint``."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# -- versioned micro-batch outputs ---------------------------------------------
def _write_batch(df: DataFrame, table_dir: str, batch_id: int, partition_by: tuple[str, ...] = ()) -> str:
    """Commit a micro-batch's rows once; a replayed batch id is skipped."""
    versions = committed_versions(df.sparkSession, table_dir)
    if batch_id in versions:
        return versions[batch_id]
    return write_version(df, table_dir, batch_id, partition_by)[1]


def read_batches(spark: SparkSession, table_dir: str, schema=None) -> DataFrame:
    """All committed micro-batch versions of a table, with their batch id.

    One read over all committed folders (not a union per batch), so the plan
    stays small however many micro-batches have run; the batch id comes from
    each file's version folder.
    """
    versions = committed_versions(spark, table_dir)
    if not versions:
        if schema is None:
            raise FileNotFoundError(table_dir)
        return spark.createDataFrame([], schema).withColumn(_BATCH, F.lit(None).cast(LongType()))
    batch = F.regexp_extract(F.input_file_name(), r"/v(\d{6,})/attempt-", 1).cast(LongType())
    return spark.read.parquet(*[versions[n] for n in sorted(versions)]).withColumn(_BATCH, batch)


def latest_rows(snapshots: DataFrame, key: list[str]) -> DataFrame:
    """For each key, the row written by the latest micro-batch."""
    cols = [c for c in snapshots.columns if c not in key and c != _BATCH]
    latest = snapshots.groupBy(*key).agg(F.max(F.struct(_BATCH, *cols)).alias("_r"))
    return latest.select(*key, *[F.col(f"_r.{c}").alias(c) for c in cols])


# -- append-only streams ---------------------------------------------------------
def stream_decode_cart_requests(spark: SparkSession, root: str, run_folder: str | None = None) -> DataFrame:
    """Append decoded cart events to a table, each event exactly once."""
    run = run_folder or new_run_folder(spark, "stream-cart-events")
    events = cart_event_stream(shop_stream(spark, root), account_stream(spark, root))
    sink = f"{run}/cart_events"
    run_until_caught_up(events.writeStream.format("parquet").option("path", sink).outputMode("append"), f"{run}/_checkpoint")
    return spark.read.parquet(sink).select(*EVENT_COLUMNS)


def stream_signin_audit(spark: SparkSession, root: str, run_folder: str | None = None) -> DataFrame:
    """Append one judgment per sign-in attempt, judged against the static users."""
    run = run_folder or new_run_folder(spark, "stream-signins")
    signins = account_stream(spark, root).filter(F.col("op") == F.lit("signin")).dropDuplicates(["seq"])
    judged = A.judge_signins(signins, read_users(spark, root)).select("session_id", "seq", "ts", "user_id", "accepted")
    sink = f"{run}/signin_audit"
    run_until_caught_up(judged.writeStream.format("parquet").option("path", sink).outputMode("append"), f"{run}/_checkpoint")
    return spark.read.parquet(sink)


# -- keyed aggregates --------------------------------------------------------------
def stream_session_identities(spark: SparkSession, root: str, run_folder: str | None = None) -> DataFrame:
    """Each session's signed-in account, kept by a streaming max-by-seq."""
    run = run_folder or new_run_folder(spark, "stream-identities")
    users = read_users(spark, root)
    acct = account_stream(spark, root)
    events = A.identity_events(
        A.judge_signins(acct.filter(F.col("op") == "signin"), users),
        A.judge_verifications(acct.filter(F.col("op") == "verify"), users),
        acct.filter(F.col("op") == "logout"),
    )
    current = A.session_identities(events)
    out = f"{run}/identities"

    def publish(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, out, batch_id)

    run_until_caught_up(current.writeStream.outputMode("update").foreachBatch(publish), f"{run}/_checkpoint")
    return latest_rows(read_batches(spark, out, schemas.SESSION_IDENTITIES), ["session_id"])


HOURLY_ACTIVITY_SCHEMA = "window_start timestamp, op string, events bigint"


def stream_hourly_cart_activity(spark: SparkSession, root: str, run_folder: str | None = None) -> DataFrame:
    """Hourly cart events by kind; a row counts only if it arrived within an
    hour of its window's end (``received_at <= window_start + 2 hours``)."""
    run = run_folder or new_run_folder(spark, "stream-hourly")
    events = cart_event_stream(shop_stream(spark, root), account_stream(spark, root), keep=("received_at",))
    counted = (
        events.withColumn("window_start", hour_start("ts"))
        .filter(F.col("received_at") <= F.col("window_start") + F.expr("INTERVAL 2 HOURS"))
        .groupBy("window_start", "op")
        .agg(F.count("*").alias("events"))
    )
    out = f"{run}/hourly"

    def publish(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, out, batch_id)

    run_until_caught_up(counted.writeStream.outputMode("update").foreachBatch(publish), f"{run}/_checkpoint")
    return latest_rows(read_batches(spark, out, HOURLY_ACTIVITY_SCHEMA), ["window_start", "op"])


SIGNIN_BURSTS_SCHEMA = "session_id long, window_start timestamp, address string, refused long"


def refused_by_window(signins: DataFrame, users: DataFrame) -> DataFrame:
    """(session_id, window_start, address, refused) of the refused sign-ins in a stream, by sliding hours.

    An hour begins every ten minutes. A sign-in counts in it if it arrives at
    most an hour after its end. In a log stored as it arrives, a sign-in that
    still counts is at most two hours behind, so after three hours neither
    its copies nor its windows need to be kept.
    """
    once = signins.withWatermark("ts", "3 hours").dropDuplicates(["seq", "ts"])
    verified = users.filter("status = 1").select(email_key("email").alias("address"), "password_digest", F.lit(True).alias("_accepted")).distinct()
    tried = once.withColumn("address", email_key("email")).join(verified, ["address", "password_digest"], "left").filter("_accepted is null")
    hours = tried.withColumn("hour", F.window("ts", "1 hour", "10 minutes"))
    counted = hours.filter(F.col("received_at") <= F.col("hour.end") + F.expr("INTERVAL 1 HOUR"))
    counts = counted.groupBy("hour", "session_id", "address").agg(F.count("*").alias("refused"))
    return counts.select("session_id", F.col("hour.start").alias("window_start"), "address", "refused")


def stream_signin_bursts(spark: SparkSession, root: str, run_folder: str | None = None, min_refused: int = 5) -> DataFrame:
    """Sessions with many refused sign-ins within an hour, as in password guessing.

    The stream counts by address, so that a session that tries very many of
    them is spread over tasks; the report adds these counts up.
    """
    run = run_folder or new_run_folder(spark, "stream-signin-bursts")
    signins = account_stream(spark, root, FORGETFUL_BATCH_BYTES).filter(F.col("op") == "signin")
    out = f"{run}/refused"

    def publish(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, out, batch_id)

    counts = refused_by_window(signins, read_users(spark, root))
    run_until_caught_up(counts.writeStream.outputMode("update").foreachBatch(publish), f"{run}/_checkpoint")
    refused = latest_rows(read_batches(spark, out, SIGNIN_BURSTS_SCHEMA), ["session_id", "window_start", "address"])
    return refused.groupBy("session_id", "window_start").agg(F.sum("refused").alias("refused"), F.count("address").alias("emails")).filter(
        F.col("refused") >= min_refused
    )


# -- re-derived sessions -------------------------------------------------------------
# Stored events are laid out by a hash bucket of the session, so re-deriving
# the sessions of one micro-batch reads only the buckets those sessions fall in.
# The count is part of the stored layout: keep it fixed for the life of a
# checkpoint (raise it on a large cluster before the first start).
SESSION_BUCKETS = 16


def session_bucket() -> F.Column:
    return F.pmod(F.xxhash64("session_id"), F.lit(SESSION_BUCKETS)).cast("int")


# Stored micro-batch versions are compacted in tiers. Level 0 holds one
# version per micro-batch; once COMPACT_EVERY versions of a level follow the
# last batch covered by the levels above, they are merged into one version of
# the next level, numbered by the last batch it holds. Each event is rewritten
# once per level, and a history read lists at most COMPACT_EVERY versions per
# level. Nothing is overwritten or deleted, so a rerun repeats the same merge.
COMPACT_EVERY = 32


def _level_dir(events_dir: str, level: int) -> str:
    return events_dir if level == 0 else f"{events_dir}_level{level}"


def _levels(spark: SparkSession, events_dir: str) -> list[dict[int, str]]:
    """Committed versions of every level, level 0 first."""
    levels = [committed_versions(spark, events_dir)]
    while True:
        versions = committed_versions(spark, _level_dir(events_dir, len(levels)))
        if not versions:
            return levels
        levels.append(versions)


def _uncovered(levels: list[dict[int, str]]) -> list[list[int]]:
    """Per level, its version numbers after the last batch any higher level holds."""
    out, covered = [], -1
    for versions in reversed(levels):
        out.append(sorted(n for n in versions if n > covered))
        covered = max([covered, *versions])
    return out[::-1]


def _event_roots(spark: SparkSession, events_dir: str) -> list[str]:
    """The version folders that together hold every stored event exactly once."""
    levels = _levels(spark, events_dir)
    return [levels[k][n] for k, numbers in reversed(list(enumerate(_uncovered(levels)))) for n in numbers]


def _bucket_folders(spark: SparkSession, roots: list[str], wanted: set[str] | None = None) -> list[str]:
    return [f"{root}/{name}" for root in roots for name in subfolders(spark, root) if wanted is None or name in wanted]


def compact_events(spark: SparkSession, events_dir: str, every: int = COMPACT_EVERY) -> None:
    """Merge a level's versions into the next level once ``every`` of them are uncovered."""
    if every < 2:
        raise ValueError("every must be at least 2")
    level = 0
    while True:
        levels = _levels(spark, events_dir)
        if level >= len(levels):
            return
        numbers = _uncovered(levels)[level]
        if len(numbers) < every:
            return
        folders = _bucket_folders(spark, [levels[level][n] for n in numbers])
        if folders:
            merged = (
                spark.read.parquet(*folders)
                .select(*EVENT_COLUMNS)
                .withColumn("bucket", session_bucket())
                .repartition("bucket")
            )
            _write_batch(merged, _level_dir(events_dir, level + 1), max(numbers), ("bucket",))
        level += 1


def _history(spark: SparkSession, events_dir: str, batch_events: DataFrame) -> tuple[DataFrame, DataFrame] | None:
    """The touched sessions of a stored micro-batch and their full event history.

    Only the bucket folders of the touched sessions are read, from the
    compacted tiers and the batches after them, in one scan. None when the
    micro-batch held no events.
    """
    touched = batch_events.select("session_id").distinct()
    # At most SESSION_BUCKETS small integers.
    wanted = {f"bucket={r[0]}" for r in batch_events.select("bucket").distinct().collect()}
    if not wanted:
        return None
    stored = spark.read.parquet(*_bucket_folders(spark, _event_roots(spark, events_dir), wanted))
    stored = stored.select(*EVENT_COLUMNS)
    return touched, stored.join(touched, "session_id", "left_semi")


def cart_snapshots(history: DataFrame, touched: DataFrame, products: DataFrame) -> DataFrame:
    """Live cart rows of the touched sessions from their full event history."""
    carts = replay_carts(history, products)
    priced = carts.join(products.select(F.col("id").alias("product_id"), "price"), "product_id", "left")
    lines = priced.groupBy("session_id").agg(
        F.array_sort(F.collect_list(F.struct("product_id", "quantity"))).alias("_lines"),
        F.sum(F.col("price") * F.col("quantity").cast("decimal(20,0)")).alias("_subtotal"),
    )
    last = history.groupBy("session_id").agg(F.max("seq").alias("last_seq"))
    empty = F.array().cast("array<bigint>")
    return touched.join(last, "session_id").join(lines, "session_id", "left").select(
        "session_id",
        "last_seq",
        F.coalesce(F.transform("_lines", lambda l: l["product_id"]), empty).alias("product_ids"),
        F.coalesce(F.transform("_lines", lambda l: l["quantity"]), empty).alias("quantities"),
        F.coalesce(F.size("_lines"), F.lit(0)).cast(LongType()).alias("n_items"),
        F.coalesce(F.col("_subtotal"), F.lit(0)).cast("decimal(38,2)").alias("subtotal"),
    )


def _rederive(
    spark: SparkSession, root: str, run: str, derive, key: list[str], compact_every: int = COMPACT_EVERY
) -> DataFrame:
    """Run a stream that stores events and re-derives the touched sessions."""
    products = read_products(spark, root)
    events = cart_event_stream(shop_stream(spark, root), account_stream(spark, root))
    events_dir, out = f"{run}/cart_events", f"{run}/derived"

    def publish(batch: DataFrame, batch_id: int) -> None:
        bucketed = batch.withColumn("bucket", session_bucket()).repartition("bucket")
        stored_schema = bucketed.schema
        folder = _write_batch(bucketed, events_dir, batch_id, ("bucket",))
        compact_events(spark, events_dir, compact_every)
        found = _history(spark, events_dir, spark.read.schema(stored_schema).parquet(folder))
        if found is not None:
            touched, history = found
            _write_batch(derive(history, touched, products), out, batch_id)

    run_until_caught_up(events.writeStream.outputMode("append").foreachBatch(publish), f"{run}/_checkpoint")
    if not committed_versions(spark, out):
        # No micro-batch held events: derive from an empty history for the columns.
        empty = spark.createDataFrame([], events.select(*EVENT_COLUMNS).schema)
        nothing = derive(empty, empty.select("session_id"), products).withColumn(_BATCH, F.lit(None).cast(LongType()))
        return latest_rows(nothing, key)
    return latest_rows(read_batches(spark, out), key)


def live_carts(
    spark: SparkSession, root: str, run_folder: str | None = None, compact_every: int = COMPACT_EVERY
) -> DataFrame:
    run = run_folder or new_run_folder(spark, "stream-carts")
    return _rederive(spark, root, run, cart_snapshots, ["session_id"], compact_every)


def stream_carts(
    spark: SparkSession, root: str, run_folder: str | None = None, compact_every: int = COMPACT_EVERY
) -> DataFrame:
    """Every session's live cart, emptied carts included, equal to the replay."""
    live = live_carts(spark, root, run_folder, compact_every)
    return live.select("session_id", "last_seq", "product_ids", "quantities", "n_items")


def stream_cart_subtotals(
    spark: SparkSession, root: str, run_folder: str | None = None, compact_every: int = COMPACT_EVERY
) -> DataFrame:
    """Live cart value per session, priced against the static catalog."""
    return live_carts(spark, root, run_folder, compact_every).select("session_id", "n_items", "subtotal")


def _checkout_snapshots(history: DataFrame, touched: DataFrame, products: DataFrame) -> DataFrame:
    return audit_checkouts(history, products)


def stream_checkout_attempts(
    spark: SparkSession, root: str, run_folder: str | None = None, compact_every: int = COMPACT_EVERY
) -> DataFrame:
    """Checkout judgments kept current as (possibly late) events arrive."""
    run = run_folder or new_run_folder(spark, "stream-checkouts")
    judged = _rederive(spark, root, run, _checkout_snapshots, ["seq"], compact_every)
    return judged.select("session_id", "seq", "ts", "n_items", "accepted")
