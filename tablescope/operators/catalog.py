"""Dataset catalog, grants, users and sessions: bulk changes, entitlements and audits.

The catalog is an ordinary table; changes arrive as a table of requests. All
operators are pure functions from input tables to a new table, written as
joins, windows and aggregations so they run on a cluster however long the
request queue or the session log grows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablescope.functions.columns import col_ref
from tablescope.functions.running import with_latest

CATALOG_COLUMNS = [
    "id", "name", "filename", "file_size_mb", "rows", "columns", "upload_date", "uploaded_by", "description", "tags",
    "is_public", "access_level",
]
UPDATABLE = ["name", "description", "is_public", "access_level", "tags"]
FIXED = ["filename", "file_size_mb", "rows", "columns", "upload_date", "uploaded_by"]

# Grant levels, lowest first.
GRANT_LEVELS = ["read", "write", "admin"]


# --- generic bulk changes -------------------------------------------------------


def upsert_rows(base: DataFrame, new: DataFrame, keys: list[list[str]], order: list[str] | None = None) -> DataFrame:
    """Insert ``new`` rows, each replacing every earlier row that collides with it on any unique key.

    ``keys`` lists the unique keys, each a list of columns (e.g. ``[["id"], ["name"]]``); a key with a NULL collides
    with nothing. New rows may collide with each other: they count as inserted in the order of the columns ``order``,
    then of all columns, so the last one of each key stays. Base rows go by anti-joins, so the base table is never
    collected.
    """
    fresh = new.dropDuplicates()
    later = [F.col(c).desc() for c in [*(order or []), *new.columns]]
    kept, lasting = base, F.lit(True)
    for i, key in enumerate(keys):
        kept = kept.join(new.select(*key).dropna(how="any").distinct(), on=key, how="left_anti")
        fresh = fresh.withColumn(f"__newer{i}", F.row_number().over(Window.partitionBy(*key).orderBy(*later)) - 1)
        has_null = F.array_contains(F.array(*[F.col(k).isNull() for k in key]), True)
        lasting = lasting & (has_null | (F.col(f"__newer{i}") == 0))
    return kept.select(*base.columns).unionByName(fresh.where(lasting).select(*[c for c in base.columns if c in new.columns]), allowMissingColumns=True)


def delete_rows(base: DataFrame, requests: DataFrame, key: str, owner: str | None = None, requester: str | None = None) -> DataFrame:
    """Delete rows named by ``requests``; with ``owner``/``requester`` only the owner's requests count."""
    if owner is None:
        return base.join(requests.select(key).distinct(), key, "left_anti").select(*base.columns)
    allowed = requests.select(key, F.col(requester).alias("__by")).distinct()
    doomed = base.join(allowed, (base[key] == allowed[key]) & (base[owner] == allowed["__by"]), "left_semi")
    return base.join(doomed.select(key), key, "left_anti").select(*base.columns)


def update_rows(
    base: DataFrame,
    updates: DataFrame,
    key: str,
    fields: list[str],
    order: list[str] | None = None,
    owner: str | None = None,
    requester: str | None = None,
) -> DataFrame:
    """Replace ``fields`` of keyed rows by the latest update of each that is not NULL.

    Updates of one key apply in the order of the columns ``order``, then of their values. With ``owner`` (a column of
    ``base``) and ``requester`` (one of ``updates``), only the owner's updates count.
    """
    by = [key] if owner is None else [key, requester]

    def latest(f: str) -> Column:
        at = F.struct(*[F.col(c) for c in [*(order or []), f]])
        return F.max_by(F.col(f), F.when(F.col(f).isNotNull(), at)).alias(f"__new_{f}")

    u = updates.groupBy(*[F.col(c).alias(f"__by_{i}") for i, c in enumerate(by)]).agg(*[latest(f) for f in fields])
    match = F.col(key) == F.col("__by_0")
    if owner is not None:
        match = match & (F.col(owner) == F.col("__by_1"))
    j = base.join(u, match, "left")
    return j.select(*[F.coalesce(F.col(f"__new_{c}"), F.col(c)).alias(c) if c in fields else F.col(c) for c in base.columns])


# --- applying the catalog change queue -----------------------------------------------


def _events(datasets: DataFrame, changes: DataFrame) -> DataFrame:
    """Base rows and requests as one event table ordered per id by ``seq``."""
    base = datasets.select(
        F.col("id"),
        F.struct(F.lit(0).alias("o"), F.lit(None).cast("timestamp_ntz").alias("t"), F.lit(None).cast("long").alias("c")).alias("seq"),
        F.lit("base").alias("kind"),
        F.col("uploaded_by").alias("requested_by"),
        *[F.col(c) for c in CATALOG_COLUMNS if c != "id"],
    )
    req = changes.dropDuplicates(["change_id"]).select(
        F.col("dataset_id").alias("id"),
        F.struct(F.lit(1).alias("o"), F.col("requested_at").cast("timestamp_ntz").alias("t"), F.col("change_id").cast("long").alias("c")).alias("seq"),
        F.col("action").alias("kind"),
        F.col("requested_by"),
        F.col("name"),
        F.col("filename"),
        F.col("file_size_mb"),
        F.col("rows"),
        F.lit(None).cast("int").alias("columns"),
        F.col("requested_at").cast("timestamp_ntz").alias("upload_date"),
        F.col("requested_by").alias("uploaded_by"),
        F.col("description"),
        F.col("tags"),
        F.col("is_public"),
        F.col("access_level"),
    )
    return base.unionByName(req)


def _replay(events: DataFrame, removals: DataFrame | None = None) -> DataFrame:
    """Per-id replay of the event log, given the removals of rows by other ids' inserts.

    A segment starts at the base row or an insert and belongs to its owner. It
    ends at the owner's first delete or at a removal. Updates inside a live
    segment from its owner replace the non-null fields they carry.
    """
    ev = events
    if removals is not None:
        ev = ev.unionByName(removals.select("id", "seq", F.lit("removed").alias("kind")), allowMissingColumns=True)
    w_id = Window.partitionBy("id").orderBy("seq")
    is_start = F.col("kind").isin("base", "insert")
    ev = ev.withColumn("segment", F.sum(is_start.cast("int")).over(w_id.rowsBetween(Window.unboundedPreceding, 0)))
    w_seg = Window.partitionBy("id", "segment")
    w_seg_run = Window.partitionBy("id", "segment").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    ev = ev.withColumn("owner", F.first(F.when(is_start, F.col("uploaded_by")), ignorenulls=True).over(w_seg))
    ender = (F.col("segment") > 0) & (
        ((F.col("kind") == "delete") & (F.col("requested_by") == F.col("owner"))) | (F.col("kind") == "removed")
    )
    ev = ev.withColumn("end", F.min(F.when(ender, F.col("seq"))).over(w_seg))
    live = (F.col("segment") > 0) & (F.col("end").isNull() | (F.col("seq") < F.col("end")))
    accepted_update = (F.col("kind") == "update") & live & (F.col("requested_by") == F.col("owner"))
    applies = is_start | accepted_update
    ev = ev.withColumn("live", live).withColumn("accepted", applies | (ender & (F.col("seq") == F.col("end"))))
    for f in UPDATABLE:
        ev = ev.withColumn(f"cur_{f}", F.last(F.when(applies, F.col(f)), ignorenulls=True).over(w_seg_run))
    fixed = F.first(F.when(is_start, F.struct(*[F.col(f) for f in FIXED])), ignorenulls=True).over(w_seg)
    ev = ev.withColumn("cur_fixed", fixed)
    return ev.withColumn("next_seq", F.lead("seq").over(w_id))


def _collisions(replayed: DataFrame) -> DataFrame:
    """Rows that an insert of another id removed by taking their name while they were live.

    A state of a row lasts from one event of its id to the next. Only the next insert of the state's name can end it,
    so each state looks up that one: at most one removal per event, however many inserts share a name.
    """
    insert = F.when(F.col("kind") == "insert", F.struct("id", "seq"))
    # Newest first, so that the frame holds the later events and grows by one row at a time.
    later = Window.partitionBy("cur_name").orderBy(F.col("seq").desc()).rowsBetween(Window.unboundedPreceding, -1)
    states = replayed.where(F.col("cur_name").isNotNull()).select(
        "id", "live", "next_seq", "end", F.last(insert, ignorenulls=True).over(later).alias("taker")
    )
    at = F.col("taker.seq")
    return states.where(
        F.col("live")
        & (F.col("taker.id") != F.col("id"))
        & (F.col("next_seq").isNull() | (at < F.col("next_seq")))
        & (F.col("end").isNull() | (at < F.col("end")))
    ).select("id", at.alias("seq"))


def apply_catalog_changes(datasets: DataFrame, changes: DataFrame) -> dict[str, DataFrame]:
    """Apply the change queue to the catalog; returns ``catalog`` and ``refused`` requests.

    Requests are applied in ``requested_at`` then ``change_id`` order, repeated
    deliveries once. insert: add the row (owner and upload time from the
    request), removing any row with the same id or name; update: the owner's
    non-null name, description, visibility, access level and tags; delete: the
    owner's request removes the row; anything else does nothing.

    Name collisions link ids, yet two replays settle them. An insert always
    succeeds, whatever happened before, and starts a new stretch of its id. Up to
    the first removal in a stretch, a replay that knows no removals is right, so
    it finds that first removal; any it finds later in the stretch change nothing.
    The second replay applies them.
    """
    events = _events(datasets, changes)
    replayed = _replay(events, _collisions(_replay(events)))
    last = replayed.withColumn("__rk", F.row_number().over(Window.partitionBy("id").orderBy(F.col("seq").desc())))
    final = last.where((F.col("__rk") == 1) & (F.col("segment") > 0) & F.col("end").isNull())
    catalog = final.select(
        "id",
        F.col("cur_name").alias("name"),
        *[F.col("cur_fixed")[f].alias(f) for f in ["filename", "file_size_mb", "rows", "columns", "upload_date", "uploaded_by"]],
        F.col("cur_description").alias("description"),
        F.col("cur_tags").alias("tags"),
        F.col("cur_is_public").alias("is_public"),
        F.col("cur_access_level").alias("access_level"),
    )
    refused = replayed.where(F.col("seq.o") == 1).where(~F.col("accepted") & (F.col("kind") != "removed")).select(
        F.col("seq.c").alias("change_id"), "kind", F.col("id").alias("dataset_id"), "requested_by",
        F.when(~F.col("kind").isin("insert", "update", "delete"), F.lit("unknown action"))
        .when(~F.col("live"), F.lit("no such dataset"))
        .otherwise(F.lit("requester is not the owner")).alias("reason"),
    )
    return {"catalog": catalog, "refused": refused}


def fold_grants(grants: DataFrame) -> DataFrame:
    """One grant per (dataset_id, user_email): the latest, ties to the highest level.

    ``max_by`` over a (date, level, grantor) key is combined map-side, so a hot
    dataset's grants are never gathered in one task.
    """
    level = F.array_position(F.array(*[F.lit(x) for x in GRANT_LEVELS]), F.col("access_level"))
    key = F.struct(F.col("granted_date"), level, F.col("granted_by"), F.col("access_level"))
    best = grants.groupBy("dataset_id", "user_email").agg(
        F.max_by(F.struct("access_level", "granted_by", "granted_date"), key).alias("g")
    )
    return best.select("dataset_id", "user_email", "g.access_level", "g.granted_by", "g.granted_date")


def grants_after_changes(grants: DataFrame, catalog: DataFrame) -> DataFrame:
    """Grants of datasets still in the catalog, duplicates folded."""
    live = grants.join(catalog.select(F.col("id").alias("dataset_id")), "dataset_id", "left_semi")
    return fold_grants(live)


# --- entitlements and audits --------------------------------------------------------


def entitlements(users: DataFrame, datasets: DataFrame, grants: DataFrame, slots: int = 256) -> DataFrame:
    """Every (user, dataset) the user may see, with how: owner, grant or public.

    Every user sees every public dataset, so that part of the answer is the
    product of users and public datasets. Its rows are final as they are formed
    and never moved: datasets are dealt over ``slots``, and a user meets those of
    a slot with the grants of that slot at hand. Other datasets are reached from
    their owner and their grants.
    """
    u = users.select(F.col("email").alias("user_email")).distinct()
    is_public = F.coalesce(F.col("is_public"), F.lit(False))
    d = datasets.select(F.col("id").alias("dataset_id"), "uploaded_by", is_public.alias("is_public"), "upload_date")
    g = grants.select("dataset_id", "user_email").distinct()
    owns = F.col("uploaded_by") == F.col("user_email")
    slot = F.pmod(F.hash("dataset_id"), F.lit(slots)).alias("slot")
    granted = g.groupBy("user_email", slot).agg(F.collect_list("dataset_id").alias("granted"))
    met = u.select("user_email", F.explode(F.sequence(F.lit(0), F.lit(slots - 1))).alias("slot")).join(granted, ["user_email", "slot"], "left")
    # Merged in order of slots, so that the product is formed in many tasks even where one side is small.
    public = met.join(d.where("is_public").withColumn("slot", slot).hint("merge"), "slot").withColumn(
        "via", F.when(owns, "owner").when(F.array_contains("granted", F.col("dataset_id")), "grant").otherwise("public")
    )
    private = d.where(~F.col("is_public"))
    owned = private.join(u, owns).withColumn("via", F.lit("owner"))
    shared = private.join(g, "dataset_id").where(~F.coalesce(owns, F.lit(False))).join(u, "user_email", "left_semi").withColumn(
        "via", F.lit("grant")
    )
    columns = ["user_email", "dataset_id", "via", "upload_date"]
    return public.select(*columns).unionByName(owned.select(*columns)).unionByName(shared.select(*columns))


def audit_dataset_use(sessions: DataFrame, datasets: DataFrame, grants: DataFrame) -> DataFrame:
    """One row per dataset use in a session: was the session's user allowed to see it?"""
    uses = sessions.select("session_id", "user_email", F.posexplode("datasets_used").alias("pos", "dataset_id")).select(
        "session_id", (F.col("pos") + 1).cast("int").alias("position"), "user_email", "dataset_id"
    )
    d = datasets.select(
        F.col("id").alias("dataset_id"), F.lit(True).alias("__exists"), F.col("is_public").alias("__public"),
        F.col("uploaded_by").alias("__owner"),
    )
    g = grants.select("dataset_id", "user_email").distinct().withColumn("__granted", F.lit(True))
    j = uses.join(d, "dataset_id", "left").join(g, ["dataset_id", "user_email"], "left")
    # A dataset absent from the catalog is never allowed.
    allowed = F.coalesce(F.col("__exists"), F.lit(False)) & (
        F.coalesce(F.col("__public"), F.lit(False))
        | F.coalesce(F.col("__owner") == F.col("user_email"), F.lit(False))
        | F.coalesce(F.col("__granted"), F.lit(False))
    )
    return j.select("session_id", "position", "user_email", "dataset_id", allowed.alias("allowed"))


def _catalog_states(datasets: DataFrame, changes: DataFrame) -> DataFrame:
    """What the catalog says of each dataset from each change on: (dataset_id, at, seq, listed, public, owner, uploaded, cleared).

    The first state of a dataset has the earliest time there is. ``cleared`` is when a delete last took effect.
    """
    events = _events(datasets, changes)
    replayed = _replay(events, _collisions(_replay(events)))
    up_to = Window.partitionBy("id").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    deleted = (F.col("kind") == "delete") & F.col("accepted")
    return replayed.select(
        F.col("id").alias("dataset_id"), F.coalesce("seq.t", F.lit("0001-01-01").cast("timestamp_ntz")).alias("at"), "seq",
        F.col("live").alias("listed"), F.col("cur_is_public").alias("public"), F.col("cur_fixed.uploaded_by").alias("owner"),
        F.col("cur_fixed.upload_date").cast("timestamp_ntz").alias("uploaded"), F.max(F.when(deleted, F.col("seq.t"))).over(up_to).alias("cleared"),
    )


def audit_use_at_its_time(sessions: DataFrame, datasets: DataFrame, changes: DataFrame, grants: DataFrame) -> DataFrame:
    """One row per dataset use in a session: did the catalog and the grants of that moment allow it, and how?

    Each use looks up the state its dataset was in, and the latest grant to its user. A delete that took effect ends
    the dataset's grants up to then, so an older grant counts for nothing. Later changes don't alter a row.
    """
    uses = sessions.select(
        "session_id", "user_email", F.col("created_date").cast("timestamp_ntz").alias("used_at"), F.posexplode("datasets_used").alias("pos", "dataset_id")
    )
    given = grants.select("dataset_id", "user_email", F.col("granted_date").cast("timestamp_ntz").alias("granted"))
    found = with_latest(uses, _catalog_states(datasets, changes), ["dataset_id"], "used_at", "at", ["seq"], name="state")
    found = with_latest(found, given, ["dataset_id", "user_email"], "used_at", "granted", name="grant")
    listed = F.col("state.listed") & (F.col("state.uploaded") <= F.col("used_at"))
    granted = F.col("grant.granted") > F.coalesce("state.cleared", F.lit("0001-01-01").cast("timestamp_ntz"))
    via = F.when(
        listed,
        F.when(F.col("state.owner") == F.col("user_email"), "owner").when(granted, "grant").when(F.col("state.public"), "public"),
    )
    return found.select(
        "session_id", (F.col("pos") + 1).cast("int").alias("position"), "user_email", "dataset_id", "used_at",
        via.isNotNull().alias("allowed"), via.alias("via"),
    )


def table_diff(before: DataFrame, after: DataFrame, key: str = "id", buckets: int = 65536) -> DataFrame:
    """Rows that differ between two versions of a table: (``key``, change, changed_columns).

    ``change`` is added, removed or changed. Two nulls are equal, and so are two NaN; all else compares exactly. Keys
    are unique.

    Keys are dealt into buckets, and each bucket of either version is summed up in one figure. Only rows of buckets
    that differ are shuffled and compared, so a few changes in a large table cost little more than reading it.
    """
    columns = [c for c in before.columns if c != key]
    bucket = F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int").alias("bucket")

    def sums(df: DataFrame, sign: int) -> DataFrame:
        whole = F.xxhash64(key, *columns, *[F.col(c).isNull() for c in columns]).cast("decimal(38,0)")
        return df.groupBy(bucket).agg((F.sum(whole) * sign).alias("total"), (F.count(F.lit(1)) * sign).alias("n"))

    sides = sums(before, 1).unionByName(sums(after, -1)).groupBy("bucket").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
    # At most ``buckets`` numbers.
    differing = F.broadcast(sides.where("total <> 0 or n <> 0").select("bucket"))

    def rows(df: DataFrame, name: str) -> DataFrame:
        return df.select("*", bucket).join(differing, "bucket", "left_semi").select(key, F.struct(*columns).alias(name))

    both = rows(before, "old").join(rows(after, "new"), key, "full_outer")
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    names = F.array_compact(F.array(*[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in columns]))
    changed = F.when(change == "changed", names).otherwise(F.array().cast("array<string>")).alias("changed_columns")
    return both.select(key, change.alias("change"), changed).where((F.col("change") != "changed") | (F.size("changed_columns") > 0))


def active_sessions(sessions: DataFrame, users: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Active sign-in sessions of active users, with the user's name and role.

    With ``as_of``, sessions that expired by then are left out as well.
    """
    s = sessions.where(F.col("is_active") == F.lit(True))
    if as_of is not None:
        s = s.where(F.col("expires_date") > as_of)
    u = users.where(F.col("is_active") == F.lit(True)).select(F.col("email").alias("user_email"), "full_name", "role")
    return s.join(u, "user_email").select("session_id", "user_email", "created_date", "expires_date", "full_name", "role")


def apply_retention(df: DataFrame, ts: str, as_of: Column, days: int = 30) -> DataFrame:
    """Keep rows with ``ts`` at or after ``as_of`` minus ``days`` days, or with no ``ts``."""
    cutoff = as_of - F.make_dt_interval(F.lit(days))
    return df.where(col_ref(ts).isNull() | (col_ref(ts) >= cutoff))


def account_stats(users: DataFrame, datasets: DataFrame, grants: DataFrame) -> DataFrame:
    """Per account: role, activity, datasets owned and distinct datasets shared with it."""
    owned = datasets.groupBy(F.col("uploaded_by").alias("email")).agg(F.count(F.lit(1)).alias("owned"))
    d = datasets.select(F.col("id").alias("dataset_id"), F.col("uploaded_by").alias("__owner"))
    g = grants.select("dataset_id", F.col("user_email").alias("email")).distinct().join(d, "dataset_id")
    shared = g.where(F.col("__owner") != F.col("email")).groupBy("email").agg(F.count(F.lit(1)).alias("shared"))
    return users.select("email", "role", "is_active").join(owned, "email", "left").join(shared, "email", "left").select(
        "email", "role", "is_active", F.coalesce("owned", F.lit(0)).cast("long").alias("owned"),
        F.coalesce("shared", F.lit(0)).cast("long").alias("shared"),
    )


def dataset_usage(datasets: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per catalogued dataset: sessions that used it, their distinct users and the latest use (NULL if never used)."""
    at = F.coalesce("last_accessed", "created_date").cast("timestamp_ntz")
    uses = sessions.select("user_email", at.alias("at"), F.explode(F.array_distinct("datasets_used")).alias("dataset_id"))
    # One row per user first, so that a dataset everyone uses is combined before it meets in one task.
    per_user = uses.groupBy("dataset_id", "user_email").agg(F.count(F.lit(1)).alias("sessions"), F.max("at").alias("at"))
    used = per_user.groupBy("dataset_id").agg(
        F.sum("sessions").alias("sessions"), F.count("user_email").alias("users"), F.max("at").alias("last_used")
    )
    return datasets.select(F.col("id").alias("dataset_id"), "name", "uploaded_by").join(used, "dataset_id", "left").select(
        "dataset_id", "name", "uploaded_by", F.coalesce("sessions", F.lit(0)).cast("long").alias("sessions"),
        F.coalesce("users", F.lit(0)).cast("long").alias("users"), "last_used",
    )


def service_totals(users: DataFrame, datasets: DataFrame) -> DataFrame:
    """One row for administrators: accounts (all, active, admins), and datasets with their rows, columns and size."""
    accounts = users.agg(
        F.count(F.lit(1)).alias("total_users"), F.count_if("is_active").alias("active_users"),
        F.count_if(F.col("role") == "admin").alias("admin_users"),
    )
    stored = datasets.agg(
        F.count(F.lit(1)).alias("total_datasets"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(f"total_{c}") for c in ("rows", "columns")],
        F.coalesce(F.sum("file_size_mb"), F.lit(0.0)).cast("double").alias("total_size_mb"),
    )
    return accounts.crossJoin(stored)
