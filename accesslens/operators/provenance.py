"""Where logs come from: the sender's blob listing, the share routes, the
storage account listing and the share invitations, as table operations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from accesslens.functions import folder_day, path_account, share_name, share_slug
from accesslens.operators.view import REQUESTS_VIEW_SQL, requests_view

# The sender shares three diagnostic-log containers; each lands in the
# receiver's share under logs/<category>, with the 'resourceId=' prefix of
# the blob names replaced by that folder.
ROUTES = (
    ("insights-logs-storageread", "read"),
    ("insights-logs-storagewrite", "write"),
    ("insights-logs-storagedelete", "delete"),
)
SENDER_PREFIX = "resourceId="


def routes_frame(spark: SparkSession) -> DataFrame:
    """The three fixed routes as a (container_name, category) frame."""
    return spark.createDataFrame(list(ROUTES), "container_name string, category string")


def routed_blobs(manifest: DataFrame) -> DataFrame:
    """Manifest rows of the three log containers under 'resourceId=', all
    columns kept, with their ``category`` and ``receiver_path`` in the
    receiver's share. The route table has three rows, so it is broadcast."""
    routes = F.broadcast(routes_frame(manifest.sparkSession))
    rest = F.expr(f"substring(blob_name, {len(SENDER_PREFIX) + 1})")
    return (
        manifest.where(F.col("blob_name").startswith(SENDER_PREFIX))
        .join(routes, "container_name")
        .withColumn("receiver_path", F.concat(F.lit("logs/"), F.col("category"), rest))
    )


def route_log_objects(manifest: DataFrame) -> DataFrame:
    """Sender log blobs mapped to their paths in the receiver's share."""
    return routed_blobs(manifest).select("account_name", "container_name", "blob_name", "category", "receiver_path")


def reconcile_manifest_with_records(manifest: DataFrame, records: DataFrame) -> DataFrame:
    """Paths listed but without records ('no_records') and paths with records
    but not listed ('not_listed'). Both sides are aggregated per path before
    the full outer join."""
    listed = (
        routed_blobs(manifest)
        .groupBy(F.col("receiver_path").alias("path"))
        .agg(F.sum("content_length").alias("content_length"))
        .withColumn("_listed", F.lit(True))
    )
    present = (
        records.groupBy(F.col("blob_path").alias("path"))
        .agg(F.count(F.lit(1)).alias("records"))
        .withColumn("_present", F.lit(True))
    )
    both = listed.join(present, "path", "full_outer")
    return both.where(F.col("_listed").isNull() | F.col("_present").isNull()).select(
        "path",
        F.when(F.col("_present").isNull(), F.lit("no_records")).otherwise(F.lit("not_listed")).alias("status"),
        F.coalesce(F.col("records"), F.lit(0)).cast("bigint").alias("records"),
        "content_length",
    )


def manifest_category_sizes(manifest: DataFrame) -> DataFrame:
    """Stored request-log volume per sender account, category and day named
    by the blob's y=/m=/d= folders."""
    routed = routed_blobs(manifest)
    day = folder_day("blob_name")
    return (
        routed.withColumn("day", day)
        .where(F.col("day").isNotNull())
        .groupBy("account_name", "category", "day")
        .agg(
            F.count(F.lit(1)).alias("blobs"),
            F.sum("content_length").alias("bytes"),
            F.max("last_modified").cast("timestamp").alias("last_modified"),
        )
    )


def flatten_account_inventory(inventory: DataFrame) -> DataFrame:
    """One row per listed storage account with its listing position and
    whether it is the first listing of its name."""
    flat = inventory.select(
        "ordinal", "subscription_id", F.posexplode("accounts").alias("position", "a")
    ).select(
        "ordinal",
        "subscription_id",
        F.col("position").cast("int").alias("position"),
        "a.name",
        "a.id",
        "a.location",
        "a.kind",
        "a.sku",
    )
    first = F.row_number().over(Window.partitionBy("name").orderBy("ordinal", "position")) == 1
    return flat.withColumn("first_listing", first)


def extract_resource_group(inventory: DataFrame) -> DataFrame:
    """Resource group of each listed account id: the text between the first
    '/resourceGroups/' (case-sensitive) and the next '/'."""
    flat = inventory.select("ordinal", F.posexplode("accounts").alias("position", "a"))
    rg = F.regexp_extract(F.col("a.id"), r"/resourceGroups/([^/]*)", 1)
    return flat.select(
        "ordinal",
        F.col("position").cast("int").alias("position"),
        F.col("a.name").alias("name"),
        F.col("a.id").alias("id"),
        rg.alias("resource_group"),
    )


def account_winners(inventory: DataFrame) -> DataFrame:
    """The listing that wins for each account name: smallest ordinal, then
    smallest position (one row per name)."""
    flat = flatten_account_inventory(inventory).where(F.col("name").isNotNull())
    best = F.min_by(F.struct("subscription_id", "id", "location"), F.struct("ordinal", "position"))
    return flat.groupBy("name").agg(best.alias("w")).select(
        "name",
        F.col("w.subscription_id").alias("subscription_id"),
        F.col("w.id").alias("resource_id"),
        F.col("w.location").alias("location"),
    )


def resolve_storage_account(records: DataFrame, inventory: DataFrame) -> DataFrame:
    """Every account seen in the log paths with its request count and the
    winning listing's subscription, resource id and location (NULL when
    unlisted). Both sides are one row per account name."""
    seen = records.groupBy(path_account("blob_path").alias("account")).agg(F.count(F.lit(1)).alias("requests"))
    winners = account_winners(inventory).withColumnRenamed("name", "account")
    return seen.join(winners, "account", "left").select(
        "account", "requests", "subscription_id", "resource_id", "location"
    )


def unknown_storage_accounts(records: DataFrame, inventory: DataFrame) -> DataFrame:
    """Accounts sending logs that no listing names, with their shares."""
    names = flatten_account_inventory(inventory).select(F.col("name").alias("account")).where(F.col("account").isNotNull()).distinct()
    seen = records.groupBy(path_account("blob_path").alias("account")).agg(
        F.count(F.lit(1)).alias("requests"), F.array_sort(F.collect_set("container")).alias("containers")
    )
    return seen.join(names, "account", "left_anti")


def duplicate_account_names(inventory: DataFrame) -> DataFrame:
    """Names listed more than once, their subscriptions in listing order and
    the subscription that wins the lookup."""
    flat = flatten_account_inventory(inventory).where(F.col("name").isNotNull())
    ordered = F.transform(
        F.array_sort(F.collect_list(F.struct("ordinal", "position", "subscription_id"))),
        lambda s: s["subscription_id"],
    )
    return (
        flat.groupBy("name")
        .agg(F.count(F.lit(1)).alias("listings"), ordered.alias("subscription_ids"))
        .where(F.col("listings") > 1)
        .select("name", "listings", "subscription_ids", F.col("subscription_ids")[0].alias("winner_subscription_id"))
    )


def label_share(invitations: DataFrame, records: DataFrame) -> DataFrame:
    """Container slug and share name a receiver derives from each invitation,
    and whether logs arrived in that container."""
    containers = records.select(F.col("container").alias("sender_slug")).distinct().withColumn("has_logs", F.lit(True))
    labelled = invitations.select(
        "invitation_id", "sender_tenant_name", share_slug("sender_tenant_name").alias("sender_slug")
    )
    return labelled.join(containers, "sender_slug", "left").select(
        "invitation_id",
        "sender_tenant_name",
        "sender_slug",
        share_name("sender_slug").alias("share_name"),
        F.coalesce(F.col("has_logs"), F.lit(False)).alias("has_logs"),
    )


def invitation_for_container(records: DataFrame, invitations: DataFrame) -> DataFrame:
    """For each share container, the invitation it came from: among
    invitations whose slug is the container, the latest sent, ties to the
    smallest id."""
    per_container = records.groupBy("container").agg(F.count(F.lit(1)).alias("requests"))
    inv = invitations.select(
        share_slug("sender_tenant_name").alias("container"),
        "invitation_id",
        "sender_tenant_name",
        F.col("sent_at").cast("timestamp").alias("sent_at"),
    )
    chosen = inv.groupBy("container").agg(
        F.count(F.lit(1)).alias("invitations"),
        F.min_by(
            F.struct("invitation_id", "sender_tenant_name", "sent_at"),
            F.struct((-F.unix_micros("sent_at")).alias("a"), F.col("invitation_id").alias("b")),
        ).alias("c"),
    )
    return per_container.join(chosen, "container", "left").select(
        "container",
        "requests",
        F.coalesce(F.col("invitations"), F.lit(0)).cast("bigint").alias("invitations"),
        F.col("c.invitation_id").alias("invitation_id"),
        F.col("c.sender_tenant_name").alias("sender_tenant_name"),
        F.col("c.sent_at").alias("sent_at"),
    )


def requests_by_location(records: DataFrame, inventory: DataFrame) -> DataFrame:
    """Request volume per account location (winning listing; NULL when the
    account is unlisted), with distinct accounts and caller addresses."""
    # Pre-aggregate to one row per (account, caller) before the join, so the
    # shuffle carries distinct pairs, not requests.
    pairs = (
        requests_view(records)
        .select("account", F.substring_index(F.col("callerIpAddress"), ":", 1).alias("caller"))
        .groupBy("account", "caller")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    winners = account_winners(inventory).select(F.col("name").alias("account"), "location")
    return (
        pairs.join(winners, "account", "left")
        .groupBy("location")
        .agg(
            F.sum("n").alias("requests"),
            F.countDistinct("account").alias("accounts"),
            F.countDistinct("caller").alias("callers"),
        )
    )


# Reference SQL (DuckDB) of the provenance queries.
_ROUTED_SQL = """routed AS (
  SELECT *, 'logs/' || category || substr(blob_name, 12) AS receiver_path FROM (
    SELECT *, CASE container_name WHEN 'insights-logs-storageread' THEN 'read'
                                  WHEN 'insights-logs-storagewrite' THEN 'write'
                                  WHEN 'insights-logs-storagedelete' THEN 'delete' END AS category
    FROM blob_manifest
    WHERE container_name IN ('insights-logs-storageread', 'insights-logs-storagewrite', 'insights-logs-storagedelete')
      AND starts_with(blob_name, 'resourceId=')))"""

_FLAT_SQL = """flat AS (
  SELECT ordinal, subscription_id, CAST(i - 1 AS INTEGER) AS position, accounts[i] AS a
  FROM (SELECT *, generate_subscripts(accounts, 1) AS i FROM account_inventory)),
win AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY a.name ORDER BY ordinal, position) AS rn FROM flat WHERE a.name IS NOT NULL)
  WHERE rn = 1)"""

_SLUG_SQL = r"lower(regexp_replace(regexp_replace({c}, '^[\s\p{{Z}}]+|[\s\p{{Z}}]+$', '', 'g'), '[\s\p{{Z}}]+', '-', 'g'))"

ROUTE_LOG_OBJECTS_SQL = "WITH " + _ROUTED_SQL + """
SELECT account_name, container_name, blob_name, category, receiver_path FROM routed"""

RECONCILE_MANIFEST_WITH_RECORDS_SQL = "WITH " + _ROUTED_SQL + """,
listed AS (SELECT receiver_path AS path, CAST(sum(content_length) AS BIGINT) AS content_length FROM routed GROUP BY 1),
present AS (SELECT blob_path AS path, count(*) AS records FROM access_records GROUP BY 1)
SELECT coalesce(l.path, p.path) AS path,
       CASE WHEN p.path IS NULL THEN 'no_records' ELSE 'not_listed' END AS status,
       coalesce(p.records, 0) AS records, l.content_length
FROM listed l FULL OUTER JOIN present p ON l.path = p.path
WHERE l.path IS NULL OR p.path IS NULL"""

MANIFEST_CATEGORY_SIZES_SQL = "WITH " + _ROUTED_SQL + r""",
p AS (
  SELECT *, regexp_extract(blob_name, '/y=(\d+)/m=(\d+)/d=(\d+)/', 1) AS y,
            regexp_extract(blob_name, '/y=(\d+)/m=(\d+)/d=(\d+)/', 2) AS mo,
            regexp_extract(blob_name, '/y=(\d+)/m=(\d+)/d=(\d+)/', 3) AS d
  FROM routed),
q AS (
  SELECT *, CASE WHEN y <> '' AND greatest(length(y), length(mo), length(d)) <= 9 THEN
    CAST(try_strptime(printf('%04d-%02d-%02d', CAST(y AS BIGINT), CAST(mo AS BIGINT), CAST(d AS BIGINT)), '%Y-%m-%d') AS DATE) END AS day
  FROM p)
SELECT account_name, category, day, count(*) AS blobs, CAST(sum(content_length) AS BIGINT) AS bytes, max(last_modified) AS last_modified
FROM q WHERE day IS NOT NULL GROUP BY ALL"""

EXTRACT_RESOURCE_GROUP_SQL = "WITH " + _FLAT_SQL + r"""
SELECT ordinal, position, a.name AS name, a.id AS id, regexp_extract(a.id, '/resourceGroups/([^/]*)', 1) AS resource_group
FROM flat"""

FLATTEN_ACCOUNT_INVENTORY_SQL = "WITH " + _FLAT_SQL + """
SELECT ordinal, subscription_id, position, a.name AS name, a.id AS id, a.location AS location, a.kind AS kind, a.sku AS sku,
       row_number() OVER (PARTITION BY a.name ORDER BY ordinal, position) = 1 AS first_listing
FROM flat"""

RESOLVE_STORAGE_ACCOUNT_SQL = "WITH " + REQUESTS_VIEW_SQL + ", " + _FLAT_SQL + """,
seen AS (SELECT account, count(*) AS requests FROM r GROUP BY account)
SELECT s.account, s.requests, w.subscription_id, w.a.id AS resource_id, w.a.location AS location
FROM seen s LEFT JOIN win w ON s.account = w.a.name"""

UNKNOWN_STORAGE_ACCOUNTS_SQL = "WITH " + REQUESTS_VIEW_SQL + ", " + _FLAT_SQL + """
SELECT account, count(*) AS requests, list_sort(list_distinct(list(container))) AS containers
FROM r WHERE account NOT IN (SELECT a.name FROM flat WHERE a.name IS NOT NULL)
GROUP BY account"""

DUPLICATE_ACCOUNT_NAMES_SQL = "WITH " + _FLAT_SQL + """
SELECT a.name AS name, count(*) AS listings,
       list(subscription_id ORDER BY ordinal, position) AS subscription_ids,
       first(subscription_id ORDER BY ordinal, position) AS winner_subscription_id
FROM flat WHERE a.name IS NOT NULL GROUP BY a.name HAVING count(*) > 1"""

LABEL_SHARE_SQL = """
SELECT invitation_id, sender_tenant_name, slug AS sender_slug, 'adls-share-logs-from-' || slug AS share_name,
       slug IN (SELECT container FROM access_records) AS has_logs
FROM (SELECT *, """ + _SLUG_SQL.format(c="sender_tenant_name") + """ AS slug FROM share_invitations)"""

INVITATION_FOR_CONTAINER_SQL = """WITH inv AS (
  SELECT """ + _SLUG_SQL.format(c="sender_tenant_name") + """ AS container, invitation_id, sender_tenant_name, sent_at
  FROM share_invitations),
ranked AS (
  SELECT *, count(*) OVER (PARTITION BY container) AS invitations,
         row_number() OVER (PARTITION BY container ORDER BY sent_at DESC, invitation_id) AS rn
  FROM inv)
SELECT c.container, c.requests, coalesce(k.invitations, 0) AS invitations, k.invitation_id, k.sender_tenant_name, k.sent_at
FROM (SELECT container, count(*) AS requests FROM access_records GROUP BY container) c
LEFT JOIN (SELECT * FROM ranked WHERE rn = 1) k ON c.container = k.container"""

ACCOUNT_LOCATION_TRAFFIC_SQL = "WITH " + REQUESTS_VIEW_SQL + ", " + _FLAT_SQL + """
SELECT w.a.location AS location, count(*) AS requests, count(DISTINCT r.account) AS accounts,
       count(DISTINCT split_part(r.callerIpAddress, ':', 1)) AS callers
FROM r LEFT JOIN win w ON r.account = w.a.name
GROUP BY w.a.location"""


def manifest_delivery_delay(manifest: DataFrame) -> DataFrame:
    """How long after its hour a request-log blob stops changing, per sender
    account and category: blobs, mean and maximum hours from the hour folder
    to the blob's last modification, and the nearest-rank 99th percentile,
    which says how long to wait before refreshing an hour safely. Blobs whose
    folders name no valid hour are left out."""
    from accesslens.functions import folder_hour
    from accesslens.operators.latency import nearest_rank

    routed = routed_blobs(manifest).select(
        "account_name",
        "category",
        ((F.unix_micros(F.col("last_modified").cast("timestamp")) - F.unix_micros(folder_hour("blob_name"))) / 3.6e9).alias(
            "delay_hours"
        ),
    ).where(F.col("delay_hours").isNotNull())
    return routed.groupBy("account_name", "category").agg(
        F.count(F.lit(1)).alias("blobs"),
        F.avg("delay_hours").alias("avg_delay_hours"),
        F.max("delay_hours").alias("max_delay_hours"),
        F.expr("percentile_disc(0.99) WITHIN GROUP (ORDER BY delay_hours)").alias("p99_delay_hours"),
    )


MANIFEST_DELIVERY_DELAY_SQL = "WITH " + _ROUTED_SQL + r""",
p AS (
  SELECT *, regexp_extract(blob_name, '/y=(\d+)/m=(\d+)/d=(\d+)/h=(\d+)/', 1) AS y,
            regexp_extract(blob_name, '/y=(\d+)/m=(\d+)/d=(\d+)/h=(\d+)/', 2) AS mo,
            regexp_extract(blob_name, '/y=(\d+)/m=(\d+)/d=(\d+)/h=(\d+)/', 3) AS d,
            regexp_extract(blob_name, '/y=(\d+)/m=(\d+)/d=(\d+)/h=(\d+)/', 4) AS h
  FROM routed),
q AS (
  SELECT account_name, category,
    (epoch_us(last_modified) - epoch_us(CASE WHEN y <> '' AND greatest(length(y), length(mo), length(d), length(h)) <= 9 THEN
      try_strptime(printf('%04d-%02d-%02d %02d', CAST(y AS BIGINT), CAST(mo AS BIGINT), CAST(d AS BIGINT), CAST(h AS BIGINT)), '%Y-%m-%d %H') END)) / 3.6e9 AS delay_hours
  FROM p)
SELECT account_name, category, count(*) AS blobs, avg(delay_hours) AS avg_delay_hours, max(delay_hours) AS max_delay_hours,
       list_sort(list(delay_hours))[CAST(greatest(ceil(0.99 * count(*)), 1) AS BIGINT)] AS p99_delay_hours
FROM q WHERE delay_hours IS NOT NULL GROUP BY account_name, category"""
