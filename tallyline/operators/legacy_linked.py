"""Import of an older system's linked tables: promo groups, tariffs, tickets with
their messages, promo codes with their uses, and group memberships.

The tables are imported in the order of their references. Each gets an id map
(legacy_id, id), and rows that refer to it are led through that map, so every
reference points to an existing row; rows whose reference has no counterpart
are left out. A source row keeps the target it was mapped to before, else takes
the existing row of the same name or code, else becomes a new row. Importing
again with the maps of the last run changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.functions.ranking import global_position
from tallyline.sources.storage import cut_lineage

# The tables of the older system; ids are text there.
LEGACY_TABLES = {
    "promo_groups": "legacy_id string, name string, created_at timestamp",
    "tariffs": "legacy_id string, name string, duration_days int, price decimal(18,2), traffic_limit_bytes long, "
    "device_limit int, squads array<string>, created_at timestamp",
    "tickets": "legacy_id string, legacy_user_id string, subject string, status string, created_at timestamp, updated_at timestamp",
    "ticket_messages": "legacy_id string, legacy_ticket_id string, author_type string, content string, created_at timestamp",
    "promocodes": "legacy_id string, code string, duration_days int, discount decimal(18,2), max_uses int, is_active boolean, "
    "expires_at timestamp, created_at timestamp",
    "promocode_uses": "legacy_code_id string, legacy_user_id string, created_at timestamp",
    "user_promo_groups": "legacy_group_id string, legacy_user_id string, created_at timestamp",
}
# Tables that only the import fills so far.
NEW_TABLES = {
    "tickets": "id long, user_id long, title string, status string, created_at timestamp, updated_at timestamp, last_sla_reminder_at timestamp",
    "ticket_messages": "id long, ticket_id long, user_id long, message_text string, is_from_admin boolean, created_at timestamp",
    "promocodes": "id long, code string, type string, balance_bonus_kopeks long, subscription_days int, max_uses int, current_uses int, "
    "valid_from timestamp, valid_until timestamp, is_active boolean",
    "promocode_uses": "promocode_id long, user_id long, used_at timestamp",
    "user_promo_groups": "user_id long, promo_group_id long, assigned_by string, assigned_at timestamp",
}
MAPPED_TABLES = ("promo_groups", "tariffs", "tickets", "ticket_messages", "promocodes")

TICKET_STATUSES = ("open", "answered", "closed", "pending")
STAFF = ("admin", "support", "operator", "moderator")
# Codes without a limit get this one.
UNLIMITED_USES = 999_999
ASSIGNED_BY = "legacy_import"


def _one_per_id(src: DataFrame) -> DataFrame:
    """Source rows that repeat an id count once, as the one that sorts first."""
    rest = [c for c in src.columns if c != "legacy_id"]
    return src.filter("legacy_id is not null").groupBy("legacy_id").agg(F.min(F.struct(*rest)).alias("row")).select("legacy_id", "row.*")


def _name(column: str, kind: str) -> Column:
    """The trimmed name, or one made of the kind and the legacy id where it is missing."""
    trimmed = F.trim(column)
    return F.when(trimmed != "", trimmed).otherwise(F.concat(F.lit(f"Legacy {kind} "), F.substring("legacy_id", 1, 8)))


def map_rows(src: DataFrame, current: DataFrame, id_map: DataFrame, src_key: Column | None = None, current_key: Column | None = None) -> DataFrame:
    """`src` with the id of each row's target, and its outcome.

    outcome is `mapped` (by `id_map`, if the target still exists), `matched` (an
    existing row has the same key), `inserted`, or `repeated` (an earlier source
    row with the same key is inserted, and this one shares its id). New ids
    follow the highest existing one in the order of the legacy ids.
    """
    rows = src.withColumn("key", (F.lit(None) if src_key is None else src_key).cast("string"))
    known = id_map.join(current.select("id"), "id", "left_semi").groupBy("legacy_id").agg(F.min("id").alias("known"))
    keyed = current.select((F.lit(None) if current_key is None else current_key).cast("string").alias("key"), "id").filter("key is not null")
    rows = rows.join(known, "legacy_id", "left").join(keyed.groupBy("key").agg(F.min("id").alias("same")), "key", "left")
    # Rows without a key are new rows of their own.
    group = F.coalesce(F.concat(F.lit("key "), "key"), F.concat(F.lit("id "), "legacy_id"))
    rows = rows.withColumn("group", F.when(F.coalesce("known", "same").isNull(), group))
    heads = rows.filter(F.col("group").isNotNull()).groupBy("group").agg(F.min(F.struct("created_at", "legacy_id")).getField("legacy_id").alias("head"))
    last = current.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    placed = global_position(heads, [F.col("head").asc()], "place").select("group", "head", (F.col("place") + last).alias("new"))
    outcome = (
        F.when(F.col("known").isNotNull(), "mapped").when(F.col("same").isNotNull(), "matched")
        .when(F.col("head") == F.col("legacy_id"), "inserted").otherwise("repeated")
    )
    found = rows.join(placed, "group", "left").withColumn("outcome", outcome).withColumn("id", F.coalesce("known", "same", "new"))
    return cut_lineage(found.select("id", "outcome", *src.columns))


def _with_new(current: DataFrame, rows: DataFrame) -> DataFrame:
    """`current` with the inserted ones of `rows`; columns that these lack are null."""
    own = set(rows.columns)
    new = rows.filter("outcome = 'inserted'") if "outcome" in own else rows
    return current.unionByName(new.select(*((F.col(f.name) if f.name in own else F.lit(None)).cast(f.dataType).alias(f.name) for f in current.schema)))


def _through(rows: DataFrame, column: str, id_map: DataFrame, name: str) -> DataFrame:
    """`rows` with the target of the legacy id in `column` as `name`; rows without a target are left out."""
    return rows.join(id_map.select(F.col("legacy_id").alias(column), F.col("id").alias(name)), column)


def _kopeks(amount: str) -> Column:
    return F.greatest(F.lit(0), F.round(F.coalesce(amount, F.lit(0)) * 100)).cast("long")


def import_linked_tables(
    src: dict[str, DataFrame], current: dict[str, DataFrame], users: DataFrame, maps: dict[str, DataFrame] | None = None
) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """Returns (next snapshot of each table, the mapped source rows with their outcomes by table).

    `src` has the tables of LEGACY_TABLES, `current` those of NEW_TABLES with
    promo_groups, tariffs and accounts, and `users` the id map of the accounts
    (legacy_id, id). `maps` are the second result of the last run.
    """
    spark = users.sparkSession
    no_map = spark.createDataFrame([], "legacy_id string, id long")
    earlier = lambda table: maps[table].select("legacy_id", "id") if maps else no_map
    users = users.groupBy("legacy_id").agg(F.min("id").alias("id"))
    done, nxt = {}, dict(current)
    lower = lambda c: F.lower(F.trim(c))

    groups = _one_per_id(src["promo_groups"]).withColumn("name", _name("name", "group"))
    done["promo_groups"] = map_rows(groups, current["promo_groups"], earlier("promo_groups"), lower("name"), lower("name"))
    zero = {c: F.lit(0) for c in ("priority", "server_discount_percent", "traffic_discount_percent", "device_discount_percent")}
    flags = {"apply_discounts_to_addons": F.lit(True), "is_default": F.lit(False)}
    nxt["promo_groups"] = _with_new(current["promo_groups"], done["promo_groups"].withColumns(zero | flags))

    tariffs = _one_per_id(src["tariffs"]).withColumn("name", _name("name", "tariff"))
    done["tariffs"] = map_rows(tariffs, current["tariffs"], earlier("tariffs"), lower("name"), lower("name"))
    days = F.greatest(F.lit(1), F.coalesce("duration_days", F.lit(30))).cast("string")
    nxt["tariffs"] = _with_new(current["tariffs"], done["tariffs"].withColumns({
        "is_active": F.lit(True), "is_daily": F.lit(False), "daily_price_kopeks": F.lit(0),
        "period_prices": F.create_map(days, _kopeks("price")),
        # A limit in bytes is rounded up to whole GB; none or 0 is unlimited.
        "traffic_limit_gb": F.ceil(F.greatest(F.lit(0), F.coalesce("traffic_limit_bytes", F.lit(0))) / (1 << 30)),
        "device_limit": F.greatest(F.lit(1), F.coalesce("device_limit", F.lit(1))),
        "allowed_squads": F.coalesce("squads", F.array().cast("array<string>")),
        "custom_days_enabled": F.lit(False), "custom_traffic_enabled": F.lit(False),
    }))

    tickets = _through(_one_per_id(src["tickets"]), "legacy_user_id", users, "user_id")
    done["tickets"] = map_rows(tickets, current["tickets"], earlier("tickets"))
    status = lower("status")
    nxt["tickets"] = _with_new(current["tickets"], done["tickets"].withColumns({
        "title": F.when(F.trim("subject") != "", F.col("subject")).otherwise("Imported ticket"),
        "status": F.when(status.isin(*TICKET_STATUSES), status).otherwise("open"),
        "updated_at": F.coalesce("updated_at", "created_at"),
    }))
    messages = _through(_one_per_id(src["ticket_messages"]), "legacy_ticket_id", done["tickets"], "ticket_id")
    messages = messages.join(nxt["tickets"].select(F.col("id").alias("ticket_id"), "user_id"), "ticket_id")
    done["ticket_messages"] = map_rows(messages, current["ticket_messages"], earlier("ticket_messages"))
    nxt["ticket_messages"] = _with_new(current["ticket_messages"], done["ticket_messages"].withColumns({
        "message_text": F.when(F.col("content") != "", F.col("content")).otherwise("[empty imported message]"),
        "is_from_admin": F.coalesce(lower("author_type").isin(*STAFF), F.lit(False)),
    }))

    codes = _one_per_id(src["promocodes"]).withColumn("code", F.coalesce("code", F.concat(F.lit("LEGACY_"), "legacy_id")))
    codes = map_rows(codes, current["promocodes"], earlier("promocodes"), F.col("code"), F.col("code"))
    done["promocodes"] = codes
    uses = _through(_through(src["promocode_uses"], "legacy_code_id", codes, "promocode_id"), "legacy_user_id", users, "user_id")
    uses = uses.groupBy("promocode_id", "user_id").agg(F.min("created_at").alias("used_at"))
    new_uses = uses.join(current["promocode_uses"], ["promocode_id", "user_id"], "left_anti")
    nxt["promocode_uses"] = _with_new(current["promocode_uses"], new_uses)
    gives_days = F.coalesce(F.col("duration_days") > 0, F.lit(False))
    added = _with_new(current["promocodes"], codes.withColumns({
        "type": F.when(gives_days, "subscription_days").otherwise("balance"),
        "subscription_days": F.when(gives_days, F.col("duration_days")).otherwise(0),
        "balance_bonus_kopeks": F.when(gives_days, 0).otherwise(_kopeks("discount")),
        "max_uses": F.when(F.col("max_uses") > 0, F.col("max_uses")).otherwise(UNLIMITED_USES),
        "current_uses": F.lit(0), "valid_from": F.col("created_at"), "valid_until": F.col("expires_at"),
        "is_active": F.coalesce("is_active", F.lit(True)),
    }))
    # A code that both systems have stays usable if it is in either, and its uses are those of both.
    news = codes.groupBy("id").agg(F.max("is_active").alias("was_active"), F.max("expires_at").alias("expired_at"))
    used = nxt["promocode_uses"].groupBy(F.col("promocode_id").alias("id")).agg(F.count(F.lit(1)).alias("used"))
    known = added.join(news, "id", "left").join(used, "id", "left")
    nxt["promocodes"] = known.withColumns({
        "is_active": F.col("is_active") | F.coalesce("was_active", F.lit(False)),
        "valid_until": F.coalesce("valid_until", "expired_at"),
        "current_uses": F.greatest("current_uses", F.least("max_uses", F.coalesce("used", F.lit(0)))).cast("int"),
    }).select(*current["promocodes"].columns)

    members = _through(_through(src["user_promo_groups"], "legacy_group_id", done["promo_groups"], "promo_group_id"), "legacy_user_id", users, "user_id")
    members = members.groupBy("user_id", "promo_group_id").agg(F.min("created_at").alias("assigned_at")).withColumn("assigned_by", F.lit(ASSIGNED_BY))
    nxt["user_promo_groups"] = _with_new(current["user_promo_groups"], members.join(current["user_promo_groups"], ["user_id", "promo_group_id"], "left_anti"))
    first = members.groupBy(F.col("user_id").alias("id")).agg(F.min(F.struct("assigned_at", "promo_group_id")).getField("promo_group_id").alias("joined"))
    accounts = current["accounts"]
    nxt["accounts"] = accounts.join(first, "id", "left").withColumn("promo_group_id", F.coalesce("promo_group_id", "joined")).select(*accounts.columns)
    return nxt, done


def linked_import_report(src: dict[str, DataFrame], done: dict[str, DataFrame]) -> DataFrame:
    """Per table with ids of its own: source rows, and how many of them were mapped, matched, inserted, repeated or left out."""
    parts = []
    for table in MAPPED_TABLES:
        counts = done[table].agg(*(F.count_if(F.col("outcome") == o).alias(o) for o in ("mapped", "matched", "inserted", "repeated")), F.count(F.lit(1)).alias("found"))
        source = src[table].agg(F.count_distinct("legacy_id").alias("source_rows"))
        parts.append(source.join(counts).select(F.lit(table).alias("entity"), "source_rows", "mapped", "matched", "inserted", "repeated", (F.col("source_rows") - F.col("found")).alias("left_out")))
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    return report
