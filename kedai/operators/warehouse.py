"""A small warehouse: staging tables, a merchant dimension and a unified fact table.

Upserts are written as keyed merges of DataFrames.  Applying landed files one
by one in landing order is equivalent to a single aggregation per key: a new
key takes every value from the first row of the first file that carries it,
and the updatable columns come from the first row of the last such file.
Both are ``min``/``max`` of a struct ordered by (landed_at, file, row), so
the whole history collapses in one shuffle with map-side combining.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kedai.functions.money import decimal_or_null, with_locale_money
from kedai.functions.text import clean_order_id, is_earlier_output
from kedai.functions.times import export_time, iso_week_label, month_name_padded, with_indonesian_time
from kedai.operators.roster import login_account
from kedai.operators.shopee import SHOPEE_MONEY_COLUMNS

GRAB_MONEY = ["amount", "discount_merchant_funded", "delivery_fee_discount_merchant_funded", "net_sales",
              "marketing_success_fee", "order_commission", "total"]
GRAB_STAGE_COLUMNS = ["long_order_id", "transaction_id", "store_id", "merchant_id", "merchant_name",
                      "store_name", "category", "status", "created_on", "updated_on", *GRAB_MONEY,
                      "raw_metadata", "ingested_at"]
GRAB_UPDATES = ["status", "total", "raw_metadata", "ingested_at"]

SHOPEE_STAGE_COLUMNS = ["transaction_id", "store_id", "store_name", "transaction_type", "status",
                        "complete_time", "food_original_price", "item_discounts", "flash_sale_discount",
                        "merchant_voucher_subsidy", "food_voucher_subsidy", "transaction_amount",
                        "net_sales", "commission", "revenue", "move_to_oe_op", "raw_metadata", "ingested_at"]
SHOPEE_UPDATES = ["status", "revenue", "raw_metadata", "ingested_at"]

FACT_UPDATES = ["status", "revenue", "updated_at"]
MONEY_15_2 = "decimal(15,2)"


def raw_json(df: DataFrame) -> Column:
    """The whole source row as a JSON object, null fields kept."""
    return F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"ignoreNullFields": "false"})


def conform_grab(ledger: DataFrame) -> DataFrame:
    """Landed Grab ledger rows conformed to staging names and types.

    Adds ``_key`` (trimmed long order ID) and the batch order columns.
    """
    landed = ledger.where(~is_earlier_output("source_file"))
    return landed.select(
        F.trim("long_order_id").alias("_key"), "source_file", "source_row", "landed_at",
        "transaction_id", "store_id", "merchant_id", "merchant_name", "store_name", "category", "status",
        export_time("created_on").alias("created_on"), export_time("updated_on").alias("updated_on"),
        *[decimal_or_null(c, 15, 2).alias(c) for c in GRAB_MONEY],
        raw_json(landed).alias("raw_metadata"), F.col("landed_at").alias("ingested_at"))


def conform_shopee(orders: DataFrame) -> DataFrame:
    """Landed Shopee order rows conformed to staging names and types, with ``_key``."""
    raw = raw_json(orders)
    orders = with_locale_money(orders.withColumn("_raw", raw), SHOPEE_MONEY_COLUMNS)
    orders = with_indonesian_time(orders, "complete_time", "_complete_ts")
    money = {c: F.col(c) for c in SHOPEE_MONEY_COLUMNS}
    amount = money["transaction_amount"].cast(MONEY_15_2)
    commission = (amount * F.lit("0.25").cast("decimal(4,2)")).cast(MONEY_15_2)
    return orders.select(
        clean_order_id(F.trim("transaction_id")).alias("_key"), "source_file", "source_row", "landed_at",
        "store_id", "store_name", "transaction_type", "status",
        F.col("_complete_ts").alias("complete_time"),
        *[money[c].alias(c) for c in ["food_original_price", "item_discounts", "flash_sale_discount",
                                      "merchant_voucher_subsidy", "food_voucher_subsidy", "transaction_amount"]],
        (money["food_original_price"] - money["item_discounts"]).cast(MONEY_15_2).alias("net_sales"),
        commission.alias("commission"), (amount - commission).cast(MONEY_15_2).alias("revenue"),
        F.lit("").alias("move_to_oe_op"), F.col("_raw").alias("raw_metadata"),
        F.col("landed_at").alias("ingested_at"))


def has_key(key: str = "_key") -> Column:
    return F.col(key).isNotNull() & (F.col(key) != "")


def collapse_batches(rows: DataFrame, key_name: str, columns: list[str], updates: list[str]) -> DataFrame:
    """Apply files in (landed_at, file) order, first row per key within a file, in one aggregation.

    Returns one row per key: insert values from the earliest file's first
    row, ``updates`` from the latest file's first row.
    """
    payload = [c for c in columns if c != key_name]
    keyed = rows.where(has_key())
    agg = keyed.groupBy("_key").agg(
        F.min(F.struct("landed_at", "source_file", "source_row", *payload)).alias("first"),
        F.max(F.struct("landed_at", "source_file", (-F.col("source_row")).alias("neg_row"),
                       *updates)).alias("last"))
    out = [F.col("_key").alias(key_name)]
    for c in payload:
        src = "last" if c in updates else "first"
        out.append(F.col(f"{src}.{c}").alias(c))
    return agg.select(*out)


def rejects(rows: DataFrame) -> DataFrame:
    """Rows quarantined for a null or blank key."""
    return rows.where(~has_key())


def _without_raw(cols: list[str]) -> list[str]:
    return [c for c in cols if c != "raw_metadata"]


# Staged columns the fact build reads; a fact refresh stages only these.
GRAB_FACT_INPUTS = ["long_order_id", "store_id", "merchant_id", "merchant_name", "status", "created_on", "amount",
                    "discount_merchant_funded", "delivery_fee_discount_merchant_funded", "marketing_success_fee",
                    "order_commission", "ingested_at"]
SHOPEE_FACT_INPUTS = ["transaction_id", "store_id", "store_name", "status", "complete_time", "food_original_price",
                      "item_discounts", "flash_sale_discount", "merchant_voucher_subsidy", "food_voucher_subsidy",
                      "transaction_amount", "revenue", "ingested_at"]


def _stage(rows: DataFrame, key: str, columns: list[str], updates: list[str], with_raw: bool,
           only: list[str] | None) -> DataFrame:
    cols = list(columns)
    if not with_raw:
        rows, cols = rows.drop("raw_metadata"), _without_raw(cols)
    if only is not None:
        cols = [c for c in cols if c in only]
    return collapse_batches(rows, key, cols, [u for u in updates if u in cols])


def stage_grab(ledger: DataFrame, with_raw: bool = True, only: list[str] | None = None) -> DataFrame:
    """The Grab staging table after every landed file, one row per long order ID.

    ``with_raw=False`` leaves out the raw-row JSON and ``only`` keeps just the
    named columns, for consumers (the fact build) that read less; what is
    left out is never computed or shuffled.
    """
    return _stage(conform_grab(ledger), "long_order_id", GRAB_STAGE_COLUMNS, GRAB_UPDATES, with_raw, only)


def stage_shopee(orders: DataFrame, with_raw: bool = True, only: list[str] | None = None) -> DataFrame:
    """The Shopee staging table after every landed file, one row per order ID."""
    return _stage(conform_shopee(orders), "transaction_id", SHOPEE_STAGE_COLUMNS, SHOPEE_UPDATES, with_raw, only)


def upsert(target: DataFrame | None, batch: DataFrame, key: str, updates: list[str]) -> DataFrame:
    """Merge a collapsed batch into a table: new keys inserted, ``updates`` replaced on matches."""
    if target is None:
        return batch
    cols = target.columns
    t = target.alias("t")
    b = batch.alias("b")
    joined = t.join(b, F.col(f"t.{key}") == F.col(f"b.{key}"), "full")
    in_target = F.col(f"t.{key}").isNotNull()
    out = []
    for c in cols:
        if c == key:
            out.append(F.coalesce(F.col(f"t.{c}"), F.col(f"b.{c}")).alias(c))
        elif c in updates:
            out.append(F.when(F.col(f"b.{key}").isNotNull(), F.col(f"b.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
        else:
            out.append(F.when(in_target, F.col(f"t.{c}")).otherwise(F.col(f"b.{c}")).alias(c))
    return joined.select(*out)


def upsert_staging(target: DataFrame | None, new_rows: DataFrame, key: str, columns: list[str],
                   updates: list[str]) -> DataFrame:
    """Apply newly landed conformed rows (all later than the target's files) to a staging table."""
    return upsert(target, collapse_batches(new_rows, key, columns, updates), key, updates)


def merchant_dim_rows(roster: DataFrame, as_of: str) -> DataFrame:
    """Dimension rows from the roster: first row per trimmed store ID, attributes overwritten."""
    sid = F.trim("store_id")
    rows = roster.where(sid.isNotNull() & (sid != "") & (sid != "-"))
    first = rows.groupBy(sid.alias("store_id")).agg(F.min(F.struct(
        "source_row", "aplikasi", "nama_outlet", "cabang", "brand", "group_code", "owner", "merchant_id",
        "merchant_name", "nama_pengguna", "nama_pengguna_2", "status")).alias("f"))
    f = first.select("store_id", "f.*")
    return f.select(
        "store_id", F.col("aplikasi").alias("platform"), F.col("nama_outlet").alias("outlet_name"),
        F.coalesce("cabang", "brand").alias("branch_name"), "group_code", F.col("owner").alias("owner_name"),
        "merchant_id", "merchant_name", login_account().alias("username"), "status",
        F.coalesce(F.lower(F.trim("status")) == "live", F.lit(False)).alias("is_active"),
        F.lit(as_of).cast("timestamp_ntz").alias("updated_at"))


def sync_merchant_dim(existing: DataFrame | None, roster: DataFrame, as_of: str) -> DataFrame:
    """Refresh the dimension: roster stores overwrite theirs, absent stores stay, inactive rows go."""
    new = merchant_dim_rows(roster, as_of)
    if existing is not None:
        kept = existing.join(new.select("store_id"), "store_id", "left_anti")
        new = kept.select(*new.columns).unionByName(new)
    return new.where(F.col("is_active"))


def _z(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0))


def grab_amounts(stg: DataFrame) -> dict[str, Column]:
    """Recomputed Grab money: net sales, OFD fees and revenue; nulls count as 0 in sums."""
    net = (_z("amount") + _z("discount_merchant_funded") + _z("delivery_fee_discount_merchant_funded"))
    fees = F.abs(_z("order_commission") + _z("marketing_success_fee"))
    return {"net_sales": net.cast(MONEY_15_2), "ofd_fees": fees.cast(MONEY_15_2),
            "revenue": (net - fees).cast(MONEY_15_2)}


def grab_fact_rows(stg: DataFrame) -> DataFrame:
    """Per staged Grab order: pass-through amounts and recomputed net sales, fees and revenue."""
    a = grab_amounts(stg)
    return stg.select(
        "long_order_id", F.col("amount").cast(MONEY_15_2).alias("gross_amount"),
        F.col("discount_merchant_funded").cast(MONEY_15_2).alias("discounts"),
        F.col("delivery_fee_discount_merchant_funded").cast(MONEY_15_2).alias("delivery_discount"),
        a["net_sales"].alias("net_sales"), F.col("order_commission").cast(MONEY_15_2).alias("commission"),
        F.col("marketing_success_fee").cast(MONEY_15_2).alias("marketing_fee"),
        a["ofd_fees"].alias("ofd_fees"), a["revenue"].alias("revenue"))


def ratio_text(x: str, net: str) -> Column:
    """x as a percentage of net, two decimals rounded half away from zero, e.g. '-20.00%'.

    Computed in whole hundredths with exact integer division, so ties round
    correctly whatever the magnitudes; '0%' without net, null without x.
    """
    num = f"abs(cast(round({x} * 100) as decimal(38,0))) * 10000"
    den = f"abs(cast(round({net} * 100) as decimal(38,0)))"
    q0 = f"(({num}) div ({den}))"
    q = f"({q0} + CASE WHEN 2 * (({num}) - {q0} * ({den})) >= ({den}) THEN 1 ELSE 0 END)"
    neg = f"(sign({x}) * sign({net}) < 0 AND {q} > 0)"
    text = (f"concat(CASE WHEN {neg} THEN '-' ELSE '' END, cast({q} div 100 AS string), '.', "
            f"lpad(cast({q} % 100 AS string), 2, '0'), '%')")
    return F.expr(f"CASE WHEN {net} IS NULL OR {net} = 0 THEN '0%' WHEN {x} IS NULL THEN NULL ELSE {text} END")


def fee_ratios(fact: DataFrame) -> DataFrame:
    """Commission, OFD fees and revenue as percentage strings of net sales."""
    return fact.withColumns({
        "gmv_vs_ofd_commission": ratio_text("commission", "net_sales"),
        "gmv_vs_ofd_fees": ratio_text("ofd_fees", "net_sales"),
        "gmv_vs_revenue": ratio_text("revenue", "net_sales"),
    })


def enrich_with_merchant(stg: DataFrame, dim: DataFrame, platform: str) -> DataFrame:
    """Staged rows with dimension attributes by store ID and the platform's fallbacks.

    The dimension is bounded by the roster, so adaptive execution broadcasts
    it; a staged row always stays, exactly once, because store IDs are
    unique in the dimension.
    """
    d = dim.select("store_id", F.col("merchant_id").alias("dim_merchant_id"), "group_code",
                   F.col("outlet_name").alias("dim_outlet_name"), "branch_name")
    j = stg.join(d, "store_id", "left")
    unknown = F.lit("UNKNOWN")
    if platform == "GrabFood":
        merchant_id = F.coalesce("merchant_id", "dim_merchant_id", unknown)
        outlet = F.coalesce("dim_outlet_name", "merchant_name")
    else:
        merchant_id = F.coalesce("dim_merchant_id", unknown)
        outlet = F.coalesce("dim_outlet_name", "store_name")
    return j.withColumns({"platform": F.lit(platform), "fact_merchant_id": merchant_id,
                          "group_code": F.coalesce("group_code", unknown), "outlet_name": outlet,
                          "branch_name": F.coalesce("branch_name", unknown)})


def _calendar(ts: Column) -> dict[str, Column]:
    d = F.to_date(ts)
    return {"transaction_date": d, "year": F.year(d), "month": month_name_padded(d), "week": iso_week_label(d)}


# What a Shopee merchant gives away on an order.
SHOPEE_GIVEN_AWAY = ["item_discounts", "flash_sale_discount", "merchant_voucher_subsidy", "food_voucher_subsidy"]

FACT_COLUMNS = ["platform", "external_id", "transaction_date", "year", "month", "week", "merchant_id",
                "group_code", "outlet_name", "branch_name", "status", "gross_amount", "net_sales", "commission",
                "ofd_fees", "revenue"]


def grab_facts(stg: DataFrame, dim: DataFrame) -> DataFrame:
    e = enrich_with_merchant(stg, dim, "GrabFood")
    a = grab_amounts(e)
    cal = _calendar(F.col("created_on"))
    return e.select(
        "platform", F.col("long_order_id").alias("external_id"), *[c.alias(k) for k, c in cal.items()],
        F.col("fact_merchant_id").alias("merchant_id"), "group_code", "outlet_name", "branch_name", "status",
        F.col("amount").cast(MONEY_15_2).alias("gross_amount"), a["net_sales"].alias("net_sales"),
        F.col("order_commission").cast(MONEY_15_2).alias("commission"), a["ofd_fees"].alias("ofd_fees"),
        a["revenue"].alias("revenue"),
        (-_z("discount_merchant_funded") - _z("delivery_fee_discount_merchant_funded")).cast(MONEY_15_2).alias("discounts"))


def shopee_facts(stg: DataFrame, dim: DataFrame) -> DataFrame:
    e = enrich_with_merchant(stg, dim, "ShopeeFood")
    amount = _z("transaction_amount").cast(MONEY_15_2)
    commission = (amount * F.lit("0.25").cast("decimal(4,2)")).cast(MONEY_15_2)
    cal = _calendar(F.col("complete_time"))
    return e.select(
        "platform", F.col("transaction_id").alias("external_id"), *[c.alias(k) for k, c in cal.items()],
        F.col("fact_merchant_id").alias("merchant_id"), "group_code", "outlet_name", "branch_name", "status",
        _z("food_original_price").cast(MONEY_15_2).alias("gross_amount"),
        (_z("food_original_price") - _z("item_discounts")).cast(MONEY_15_2).alias("net_sales"),
        commission.alias("commission"), commission.alias("ofd_fees"),
        (amount * F.lit("0.75").cast("decimal(4,2)")).cast(MONEY_15_2).alias("revenue"),
        sum(map(_z, SHOPEE_GIVEN_AWAY), F.lit(0)).cast(MONEY_15_2).alias("discounts"))


def fact_rows(grab_stg: DataFrame, shopee_stg: DataFrame, dim: DataFrame, as_of: str) -> DataFrame:
    """Unified fact rows of both platforms with calendar fields and ratio strings."""
    facts = grab_facts(grab_stg, dim).unionByName(shopee_facts(shopee_stg, dim))
    return fee_ratios(facts).withColumn("updated_at", F.lit(as_of).cast("timestamp_ntz"))


def upsert_fact(target: DataFrame | None, batch: DataFrame, as_of: str) -> DataFrame:
    """Merge fact rows on (platform, external_id): matches take status and revenue, updated_at = as_of."""
    b = batch.withColumn("updated_at", F.lit(as_of).cast("timestamp_ntz"))
    if target is None:
        return b
    key = F.concat_ws("\u0001", "platform", "external_id")
    t2 = target.withColumn("_fk", key)
    b2 = b.withColumn("_fk", key).select(*t2.columns)
    return upsert(t2, b2, "_fk", FACT_UPDATES).drop("_fk")


def write_fact(fact: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write the fact table partitioned by platform and month start."""
    (fact.withColumn("month_start", F.trunc("transaction_date", "month"))
     .repartition("platform", "month_start")
     .write.mode(mode).partitionBy("platform", "month_start").parquet(path))
