"""Merchant roster: platform selection, accounts, name matching and lookups.

The roster is a small dimension (one row per outlet listing per platform).
Lookups against it either join on normalised keys or, for substring and
prefix matches, broadcast it after checking its size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kedai.functions.text import as_col, nullif_unusable, usable


def lower_trim(c) -> Column:
    return F.lower(F.trim(as_col(c)))


def login_account(first: str = "nama_pengguna", second: str = "nama_pengguna_2") -> Column:
    """The second account column unless null or '-' after trimming, else the first; trimmed."""
    s = F.trim(F.col(second))
    return F.when(s.isNotNull() & (s != "-"), s).otherwise(F.trim(F.col(first)))


def platform_of(aplikasi: str = "aplikasi") -> Column:
    """'grab', 'shopee' or 'gofood' from a platform label; null otherwise."""
    a = F.lower(F.col(aplikasi))
    return (F.when(a.contains("grab"), "grab").when(a.contains("shopee"), "shopee")
            .when(a.contains("gofood") | a.contains("go food"), "gofood"))


def is_gofood(aplikasi: str = "aplikasi") -> Column:
    return F.coalesce(lower_trim(aplikasi).contains("gofood"), F.lit(False))


def live_grab(roster: DataFrame) -> DataFrame:
    cond = (F.lower(F.col("aplikasi")).contains("grab") & F.lower(F.col("status")).contains("live")
            & usable(login_account()))
    return roster.where(F.coalesce(cond, F.lit(False)))


def live_shopee(roster: DataFrame) -> DataFrame:
    rows = roster.where(F.coalesce((F.col("aplikasi") == "ShopeeFood") & (F.col("status") == "Live")
                                   & usable("merchant_name"), F.lit(False)))
    first = rows.groupBy("merchant_name").agg(F.min("source_row").alias("source_row"))
    return rows.join(first, ["merchant_name", "source_row"], "left_semi")


def live_gofood(roster: DataFrame) -> DataFrame:
    cond = is_gofood() & lower_trim("status").contains("live") & usable("email")
    return roster.where(F.coalesce(cond, F.lit(False)))


def live_roster(roster: DataFrame) -> DataFrame:
    """Live rows per platform with a usable merchant name, account or contact."""
    def shape(df, platform):
        return df.select(F.lit(platform).alias("platform"), "source_row", "store_id", "merchant_name",
                         login_account().alias("account"), "email")
    return (shape(live_grab(roster), "grab").unionByName(shape(live_shopee(roster), "shopee"))
            .unionByName(shape(live_gofood(roster), "gofood")))


def preferred_account(roster: DataFrame) -> DataFrame:
    """Login account per row and, for GoFood rows, the distinct usable contact emails."""
    emails = F.when(is_gofood(), F.array_distinct(F.array_compact(F.array(
        F.when(usable("email"), F.trim("email"))))))
    return roster.select("source_row", login_account().alias("account"), emails.alias("emails"))


def split_names(names: str) -> list[str]:
    return [n.strip().lower() for n in names.split("|")]


def filter_by_names(roster: DataFrame, names: str, mode: str) -> DataFrame:
    """Rows matching a pipe-separated name list: 'exact', 'trailing' (ignore '_') or 'substring'."""
    wanted = split_names(names)
    if mode == "exact":
        cond = lower_trim("merchant_name").isin(wanted)
    elif mode == "trailing":
        stripped = sorted({w.rstrip("_") for w in wanted})
        cond = F.regexp_replace(lower_trim("merchant_name"), "_+$", "").isin(stripped)
    elif mode == "substring":
        outlet = lower_trim("nama_outlet")
        cond = F.lit(False)
        for w in wanted:
            cond = cond | outlet.contains(w)
    else:
        raise ValueError(mode)
    return roster.where(F.coalesce(cond, F.lit(False)))


def eligible_portals(portals: DataFrame) -> DataFrame:
    """Downloadable brand portals with platform, account and merchant label."""
    restricted = F.coalesce(F.lower(F.col("notes")).contains("restricted"), F.lit(False))
    platform = F.when(F.coalesce(F.lower(F.col("portal")).contains("shopee"), F.lit(False)),
                      "shopee").otherwise("grab")
    owner = F.coalesce(lower_trim("role") == "owner", F.lit(False))
    merchant = F.trim("merchant_name")
    rows = portals.where(~restricted).withColumn("platform", platform)
    rows = rows.where((F.col("platform") != "shopee") | owner)
    return rows.select(
        "source_row", "portal", "platform",
        F.concat(F.lit("portal_"), lower_trim("portal")).alias("account"),
        F.when(merchant.isNull() | (merchant == ""), F.trim("portal")).otherwise(merchant).alias("merchant"))


def outlets_by_account(roster: DataFrame) -> DataFrame:
    """Live Grab outlet labels grouped under their login account, in roster order."""
    branch = F.coalesce(F.col("cabang"), F.col("brand"))
    label = F.when(branch.isNotNull(), F.concat(F.trim("nama_outlet"), F.lit(" - "), branch)) \
        .otherwise(F.trim("nama_outlet"))
    rows = live_grab(roster).select(login_account().alias("account"), "source_row", label.alias("label"))
    grouped = rows.groupBy("account").agg(F.sort_array(F.collect_list(F.struct("source_row", "label"))).alias("l"))
    return grouped.select("account", F.transform("l", lambda x: x["label"]).alias("outlets"),
                          F.size("l").cast("bigint").alias("n"))


def list_outlets(roster: DataFrame) -> DataFrame:
    """Sorted distinct outlet names per platform."""
    outlet = F.trim("nama_outlet")
    return (roster.select(platform_of().alias("platform"), outlet.alias("outlet"))
            .where(F.col("platform").isNotNull() & F.col("outlet").isNotNull() & (F.col("outlet") != ""))
            .distinct().orderBy("platform", "outlet"))


def union_outlet_lists(outlets: DataFrame) -> DataFrame:
    """Distinct outlet names over all platforms (case kept)."""
    return outlets.select("outlet").distinct()


def resolve_outlet_merchants(roster: DataFrame, aplikasi: str = "ShopeeFood") -> DataFrame:
    """Merchant names per (outlet, branch) request in three tiers.

    1: the first roster row with that outlet and branch, if its merchant name
    is usable; 2: all distinct usable merchant names of the outlet in order of
    first appearance; 3: the outlet itself.
    """
    rows = roster.where(F.col("aplikasi") == aplikasi).select(
        "source_row", F.trim("nama_outlet").alias("outlet"),
        F.coalesce(F.trim("cabang"), F.lit("")).alias("branch"), "merchant_name")
    rows = rows.withColumns({"okey": F.lower("outlet"), "bkey": F.lower("branch")})
    requests = rows.select("outlet", "branch", "okey", "bkey").distinct()
    pair_first = rows.groupBy("okey", "bkey").agg(F.min(F.struct("source_row", "merchant_name")).alias("f"))
    tier1 = pair_first.where(usable("f.merchant_name")).select(
        "okey", "bkey", F.array(F.trim("f.merchant_name")).alias("t1"))
    named = rows.where(usable("merchant_name")).select("okey", "source_row", F.trim("merchant_name").alias("m"))
    firsts = named.groupBy("okey", "m").agg(F.min("source_row").alias("source_row"))
    tier2 = firsts.groupBy("okey").agg(F.sort_array(F.collect_list(F.struct("source_row", "m"))).alias("l")) \
        .select("okey", F.transform("l", lambda x: x["m"]).alias("t2"))
    out = requests.join(tier1, ["okey", "bkey"], "left").join(tier2, "okey", "left")
    return out.select(
        "outlet", "branch",
        F.coalesce("t1", "t2", F.array("outlet")).alias("merchants"),
        F.when(F.col("t1").isNotNull(), 1).when(F.col("t2").isNotNull(), 2).otherwise(3).alias("tier"))


def substrings(c: Column) -> Column:
    """Every substring of ``c``, the empty one included (for exact contains-joins on names)."""
    n = F.length(c)
    parts = F.flatten(F.transform(F.sequence(F.lit(1), F.greatest(n, F.lit(1))), lambda i: F.transform(
        F.sequence(F.lit(1), F.greatest(n - i + 1, F.lit(1))), lambda size: F.substring(c, i, size))))
    return F.array_distinct(F.concat(parts, F.array(F.lit(""))))


def lookup_owner(outlets: DataFrame, roster: DataFrame, outlet_col: str = "outlet") -> DataFrame:
    """Owner per outlet: first exact roster name match, else first containing name, else '-'.

    Names are compared trimmed and in lower case.  A containing name is one
    that has the outlet among its substrings, so both steps are equi-joins.
    """
    names = roster.select("source_row", lower_trim("nama_outlet").alias("name"), "owner") \
        .where(F.col("name").isNotNull())
    keyed = outlets.select(outlet_col, lower_trim(outlet_col).alias("okey"))
    row = F.min(F.struct("source_row", "owner"))
    exact = names.groupBy(F.col("name").alias("okey")).agg(row.alias("e"))
    open_ = keyed.select("okey").distinct().join(exact, "okey", "left_anti")
    parts = names.groupBy("name").agg(row.alias("r")).select("r.*", F.explode(substrings(F.col("name"))).alias("okey"))
    cont = parts.join(open_, "okey", "left_semi").groupBy("okey").agg(row.alias("c"))
    out = keyed.join(exact, "okey", "left").join(cont, "okey", "left")
    chosen = F.coalesce(F.col("e"), F.col("c"))
    return out.select(outlet_col, F.coalesce(chosen["owner"], F.lit("-")).alias("owner"))


def manager_label(c) -> Column:
    """Account-manager label: trimmed, lower-cased, without a leading 'bd ' then 'bd.'."""
    s = lower_trim(c)
    s = F.regexp_replace(s, r"^bd ", "")
    return F.regexp_replace(s, r"^bd\.", "")


def merchants_for_manager(roster: DataFrame, staff: DataFrame, names: DataFrame) -> DataFrame:
    """Roster rows managed under the given manager names (by label or staff account).

    ``names`` has one column ``name``.  A name matching a staff row's label or
    username resolves to that row's username and label; unknown names pass
    through as both.
    """
    st = staff.select(F.col("username"), manager_label("bd").alias("label"),
                      lower_trim("username").alias("ukey"))
    nm = names.select(manager_label("name").alias("nkey"))
    by_label = nm.join(st, nm["nkey"] == st["label"]).select("nkey", "username", "label")
    by_user = nm.join(st, nm["nkey"] == st["ukey"]).select("nkey", "username", "label")
    matched = by_label.unionByName(by_user)
    unknown = nm.join(matched, "nkey", "left_anti").select(
        "nkey", F.col("nkey").alias("username"), F.col("nkey").alias("label"))
    resolved = matched.unionByName(unknown)
    labels = resolved.select(F.col("label").alias("k")).distinct()
    accounts = resolved.select(lower_trim("username").alias("k")).distinct()
    r = roster.withColumns({"_lk": manager_label("bd"), "_ak": lower_trim("nama_pengguna")})
    hit = (r.join(labels, r["_lk"] == labels["k"], "left_semi")
           .unionByName(r.join(accounts, r["_ak"] == accounts["k"], "left_semi")))
    return hit.select("source_row", "bd", "nama_pengguna").distinct()


def assign_staff(roster: DataFrame, staff: DataFrame, default: str = "-") -> DataFrame:
    """Each roster row's account manager (first staff row with its label), with a default.

    GoFood rows without a match fall back to the staff row labelled 'all'.
    """
    st = staff.select("line_no", manager_label("bd").alias("label"), "username", "phone")
    first = st.groupBy("label").agg(F.min(F.struct("line_no", "username", "phone")).alias("s"))
    fallback = first.where(F.col("label") == "all").select(F.col("s").alias("fb"))
    r = roster.select("source_row", manager_label("bd").alias("label"), is_gofood().alias("_go"))
    out = r.join(first, "label", "left")
    out = out.join(F.broadcast(fallback), F.col("_go") & F.col("s").isNull(), "left")
    chosen = F.coalesce(F.col("s"), F.col("fb"))
    return out.select("source_row", F.coalesce(chosen["username"], F.lit(default)).alias("staff_username"),
                      F.coalesce(chosen["phone"], F.lit(default)).alias("staff_phone"))


def shopee_live_accounts(roster: DataFrame) -> DataFrame:
    return roster.where(F.coalesce((F.col("aplikasi") == "ShopeeFood") & (F.col("status") == "Live"),
                                   F.lit(False)))


def week_ranges(first_monday: str, last_monday: str) -> Column:
    """Monday-to-Sunday weeks as an array of (start, end) structs."""
    starts = F.sequence(F.to_date(F.lit(first_monday)), F.to_date(F.lit(last_monday)),
                        F.expr("INTERVAL 7 DAYS"))
    return F.transform(starts, lambda d: F.struct(d.alias("start"), F.date_add(d, 6).alias("end")))


def pending_work(roster: DataFrame, manifest: DataFrame, first_monday: str, last_monday: str) -> DataFrame:
    """Platform, account and week triples still lacking a report fetched after the week ended."""
    acct = F.trim("nama_pengguna")
    expected = (live_grab(roster).select(F.lit("grab").alias("platform"), acct.alias("account"))
                .unionByName(shopee_live_accounts(roster).select(F.lit("shopee").alias("platform"),
                                                                 acct.alias("account")))
                .where(usable("account")).distinct())
    weeks = expected.select("platform", "account", F.explode(week_ranges(first_monday, last_monday)).alias("w"))
    weeks = weeks.select("platform", "account", "w.start", "w.end",
                         F.concat(F.date_format("w.start", "yyyyMMdd"), F.lit("_"),
                                  F.date_format("w.end", "yyyyMMdd")).alias("range_key"))
    weeks = weeks.withColumn("key", F.concat("account", F.lit("::"), "range_key"))
    done = manifest.select(F.col("source").alias("platform"), "key", "fetched_at")
    pending = weeks.join(done, (weeks["platform"] == done["platform"]) & (weeks["key"] == done["key"])
                         & (done["fetched_at"] >= F.date_add(weeks["end"], 1).cast("timestamp_ntz")),
                         "left_anti")
    return pending.select("platform", "account", "range_key")


def report_windows_for(rows: DataFrame, time_col: str, presets: dict) -> DataFrame:
    """One row per input row and preset window (start_date, end_date)."""
    arr = F.array(*[F.struct(F.lit(k).alias("preset"), s.alias("start_date"), e.alias("end_date"))
                    for k, (s, e) in presets.items()])
    return rows.select("*", F.explode(arr).alias("_w")).select(*rows.columns, "_w.*")


def first_roster_row(roster: DataFrame, key: Column, cols: list[str]) -> DataFrame:
    """The first roster row (by source_row) per key, with ``cols``."""
    return roster.where(key.isNotNull()).groupBy(key.alias("key")).agg(
        F.min(F.struct("source_row", *cols)).alias("f")).select("key", *[F.col(f"f.{c}").alias(c) for c in cols])


def outlet_label(outlet: str = "nama_outlet", branch=None) -> Column:
    """'outlet_branch' with spaces as '_' (branch: cabang, else brand)."""
    b = branch if branch is not None else F.coalesce(F.col("cabang"), F.col("brand"))
    text = F.concat_ws(" ", F.trim(F.col(outlet)), F.trim(b))
    return F.regexp_replace(text, " ", "_")


def fan_out_accounts(ledger: DataFrame, roster: DataFrame) -> DataFrame:
    """Each account's export rows copied to every live Grab outlet of that account.

    A ledger row belongs to the account of the roster row with its store ID;
    it is then repeated once per outlet of the account, labelled
    'outlet_branch'.  Adaptive execution broadcasts the
    roster's sides where they are small.
    """
    live = live_grab(roster).select(F.trim("store_id").alias("store_id"), login_account().alias("account"),
                                    "source_row", outlet_label().alias("label"))
    store_account = live.groupBy("store_id").agg(F.min_by("account", "source_row").alias("account"))
    outlets = live.select("account", "label").distinct()
    rows = ledger.withColumn("store_id", F.trim("store_id"))
    rows = rows.join(store_account, "store_id")
    return rows.join(outlets, "account")


def contact_key(email: str = "email", phone: str = "phone") -> Column:
    """Normalised email when it holds '@', else the normalised phone."""
    from kedai.functions.text import normalize_email, normalize_phone
    e = F.trim(F.col(email))
    return F.when(F.coalesce(e.contains("@"), F.lit(False)), normalize_email(email)) \
        .otherwise(normalize_phone(phone))


def store_directory(roster: DataFrame) -> DataFrame:
    """Contact-keyed store directory of GoFood roster rows.

    Store-ID cells are split on ',', ';', '/', '\\' and '|'.  Per contact key
    (and per outlet-name key plus contact) the distinct store IDs are listed
    in roster order, each with the branch of its first row; ``name`` is the
    first non-empty outlet name.  Rows with a blank platform or status pass.
    """
    from kedai.functions.text import name_key
    plat = lower_trim("aplikasi")
    stat = lower_trim("status")
    rows = roster.where((plat.isNull() | (plat == "") | (plat == "gofood"))
                        & (stat.isNull() | (stat == "") | (stat == "live")))
    rows = rows.select("source_row", contact_key().alias("contact"), F.trim("nama_outlet").alias("name"),
                       name_key("nama_outlet").alias("nkey"), F.coalesce(F.trim("cabang"), F.lit("")).alias("cabang"),
                       F.posexplode(F.split(F.coalesce(F.col("store_id"), F.lit("")), r"[,;/\\|]")).alias("pos", "id"))
    rows = rows.withColumn("id", F.trim("id")).where(F.col("contact").isNotNull() & (F.col("contact") != ""))
    ids = rows.where(F.col("id") != "")

    def directory(kind: str, key: Column) -> DataFrame:
        keyed = rows.withColumn("key", key).where(F.col("key").isNotNull())
        names = keyed.where(F.col("name").isNotNull() & (F.col("name") != "")).groupBy("key").agg(
            F.min_by("name", F.struct("source_row", "pos")).alias("name"))
        firsts = ids.withColumn("key", key).where(F.col("key").isNotNull()).groupBy("key", "id").agg(
            F.min(F.struct("source_row", "pos", "cabang")).alias("f"))
        lists = firsts.groupBy("key").agg(F.sort_array(F.collect_list(F.struct(
            F.col("f.source_row"), F.col("f.pos"), F.col("id"), F.col("f.cabang")))).alias("l"))
        keys = keyed.select("key").distinct()
        return keys.join(names, "key", "left").join(lists, "key", "left").select(
            F.lit(kind).alias("kind"), "key", "name",
            F.coalesce(F.transform("l", lambda x: F.struct(x["id"].alias("id"), x["cabang"].alias("cabang"))),
                       F.array().cast("array<struct<id:string,cabang:string>>")).alias("store_ids"))
    by_contact = directory("contact", F.col("contact"))
    by_name = directory("name_contact", F.when(F.col("nkey") != "", F.concat_ws("|", "nkey", "contact")))
    return by_contact.unionByName(by_name)


def suffixes(c: Column, min_len: int = 1) -> Column:
    """All suffixes of ``c`` at least ``min_len`` long."""
    n = F.length(c)
    return F.transform(F.sequence(F.lit(1), F.greatest(n - min_len + 1, F.lit(1))), lambda i: F.substring(c, i, 1 << 20))


def match_contacts(requests: DataFrame, directory: DataFrame, order_col: str = "dir_row") -> DataFrame:
    """Match request contacts to directory keys: exact key, else a suffix match either way.

    ``requests`` has ``request_id`` and ``contact`` (normalised);
    ``directory`` has ``key`` and ``order_col`` (directory order).  The
    suffix match is two equi-joins on generated suffixes, never a pairwise
    comparison.  Unmatched requests keep a null key.
    """
    req = requests.where(F.col("contact").isNotNull() & (F.col("contact") != ""))
    d = directory.select("key", order_col)
    exact = req.join(d, req["contact"] == d["key"]).select("request_id", "key", order_col, F.lit(1).alias("rank"))
    req_sfx = req.select("request_id", F.explode(F.array_distinct(suffixes(F.col("contact")))).alias("sfx"))
    dir_is_suffix = req_sfx.join(d, req_sfx["sfx"] == d["key"]).select("request_id", "key", order_col)
    dir_sfx = d.select("key", order_col, F.explode(F.array_distinct(suffixes(F.col("key")))).alias("sfx"))
    req_is_suffix = req.join(dir_sfx, req["contact"] == dir_sfx["sfx"]).select("request_id", "key", order_col)
    suffix = dir_is_suffix.unionByName(req_is_suffix).withColumn("rank", F.lit(2))
    best = exact.unionByName(suffix).groupBy("request_id").agg(
        F.min(F.struct("rank", order_col, "key")).alias("b"))
    return requests.join(best, "request_id", "left").select(
        *requests.columns, F.col("b.key").alias("matched_key"),
        F.when(F.col("b.rank") == 1, "exact").when(F.col("b.rank") == 2, "suffix").alias("match"))


def expand_account_stores(roster: DataFrame) -> DataFrame:
    """Each GoFood account (contact email) expanded to its stores.

    An account's stores are the GoFood roster rows sharing its email; a row
    naming a store ID expands to that store only.  The outlet name is the
    branch unless blank or 'Tanpa Cabang', else the outlet name.  An account
    without any store keeps its roster row with a null store.
    """
    go = live_gofood(roster).select("source_row", F.lower(F.trim("email")).alias("account"),
                                    F.trim("store_id").alias("store_id"), "nama_outlet", "cabang")
    stores = go.where(usable("store_id")).select(
        "account", F.col("store_id").alias("listed_id"), F.col("nama_outlet").alias("listed_name"),
        F.col("cabang").alias("listed_branch"))
    j = go.join(stores, (go["account"] == stores["account"])
                & (~usable("store_id") | (go["store_id"] == stores["listed_id"])), "left").drop(stores["account"])
    branch = F.trim("listed_branch")
    resolved = F.when(branch.isNotNull() & (branch != "") & (F.lower(branch) != "tanpa cabang"), branch) \
        .otherwise(F.coalesce("listed_name", "nama_outlet"))
    return j.select("source_row", "account", F.coalesce("listed_id", "store_id").alias("store_id"),
                    F.when(F.col("listed_id").isNotNull(), resolved).otherwise(F.col("nama_outlet")).alias("outlet_name"),
                    F.coalesce("listed_branch", "cabang").alias("cabang")).distinct()


def roster_gaps(roster: DataFrame, orders: DataFrame) -> DataFrame:
    """Stores where roster and sales disagree: ``platform, store_id, finding, orders``.

    ``orders`` has ``platform``, ``store_id`` and ``order_id``.  A store with
    orders is 'unlisted' without a roster row on its platform and 'not live'
    without a live one; a live store without orders has 'no sales'.
    """
    label = F.regexp_replace(F.lower("aplikasi"), r"\s", "")
    platform = F.coalesce(*(F.when(label.contains(p), p) for p in ("grab", "shopee", "gofood")))
    live = F.coalesce(lower_trim("status") == "live", F.lit(False))
    listed = roster.select(platform.alias("platform"), nullif_unusable("store_id").alias("store_id"), live.alias("live")).dropna(subset=["platform", "store_id"])
    listed = listed.groupBy("platform", "store_id").agg(F.max("live").alias("live"))
    sold = orders.select("platform", nullif_unusable("store_id").alias("store_id"), F.trim("order_id").alias("order_id")).where("store_id is not null and order_id <> ''")
    sold = sold.groupBy("platform", "store_id").agg(F.count_distinct("order_id").alias("orders"))
    finding = (F.when(F.col("orders").isNull(), F.when(F.col("live"), "no sales")).when(F.col("live").isNull(), "unlisted").when(~F.col("live"), "not live"))
    both = sold.join(listed, ["platform", "store_id"], "full").withColumn("finding", finding).where("finding is not null")
    return both.select("platform", "store_id", "finding", F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"))
