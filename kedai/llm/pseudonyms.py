"""Replacing personal numbers, dates and addresses by pseudonyms of the same format.

A value's digits and letters pass through a keyed Feistel network: halves are
mixed in turn, each character within its own kind.  Such a network can be
undone, so different values keep different pseudonyms and equal values stay
linked across documents.  Only built-in functions are used.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kedai.catalog import table
from kedai.llm.frames import let

#: Each form begins where it can't have begun before, so long unbroken text is read once.
EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}"
ADDRESS = r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?![\d]|\.\d)"
DATE = r"(?<![\d/.-])(?:\d{4}-\d{2}-\d{2}|\d{4}/\d{1,2}/\d{1,2}|\d{1,2}/\d{1,2}/\d{4}|\d{1,2}\.\d{1,2}\.\d{4})(?![\d/-]|\.\d)"
#: Bank account numbers with a country and check digits.
ACCOUNT = r"(?<![A-Za-z0-9])[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])"
CARD = r"(?<![\w.+-])\d(?:[ -]?\d){12,18}(?![\w-])"
PHONE = r"(?<![\w.])\+?\d{0,3}[ -]?\(\d{2,4}\)[ -]?\d{3,4}[ -]?\d{3,4}(?!\w)|(?<![\w.])\+\d{1,3}(?:[ -]?\d{2,4}){2,5}(?!\w)"
#: Numbers without a country's plus sign: a leading zero and 9 to 12 digits, or three, two or three, and four digits.
NATIONAL = (r"(?<![\w.+-])(?:(?=(?:\d[ .-]?){8,11}\d(?![\w-]))0\d{1,4}(?:[ .-]\d{2,8}){1,4}|0[1-9]\d{8,10}"
            r"|(?:1[ .-])?[2-9]\d{2}[ .-]\d{3}[ .-]\d{4}|\d{3}-\d{2}-\d{4})(?![\w-]|\.\d)")
ANY = "|".join((EMAIL, ACCOUNT, ADDRESS, DATE, NATIONAL, CARD, PHONE))
ROUNDS = 8
#: Dates from 1900-01-01 on as a number below 251 * 291; both parts are mixed in turn.
FIRST_DAY, HIGH, LOW = "1900-01-01", 251, 291


def _draw(key: Column, *parts: Column) -> Column:
    return F.sha2(F.concat_ws("|", key, *(p.cast("string") for p in parts)), 256)


def _number(digest: Column, place: Column | int, width: int) -> Column:
    return F.conv(F.substring(digest, place, width) if isinstance(place, int) else digest.substr(place, F.lit(width)), 16, 10).cast("long")


def permute_text(value: Column, key: Column) -> Column:
    """``value`` with digits mapped to digits and letters to letters of the same case."""
    def shifted(text: Column, digest: Column) -> Column:
        def one(i: Column) -> Column:
            c, by = F.ascii(text.substr(i, F.lit(1))), _number(digest, F.pmod(i - 1, F.lit(29)) * 2 + 1, 6)
            ranges = F.when(c.between(48, 57), F.pmod(c - 48 + by, F.lit(10)) + 48).when(c.between(65, 90), F.pmod(c - 65 + by, F.lit(26)) + 65)
            moved = F.char(ranges.when(c.between(97, 122), F.pmod(c - 97 + by, F.lit(26)) + 97))
            return F.coalesce(moved, text.substr(i, F.lit(1)))
        return F.when(F.length(text) > 0, F.array_join(F.transform(F.sequence(F.lit(1), F.length(text)), one), "")).otherwise("")
    half = F.floor(F.length(value) / 2).cast("int")
    start = F.struct(value.substr(F.lit(1), half).alias("a"), value.substr(half + 1, F.length(value)).alias("b"))

    def turn(s: Column, r: Column) -> Column:
        digest = _draw(key, r, F.when(r % 2 == 0, s["a"]).otherwise(s["b"]))
        return F.struct(F.when(r % 2 == 0, s["a"]).otherwise(shifted(s["a"], digest)).alias("a"), F.when(r % 2 == 0, shifted(s["b"], digest)).otherwise(s["b"]).alias("b"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn, lambda s: F.concat(s["a"], s["b"]))


def permute_pair(high: Column, low: Column, highs: int, lows: int, key: Column) -> Column:
    """A struct ``a, b`` that stands for the pair; a bijection on ``highs`` times ``lows`` pairs."""
    def turn(s: Column, r: Column) -> Column:
        by = _number(_draw(key, r, F.when(r % 2 == 0, s["a"]).otherwise(s["b"])), 1, 12)
        return F.struct(F.when(r % 2 == 0, s["a"]).otherwise(F.pmod(s["a"] + by, F.lit(highs))).alias("a"), F.when(r % 2 == 0, F.pmod(s["b"] + by, F.lit(lows))).otherwise(s["b"]).alias("b"))
    start = F.struct(high.cast("long").alias("a"), low.cast("long").alias("b"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn)


def luhn_sum(digits: Column) -> Column:
    """Sum of the digits with every second one from the right, the last excluded, doubled."""
    def one(i: Column) -> Column:
        d = F.substring(F.reverse(digits), 1, 100).substr(i, F.lit(1)).cast("int")
        return F.when(i % 2 == 0, d * 2 - F.when(d > 4, 9).otherwise(0)).otherwise(d)
    return F.aggregate(F.transform(F.sequence(F.lit(1), F.length(digits)), one), F.lit(0), lambda a, b: a + b)


def _refill(form: Column, signs: Column, kind: str = "0-9") -> Column:
    """``form`` with its digits, or what else ``kind`` names, replaced by ``signs`` in order."""
    def one(i: Column) -> Column:
        c = form.substr(i, F.lit(1))
        return F.when(c.rlike(f"[{kind}]"), signs.substr(F.length(F.regexp_replace(form.substr(F.lit(1), i), f"[^{kind}]", "")), F.lit(1))).otherwise(c)
    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(form)), one), "")


def _remainder(text: Column) -> Column:
    """By 97, of the number that ``text`` makes with A as 10 and Z as 35."""
    def step(r: Column, i: Column) -> Column:
        code = F.ascii(text.substr(i, F.lit(1)))
        return F.when(code > 57, r * 100 + code - 55).otherwise(r * 10 + code - 48) % 97
    return F.aggregate(F.sequence(F.lit(1), F.length(text)), F.lit(0), step)


def _account(value: Column, key: Column) -> Column:
    """Account numbers keep their country and get right check digits."""
    signs = F.regexp_replace(value, " ", "")
    country, check, body = F.left(signs, F.lit(2)), signs.substr(3, 2), signs.substr(F.lit(5), F.length(signs))

    def made(new: Column) -> Column:
        digits = F.lpad((98 - _remainder(F.concat(new, country, F.lit("00")))).cast("string"), 2, "0")
        return _refill(value, F.concat(country, digits, new), "A-Z0-9")
    return F.when(_remainder(F.concat(body, country, check)) == 1, let(permute_text(body, key), made)).otherwise(value)


def _card(value: Column, digits: Column, key: Column) -> Column:
    def checked(body: Column) -> Column:
        return F.concat(body, F.pmod(-luhn_sum(F.concat(body, F.lit("0"))), F.lit(10)).cast("string"))
    body = permute_text(F.left(digits, F.length(digits) - 1), key)
    return F.when(luhn_sum(digits) % 10 == 0, _refill(value, let(body, checked))).otherwise(value)


def _date(value: Column, key: Column) -> Column:
    """Dates that end with the year are read day first, or month first where only that is a date, and keep their order."""
    part, mark = F.split(value, "[-/.]"), F.regexp_extract(value, "[-/.]", 0)

    def parsed(year: int, month: int, day: int) -> Column:
        return F.try_to_date(F.concat_ws("-", part[year], part[month], part[day]), "yyyy-M-d")
    year_first, day_first, short = F.length(part[0]) == 4, parsed(2, 1, 0).isNotNull(), value.rlike("(?:^|[-/.])[0-9](?:[-/.]|$)")

    def moved(day: Column) -> Column:
        pair = permute_pair(F.floor(day / LOW), day % LOW, HIGH, LOW, key)
        date = F.date_add(F.lit(FIRST_DAY).cast("date"), let(pair, lambda p: p["a"] * LOW + p["b"]).cast("int"))

        def written(*forms: str) -> Column:
            return F.concat(*(x for f in forms for x in (mark, F.when(short, F.date_format(date, f[:1] if f != "yyyy" else f)).otherwise(F.date_format(date, f)))))
        text = F.when(year_first, written("yyyy", "MM", "dd")).when(day_first, written("dd", "MM", "yyyy")).otherwise(written("MM", "dd", "yyyy"))
        return F.when(day.between(0, HIGH * LOW - 1), text.substr(F.lit(2), F.length(text))).otherwise(value)
    found = F.when(year_first, parsed(0, 1, 2)).otherwise(F.coalesce(parsed(2, 1, 0), parsed(2, 0, 1)))
    return let(F.date_diff(found, F.lit(FIRST_DAY).cast("date")), moved)


def _address(value: Column, key: Column) -> Column:
    part = F.transform(F.split(value, "\\."), lambda p: p.cast("int"))
    moved = permute_pair(part[0] * 256 + part[1], part[2] * 256 + part[3], 65536, 65536, key)
    text = let(moved, lambda p: F.concat_ws(".", *(x.cast("string") for x in (F.floor(p["a"] / 256), p["a"] % 256, F.floor(p["b"] / 256), p["b"] % 256))))
    return F.when(F.array_max(part) < 256, text).otherwise(value)


def pseudonym(value: Column, key: Column) -> Column:
    """The pseudonym of one found value; values that aren't valid stay as they are."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    name, host = F.substring_index(value, "@", 1), F.substring_index(value, "@", -1)
    made = (F.when(value.contains("@"), F.concat(permute_text(F.lower(name), key), F.lit("@"), host))
            .when(value.rlike("^[A-Z]"), _account(value, key))
            .when(value.rlike(f"^(?:{ADDRESS})$"), _address(value, key))
            .when(value.rlike(f"^(?:{DATE})$"), _date(value, key))
            .when(value.rlike(f"^(?:{CARD})$"), let(digits, lambda d: _card(value, d, key)))
            .otherwise(_refill(value, permute_text(digits, key))))
    return F.coalesce(made, value)


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with personal values in ``text`` replaced, and ``n_replaced``.

    Card numbers need a right check digit and get one again; dates and internet
    addresses must exist.  Null and empty texts stay as they are.
    """
    found, between, secret = F.regexp_extract_all("text", F.lit(ANY), F.lit(0)), F.split("text", ANY, -1), F.lit(key)

    def joined(values: Column) -> Column:
        new = F.transform(values, lambda v: pseudonym(v, secret))
        pieces = F.zip_with(between, F.concat(new, F.array(F.lit(""))), lambda a, b: F.concat(a, F.coalesce(b, F.lit(""))))
        changed = F.size(F.filter(F.zip_with(values, new, lambda a, b: a != b), lambda x: x))
        return F.when(F.size(values) > 0, F.struct(F.array_join(pieces, "").alias("text"), changed.cast("long").alias("n")))
    out = docs.withColumn("_made", let(found, joined))
    return out.withColumn("text", F.coalesce("_made.text", "text")).withColumn("n_replaced", F.coalesce("_made.n", F.lit(0).cast("long"))).drop("_made")


def pseudonymous_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents with pseudonyms for personal values.

    The session's ``kedai.pseudonym.key`` links values across runs.  Without it, each
    run draws a key that nobody keeps, so its pseudonyms can't be undone.
    """
    return pseudonymise(table(spark, root, "documents"), spark.conf.get("kedai.pseudonym.key", None) or secrets.token_hex(32))
