"""Format-preserving pseudonyms for personal data in texts.

Card, phone and social security numbers, IPv4 addresses and dates are checked
first (Luhn digit, ranges, calendar) and then permuted within their format by a
keyed Feistel network, so a value stays valid, and equal values get the same
pseudonym in every document.  E-mail addresses and secrets have no format worth
keeping and become keyed tags.  Everything is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innkeep.llm.line_rules import let

ROUNDS = 8

EMAIL = r"(?<![\w.+%-])[\w.+%-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
SECRET = (r"\bAKIA[0-9A-Z]{16}\b|(?<![A-Za-z])(?i:password|passwd|token|secret|api[_-]?key)\s{0,2}[=:]\s{0,2}"
          r"(?:\"[^\"\s]{8,}\"|'[^'\s]{8,}'|[^\s\"']{8,})")
ADDRESS = r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)"
PHONE = r"(?<![\w+])\+?\d{1,3}[ .-]?\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{3,4}(?!\d)|(?<![\w+(])\(?\d{3}\)?[ .-]\d{3}[ .-]\d{4}(?!\d)|(?<![\w+])\+\d(?:[ .-]?\d|[ .-]?\(\d{1,4}\)){7,14}(?!\d)"
SOCIAL = r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])"
DATE = r"(?<![\w/.-])(?:\d{4}-\d{2}-\d{2}|\d{2}[/.]\d{2}[/.]\d{4})(?![\w/-])"
CARD = r"(?<![\w-])\d(?:[ -]?\d){12,18}(?![\w-])"
ANY = "|".join((EMAIL, SECRET, ADDRESS, PHONE, SOCIAL, DATE, CARD))

#: Days from 1900-01-01 to 2099-12-31 and their two factors.
DAYS, DAY_FACTORS = 73049, (17, 4297)


def _keyed(key: str, kind: str, *parts: Column) -> Column:
    digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), *[p.cast("string") for p in parts]), 256)
    return F.conv(F.substring(digest, 1, 12), 16, 10).cast("bigint")


def permute(high: Column, low: Column, high_size: Column, low_size: Column, key: str, kind: str) -> Column:
    """A keyed permutation of the pairs below ``high_size`` and ``low_size``."""
    def step(s: Column, i: Column) -> Column:
        return (F.when(i % 2 == 0, F.struct(F.pmod(s["a"] + _keyed(key, kind, i, s["b"]), high_size).alias("a"), s["b"].alias("b")))
                .otherwise(F.struct(s["a"].alias("a"), F.pmod(s["b"] + _keyed(key, kind, i, s["a"]), low_size).alias("b"))))
    start = F.struct(high.cast("bigint").alias("a"), low.cast("bigint").alias("b"))
    return F.aggregate(F.array(*[F.lit(i) for i in range(ROUNDS)]), start, step)


def permute_digits(digits: Column, key: str, kind: str) -> Column:
    """Another string of as many digits (2 to 30)."""
    half = F.floor(F.length(digits) / 2).cast("int")
    rest = F.length(digits) - half
    size = lambda n: F.rpad(F.lit("1"), n + 1, "0").cast("bigint")
    mixed = permute(F.substring(digits, F.lit(1), half).cast("bigint"), F.substring(digits, half + 1, rest).cast("bigint"),
                    size(half), size(rest), key, kind)
    return let(mixed, lambda m: F.concat(F.lpad(m["a"].cast("string"), half, "0"), F.lpad(m["b"].cast("string"), rest, "0")))


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _refill(form: Column, digits: Column) -> Column:
    """``form`` with its digits replaced in order."""
    return F.array_join(F.transform(F.split(form, ""), lambda c, i: F.when(
        c.rlike("[0-9]"), F.substring(digits, F.length(_digits(F.substring(form, F.lit(1), i + 1))), F.lit(1))).otherwise(c)), "")


def luhn_sum(digits: Column) -> Column:
    """Sum of digits, every second one from the right but the last doubled."""
    return F.aggregate(F.transform(F.split(F.reverse(digits), ""), lambda c, i: F.when(
        i % 2 == 0, c.cast("int")).otherwise(F.when(c.cast("int") > 4, c.cast("int") * 2 - 9).otherwise(c.cast("int") * 2))),
        F.lit(0), lambda a, b: a + F.coalesce(b, F.lit(0)))


def _card(found: Column, key: str) -> Column:
    def replaced(digits: Column) -> Column:
        body = permute_digits(F.substring(digits, F.lit(1), F.length(digits) - 1), key, "card")
        full = let(body, lambda b: F.concat(b, F.pmod(-luhn_sum(F.concat(b, F.lit("0"))), F.lit(10)).cast("string")))
        return F.when(luhn_sum(digits) % 10 == 0, let(full, lambda d: _refill(found, d))).otherwise(found)
    return let(_digits(found), replaced)


def _address(found: Column, key: str) -> Column:
    def replaced(parts: Column) -> Column:
        n = [parts[i].cast("int") for i in range(4)]
        mixed = permute(n[0] * 256 + n[1], n[2] * 256 + n[3], F.lit(65536), F.lit(65536), key, "address")
        joined = let(mixed, lambda m: F.concat_ws(".", *[
            x.cast("string") for x in (F.floor(m["a"] / 256), m["a"] % 256, F.floor(m["b"] / 256), m["b"] % 256)]))
        return F.when(F.greatest(*n) <= 255, joined).otherwise(found)
    return let(F.split(found, r"\."), replaced)


def _date(found: Column, key: str) -> Column:
    # With slashes the day comes first unless the second number can be no month.
    month_first = found.contains("/") & (F.substring(found, 4, 2) > "12")
    form = (F.when(found.contains("-"), "yyyy-MM-dd").when(month_first, "MM/dd/yyyy")
            .when(found.contains("/"), "dd/MM/yyyy").otherwise("dd.MM.yyyy"))
    first = F.lit("1900-01-01").cast("date")

    def replaced(day: Column) -> Column:
        high, low = DAY_FACTORS
        mixed = permute(F.floor(day / low), day % low, F.lit(high), F.lit(low), key, "date")
        moved = let(mixed, lambda m: F.date_add(first, (m["a"] * low + m["b"]).cast("int")))
        text = F.when(found.contains("-"), F.date_format(moved, "yyyy-MM-dd")).when(
            month_first, F.date_format(moved, "MM/dd/yyyy")).when(
            found.contains("/"), F.date_format(moved, "dd/MM/yyyy")).otherwise(F.date_format(moved, "dd.MM.yyyy"))
        return F.when((day >= 0) & (day < DAYS), text).otherwise(found)
    return let(F.datediff(F.try_to_timestamp(found, form).cast("date"), first), replaced)


def pseudonym(found: Column, key: str) -> Column:
    """What replaces one match of ``ANY``."""
    whole = lambda pattern: found.rlike(f"^(?:{pattern})$")
    tag = lambda kind: F.lower(F.substring(F.sha2(F.concat(F.lit(f"{key}|{kind}|"), found), 256), 1, 12))
    numbers = lambda kind: _refill(found, permute_digits(_digits(found), key, kind))
    return (F.when(whole(EMAIL), F.concat(F.lit("user-"), tag("email"), F.lit("@mail.invalid")))
            .when(whole(SECRET), F.concat(F.lit("[secret-"), tag("secret"), F.lit("]")))
            .when(whole(ADDRESS), _address(found, key))
            .when(whole(SOCIAL), numbers("social"))
            .when(whole(DATE), _date(found, key))
            .when(whole(PHONE), numbers("phone"))
            .otherwise(_card(found, key)))


def replace_personal_data(docs: DataFrame, key: str, column: str = "text") -> DataFrame:
    """``docs`` with the personal data of ``column`` replaced, all else unchanged.

    ``key`` selects the permutation; keep it secret and keep it the same to link
    values across runs.  Numbers that fail their check stay as they are.  Null
    and empty texts stay null and empty; repeated rows get equal results.
    """
    text = F.col(column)
    pieces, found = F.split(text, ANY, -1), F.regexp_extract_all(text, F.lit(ANY), F.lit(0))
    joined = let(F.struct(pieces.alias("p"), found.alias("f")), lambda s: F.concat(
        F.array_join(F.zip_with(s["f"], F.slice(s["p"], F.lit(1), F.size(s["f"])),
                                lambda f, p: F.concat(p, F.coalesce(pseudonym(f, key), f))), ""), F.element_at(s["p"], -1)))
    return docs.withColumn(column, F.when(text.rlike(r"[0-9@=:]") & text.rlike(ANY), joined).otherwise(text))
