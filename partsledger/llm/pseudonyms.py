"""Replace personal numbers, dates and addresses by format-preserving pseudonyms.

A found value is validated first: card numbers by their check digit, IPv4
addresses by their octets, dates by the calendar. A keyed Feistel network then
permutes it within its own format: a card number becomes another valid card
number with the same separators, a date another date. The permutation is
one-to-one, so equal values get equal pseudonyms in every document and
different values stay different, while only the key's holder can undo it.

=========  ==============================================================
email      letters and digits before the @ (lower case); the domain stays
card       13 to 19 digits with a valid check digit
phone      all digits but a country code
tax id     the digits of a 3-2-4 number
ip         a dotted IPv4 address
date       year-month-day from 1900 to 2099
key        access keys and hexadecimal secrets of 16 characters or more
=========  ==============================================================

A NULL text stays NULL. Numbers that fail validation stay as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partsledger.llm.text import let

EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
IP = r"(?<![0-9.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?!\.?[0-9])"
DATE = r"(?<![0-9-])(?:19|20)[0-9]{2}-[0-9]{2}-[0-9]{2}(?![0-9-])"
TAX_ID = r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"
PHONE = r"(?<![0-9])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])"
CARD = r"(?<![0-9A-Za-z])[0-9](?:[ -]?[0-9]){12,18}(?![0-9A-Za-z])"
ACCESS_KEY = r"(?<![0-9A-Za-z])AKIA[0-9A-Z]{16}(?![0-9A-Za-z])"
HEX_KEY = r"(?<![0-9A-Za-z])(?=[0-9]*[a-f])(?=[a-f]*[0-9])[0-9a-f]{16,}(?![0-9A-Za-z])"
ANY = "|".join((EMAIL, IP, DATE, TAX_ID, PHONE, CARD, ACCESS_KEY, HEX_KEY))

ROUNDS = 8
# Characters permuted at once: two halves whose values fit a long in base 36.
BLOCK = 22
FIRST_DAY = "1900-01-01"
# The dates that are permuted: 200 times 365 days from the first one.
DAY_SIDES = (200, 365)


def _permute(left: Column, right: Column, left_size: Column, right_size: Column, key: Column) -> Column:
    """Keyed one-to-one map on pairs of numbers below two sizes: each round shifts one side by a hash of the other."""

    def shift(turn: Column, other: Column, size: Column) -> Column:
        digest = F.sha2(F.concat_ws("|", key, turn, other, left_size, right_size), 256)
        return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint") % size

    def step(acc: Column, turn: Column) -> Column:
        even = turn % 2 == 0
        return F.struct(
            F.when(even, (acc["l"] + shift(turn, acc["r"], left_size)) % left_size).otherwise(acc["l"]).alias("l"),
            F.when(even, acc["r"]).otherwise((acc["r"] + shift(turn, acc["l"], right_size)) % right_size).alias("r"),
        )

    start = F.struct(left.cast("bigint").alias("l"), right.cast("bigint").alias("r"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, step)


def _permute_block(block: Column, base: int, key: Column) -> Column:
    half = F.floor(F.char_length(block) / 2).cast("int")
    rest = F.char_length(block) - half

    def number(part: Column) -> Column:
        return F.coalesce(F.conv(part, base, 10).cast("bigint"), F.lit(0))

    def size(length: Column) -> Column:
        return F.round(F.pow(F.lit(float(base)), length)).cast("bigint")

    moved = _permute(number(F.substring(block, F.lit(1), half)), number(F.substring(block, half + 1, rest)), size(half), size(rest), key)

    def written(part: Column, length: Column) -> Column:
        return F.lpad(F.lower(F.conv(part.cast("string"), 10, base)), length, "0")

    return let(moved, lambda m: F.concat(F.when(half > 0, written(m["l"], half)).otherwise(""), written(m["r"], rest)))


def _permute_text(text: Column, base: int, key: Column) -> Column:
    """Permute a string of digits of ``base``, block by block."""
    blocks = F.regexp_extract_all(text, F.lit(f".{{1,{BLOCK}}}"), F.lit(0))
    return F.array_join(F.transform(blocks, lambda b: _permute_block(b, base, key)), "")


def _refill(shape: Column, characters: Column, kind: str) -> Column:
    """``shape`` with its characters of class ``kind`` replaced in order by ``characters``."""
    return F.array_join(
        F.transform(
            F.sequence(F.lit(1), F.char_length(shape)),
            lambda i: let(
                F.substring(shape, i, F.lit(1)),
                lambda c: F.when(
                    c.rlike(kind), F.substring(characters, F.regexp_count(F.substring(shape, F.lit(1), i), F.lit(kind)), F.lit(1))
                ).otherwise(c),
            ),
        ),
        "",
    )


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _check_digit(payload: Column) -> Column:
    """The digit that makes ``payload`` a valid card number."""

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(payload, -i, F.lit(1)).cast("int")
        doubled = F.when(i % 2 == 1, digit * 2).otherwise(digit)
        return total + F.floor(doubled / 10).cast("int") + doubled % 10

    total = F.aggregate(F.sequence(F.lit(1), F.char_length(payload)), F.lit(0), add)
    return ((10 - total % 10) % 10).cast("string")


def _payload(digits: Column) -> Column:
    return F.substring(digits, F.lit(1), F.char_length(digits) - 1)


def _card(value: Column, key: Column) -> Column:
    def renumber(digits: Column) -> Column:
        return let(_permute_text(_payload(digits), 10, key), lambda p: _refill(value, F.concat(p, _check_digit(p)), "[0-9]"))

    return let(_digits(value), lambda d: F.when(F.concat(_payload(d), _check_digit(_payload(d))) == d, renumber(d)).otherwise(value))


def _phone(value: Column, key: Column) -> Column:
    country = F.regexp_extract(value, r"^\+[0-9]{1,3}(?=[ .(-])", 0)
    rest = F.substring(value, F.char_length(country) + 1, F.char_length(value))
    return F.concat(country, let(rest, lambda r: _refill(r, _permute_text(_digits(r), 10, key), "[0-9]")))


def _ip(value: Column, key: Column) -> Column:
    octets = F.transform(F.split(value, r"\."), lambda o: o.cast("int"))

    def moved(o: Column) -> Column:
        side = F.lit(1 << 16).cast("bigint")
        pair = _permute(o[0] * 256 + o[1], o[2] * 256 + o[3], side, side, key)
        return let(pair, lambda p: F.concat_ws(".", *[F.floor(p[s] / 256) if high else p[s] % 256 for s in "lr" for high in (True, False)]))

    return let(octets, lambda o: F.when(F.array_max(o) < 256, moved(o)).otherwise(value))


def _date(value: Column, key: Column) -> Column:
    years, days = DAY_SIDES
    day = F.datediff(F.try_to_date(value, "yyyy-MM-dd"), F.lit(FIRST_DAY).cast("date"))

    def moved(d: Column) -> Column:
        pair = _permute(F.floor(d / days), d % days, F.lit(years).cast("bigint"), F.lit(days).cast("bigint"), key)
        return let(pair, lambda p: F.date_format(F.date_add(F.lit(FIRST_DAY).cast("date"), (p["l"] * days + p["r"]).cast("int")), "yyyy-MM-dd"))

    return let(day, lambda d: F.when(d.between(0, years * days - 1), moved(d)).otherwise(value))


def _email(value: Column, key: Column) -> Column:
    local = F.lower(F.substring_index(value, "@", 1))
    name = F.regexp_replace(local, "[^a-z0-9]", "")
    return F.concat(_refill(local, _permute_text(name, 36, key), "[a-z0-9]"), F.lit("@"), F.substring_index(value, "@", -1))


def pseudonym(value: Column, key: Column) -> Column:
    """The pseudonym of one found value; the value itself if it doesn't pass validation."""

    def whole(pattern: str) -> Column:
        return value.rlike(f"^(?:{pattern})$")

    return (
        F.when(value.contains("@"), _email(value, key))
        .when(whole(IP), _ip(value, key))
        .when(whole(DATE), _date(value, key))
        .when(whole(TAX_ID), _refill(value, _permute_text(_digits(value), 10, key), "[0-9]"))
        .when(whole(PHONE), _phone(value, key))
        .when(whole(CARD), _card(value, key))
        .when(whole(ACCESS_KEY), F.concat(F.lit("AKIA"), F.upper(_permute_text(F.lower(F.substring(value, 5, 16)), 36, key))))
        .otherwise(_permute_text(value, 16, key))
    )


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with pseudonyms in ``text``, and ``n_pseudonyms``, the number of values replaced.

    ``key`` is the secret of the permutation. Other columns pass through.
    """
    docs = docs.drop("n_pseudonyms", "_found", "_made")
    # Few texts hold a digit or an @; only those are searched for values.
    found = F.when(F.col("text").rlike("[0-9@]"), F.regexp_extract_all("text", F.lit(ANY), F.lit(0))).otherwise(F.array().cast("array<string>"))
    made = F.transform("_found", lambda v: pseudonym(v, F.lit(key)))
    between = F.split("text", ANY, -1)
    replaced = F.array_join(F.zip_with(between, F.concat("_made", F.array(F.lit(""))), lambda a, b: F.concat(a, b)), "")
    changed = F.size(F.filter(F.zip_with("_found", "_made", lambda a, b: a != b), lambda x: x))
    return (
        docs.withColumn("_found", found)
        .withColumn("_made", made)
        .withColumns({"text": F.when(F.size("_found") > 0, replaced).otherwise(F.col("text")), "n_pseudonyms": changed.cast("long")})
        .drop("_found", "_made")
    )
