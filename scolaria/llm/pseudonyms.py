"""Personal data replaced by keyed pseudonyms of the same format.

Card, phone, social security and bank account numbers, IPv4 addresses and dates
are permuted by a Feistel network over exactly the values of their format, so
a card number stays a valid card number and a date a date, two values never
collapse into one, and one value gets one pseudonym in all documents. Without
the key a pseudonym cannot be turned back. Mail and IPv6 addresses and secret
tokens get a keyed hash in a like shape, however they are spelled.

Dates are those with a year of four digits, as numbers or with an English month,
from the year 98 to 9912; one stays within 200 years. Phone numbers are American
ones, those after + and a country code, and those of 9 to 11 digits from 0 on.

All of it is SQL expressions: a text is cut at its matches, each match is
replaced, and the pieces are joined again. Null texts stay null, and rows are
handled one by one, repeated or not. Text outside the matches, and values that
fail validation (a card or account number with wrong check digits, an octet
over 255, 31 February), stay as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8

MAIL = r"(?<![\p{L}\p{N}_.+-])[\p{L}\p{N}_.+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
TOKEN = r"(?<![0-9A-Za-z])(?:[0-9a-f]{28,}|[0-9A-F]{28,})(?![0-9A-Za-z])"
MONTH = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"
DATE = (
    r"(?<![0-9/.-])(?:\d{4}-\d{2}-\d{2}|\d{4}/\d{2}/\d{2}|\d{1,2}([/.-])\d{1,2}\1\d{4})(?![0-9]|[/.-][0-9])"
    rf"|(?<![0-9A-Za-z/.-])(?:\d{{1,2}} {MONTH} \d{{4}}|{MONTH} \d{{1,2}}, \d{{4}})(?![0-9])"
)
IPV6 = (
    r"(?<![0-9A-Za-z:.])(?=[A-Fa-f:]*[0-9])(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}"
    r"|(?=(?:[0-9A-Fa-f]*:){2,7}[0-9A-Fa-f]+(?![0-9A-Za-z:]))(?:[0-9A-Fa-f]{1,4}:){1,6}(?::[0-9A-Fa-f]{1,4}){1,6})(?![0-9A-Za-z:])"
)
IPV4 = r"(?<![0-9.])\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}(?![0-9]|\.[0-9])"
ACCOUNT = r"(?<![0-9A-Za-z])[A-Z]{2}\d{2}(?: ?[0-9A-Z]{4}){2,7}(?: ?[0-9A-Z]{1,3})?(?![0-9A-Za-z])"
CARD = r"(?<![0-9A-Za-z])(?:\d{4}([ -])\d{4}\2\d{4}\2\d{4}|\d{4}[ -]\d{6}[ -]\d{5}|\d{13,19})(?![0-9A-Za-z])"
#: After the country code of North America or another one, or from 0 on.
ABROAD = (
    r"(?<![0-9A-Za-z+])\+(?:1(?:[ ().-]{0,2}\d){10}|[2-9](?:[ ().-]{0,2}\d){7,11})(?![0-9])"
    r"|(?<![0-9A-Za-z.,-])0\d(?:[ .-]?\d){7,9}(?![0-9A-Za-z])"
)
PHONE = r"(?:\+\d{1,3}[ .-]?)?(?<![0-9])(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?![0-9])|(?<![0-9A-Za-z.,-])[2-9]\d{9}(?![0-9A-Za-z])"
SSN = r"(?<![0-9-])\d{3}-\d{2}-\d{4}(?![0-9-])"
ANY = "|".join((MAIL, TOKEN, DATE, IPV6, IPV4, ACCOUNT, CARD, ABROAD, PHONE, SSN))

#: Dates are permuted in spans from this day on, as long as the two halves of a day's number can count.
FIRST_DAY, DAY_HALVES = "1900-01-01", (270, 271)
#: Shapes of dates, how they are read, and how if that gives no date.
DATE_FORMS = [
    (r"\d{4}-\d{2}-\d{2}", "yyyy-MM-dd", None),
    (r"\d{4}/\d{2}/\d{2}", "yyyy/MM/dd", None),
    *[(rf"\d{{2}}[{c}]\d{{2}}[{c}]\d{{4}}", f"dd{c}MM{c}yyyy", f"MM{c}dd{c}yyyy") for c in "/.-"],
    *[(rf"(?:\d[{c}]\d{{1,2}}|\d{{2}}[{c}]\d)[{c}]\d{{4}}", f"d{c}M{c}yyyy", f"M{c}d{c}yyyy") for c in "/.-"],
    (rf"\d{{1,2}} {MONTH} \d{{4}}", "d MMMM yyyy", None),
    (rf"{MONTH} \d{{1,2}}, \d{{4}}", "MMMM d, yyyy", None),
]


def _keyed(key: str, *parts: Column) -> Column:
    return F.sha2(F.concat_ws(":", F.lit(key), *[p.cast("string") for p in parts]), 256)


def feistel(number: Column, high: Column, low: Column, key: str, use: str) -> Column:
    """A permutation of the numbers from 0 to ``high * low`` - 1, one for each ``key`` and ``use``."""

    def step(pair: Column, i: Column) -> Column:
        noise = F.conv(F.substring(_keyed(key, F.lit(use), i, pair["right"]), 1, 15), 16, 10).cast("bigint")
        size = F.when(i % 2 == 0, high).otherwise(low)
        return F.struct(pair["right"].alias("left"), ((pair["left"] + noise % size) % size).alias("right"))

    # Integer division, as a quotient of doubles is not exact beyond 15 digits.
    start = F.struct(((number - number % low) / low).cast("bigint").alias("left"), (number % low).alias("right"))
    rounds = F.array(*[F.lit(i) for i in range(ROUNDS)])
    return F.aggregate(rounds, start, step, lambda pair: pair["left"] * low + pair["right"])


def permute_digits(digits: Column, key: str, use: str) -> Column:
    """Another string of as many digits (up to 18)."""
    n = F.length(digits)
    low = F.rpad(F.lit("1"), F.floor(n / 2).cast("int") + 1, "0").cast("bigint")
    high = F.rpad(F.lit("1"), F.ceil(n / 2).cast("int") + 1, "0").cast("bigint")
    return F.lpad(feistel(digits.cast("bigint"), high, low, key, use).cast("string"), n, "0")


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _with_digits(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced in order, other characters in place."""

    def at(i: Column) -> Column:
        seen = F.length(_digits(F.substring(value, F.lit(1), i)))
        return F.when(F.substring(value, i, F.lit(1)).rlike("[0-9]"), F.substring(digits, seen, F.lit(1))).otherwise(
            F.substring(value, i, F.lit(1))
        )

    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(value)), at), "")


def luhn_sum(digits: Column) -> Column:
    """Sum modulo 10 that is 0 for a valid card number."""
    n = F.length(digits)

    def add(total: Column, i: Column) -> Column:
        d = F.substring(digits, n - i, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 0, d).otherwise(F.when(d > 4, d * 2 - 9).otherwise(d * 2))

    return F.aggregate(F.sequence(F.lit(0), n - 1), F.lit(0), add) % 10


def _card(value: Column, key: str) -> Column:
    """Keeps the first digit and sets a fitting check digit."""
    digits = _digits(value)
    n = F.length(digits)
    inner = permute_digits(F.substring(digits, F.lit(2), n - 2), key, "card")
    unchecked = F.concat(F.substring(digits, 1, 1), inner, F.lit("0"))
    # Named once, as the sum reads its digits many times.
    done = F.transform(
        F.array(unchecked),
        lambda d: F.concat(F.substring(d, F.lit(1), F.length(d) - 1), ((10 - luhn_sum(d)) % 10).cast("string")),
    )[0]
    made = F.transform(F.array(done), lambda d: _with_digits(value, d))[0]
    return F.when(luhn_sum(digits) == 0, made).otherwise(value)


def _phone(value: Column, key: str) -> Column:
    """Keeps the country code. Outside North America the last eight digits change,
    which a number has in common with and without its country code."""
    digits = _digits(value)
    n = F.length(digits)
    own = F.when(value.rlike(r"^(?:\+[2-9]|0)"), 8).otherwise(F.least(n, F.lit(10)))
    new = F.concat(
        F.substring(digits, F.lit(1), n - own), permute_digits(F.substring(digits, n - own + 1, own), key, "phone")
    )
    return F.transform(F.array(new), lambda d: _with_digits(value, d))[0]


def _ipv4(value: Column, key: str) -> Column:
    parts = F.split(value, r"\.")
    number = F.aggregate(parts, F.lit(0).cast("bigint"), lambda n, p: n * 256 + p.cast("bigint"))
    half = F.lit(65536).cast("bigint")
    new = F.transform(
        F.array(feistel(number, half, half, key, "ipv4")),
        lambda n: F.concat_ws(".", *[(F.shiftright(n, s) % 256).cast("string") for s in (24, 16, 8, 0)]),
    )[0]
    return F.when(F.exists(parts, lambda p: p.cast("int") > 255), value).otherwise(new)


def _ipv6(value: Column, key: str) -> Column:
    """A hash of the address's eight groups, in the range kept for examples."""
    halves = F.split(F.lower(value), "::")
    before, after = (F.filter(F.split(F.coalesce(F.get(halves, F.lit(i)), F.lit("")), ":"), lambda g: g != "") for i in (0, 1))
    missing = F.greatest(F.lit(8) - F.size(before) - F.size(after), F.lit(0))
    groups = F.concat(before, F.array_repeat(F.lit("0"), missing), after)
    mark = _keyed(key, F.array_join(F.transform(groups, lambda g: F.lpad(g, 4, "0")), ":"))
    return F.transform(
        F.array(mark), lambda m: F.concat_ws(":", F.lit("2001:db8"), *[F.substring(m, F.lit(1 + 4 * i), F.lit(4)) for i in range(6)])
    )[0]


def account_remainder(account: Column) -> Column:
    """Remainder by 97 of an account number without spaces, 1 if it is valid; letters count from 10."""
    moved = F.concat(F.substring(account, F.lit(5), F.length(account)), F.substring(account, F.lit(1), F.lit(4)))

    def add(rest: Column, letter: Column) -> Column:
        number = F.conv(letter, 36, 10).cast("int")
        return (rest * F.when(number > 9, 100).otherwise(10) + number) % 97

    return F.aggregate(F.filter(F.split(moved, ""), lambda c: c != ""), F.lit(0), add)


def _account(value: Column, key: str) -> Column:
    """Keeps country and letters, permutes the digits and sets fitting check digits."""
    account = F.replace(value, F.lit(" "), F.lit(""))
    digits = _digits(F.substring(account, F.lit(5), F.length(account)))
    # Up to 30 digits, which are more than one number holds.
    parts = [F.substring(digits, F.lit(1 + 15 * i), F.lit(15)) for i in (0, 1)]
    new = F.concat(*[F.when(F.length(p) > 1, permute_digits(p, key, "account")).otherwise(p) for p in parts])
    unchecked = F.transform(F.array(new), lambda d: _with_digits(value, F.concat(F.lit("00"), d)))
    checked = F.transform(
        unchecked,
        lambda v: F.concat(
            F.substring(v, F.lit(1), F.lit(2)),
            F.lpad((F.lit(98) - account_remainder(F.replace(v, F.lit(" "), F.lit("")))).cast("string"), 2, "0"),
            F.substring(v, F.lit(5), F.length(v)),
        ),
    )[0]
    return F.when(account_remainder(account) == 1, checked).otherwise(value)


def _date(value: Column, key: str) -> Column:
    """Another date of the same span, written alike."""
    first, span = F.lit(FIRST_DAY).cast("date"), DAY_HALVES[0] * DAY_HALVES[1]
    high, low = (F.lit(n).cast("bigint") for n in DAY_HALVES)

    def day(form: str | None) -> Column:
        return F.datediff(F.try_to_timestamp(value, F.lit(form)).cast("date"), first).cast("bigint") if form else F.lit(None)

    def moved(number: Column) -> Column:
        place = F.pmod(number, F.lit(span))
        return F.date_add(first, (number - place + feistel(place, high, low, key, "date")).cast("int"))

    def written(date: Column) -> Column:
        text = F.lit(None).cast("string")
        for shape, form, other in DATE_FORMS:
            new = F.date_format(date, form)
            if other:
                # Days up to 12 are written day first, as they would be read, so two dates never become one.
                new = F.when(day(form).isNull() & (F.dayofmonth(date) > 12), F.date_format(date, other)).otherwise(new)
            text = F.when(value.rlike(f"^{shape}$"), new).otherwise(text)
        return text

    number = F.coalesce(*[F.when(value.rlike(f"^{shape}$"), F.coalesce(day(form), day(other))) for shape, form, other in DATE_FORMS])
    new = F.transform(F.transform(F.array(number), moved), written)[0]
    in_four_digits = number.between(-9 * span, 40 * span - 1)
    return F.when(in_four_digits, new).otherwise(value)


def pseudonym(value: Column, key: str) -> Column:
    """What replaces one matched value."""
    mark = _keyed(key, F.lower(value))
    token = F.substring(F.repeat(mark, F.ceil(F.length(value) / 64).cast("int")), F.lit(1), F.length(value))

    def whole(pattern: str) -> Column:
        return value.rlike(f"^(?:{pattern})$")

    return (
        F.when(value.contains("@"), F.concat(F.lit("u"), F.substring(mark, 1, 12), F.lit("@example.com")))
        .when(whole(TOKEN), F.when(value.rlike("[A-F]"), F.upper(token)).otherwise(token))
        .when(whole(DATE), _date(value, key))
        .when(whole(IPV6), _ipv6(value, key))
        .when(whole(IPV4), _ipv4(value, key))
        .when(whole(ACCOUNT), _account(value, key))
        .when(whole(CARD), _card(value, key))
        .otherwise(_phone(value, key))
    )


def pseudonymise(text: Column, key: str) -> Column:
    """``text`` with all personal data replaced."""
    found = F.regexp_extract_all(text, F.lit(ANY), F.lit(0))
    between = F.split(text, ANY)
    joined = F.array_join(
        F.zip_with(between, found, lambda gap, value: F.concat(gap, F.when(value.isNull(), "").otherwise(pseudonym(value, key)))),
        "",
    )
    return F.when(text.rlike("@|[0-9]|[a-fA-F]{28}"), joined).otherwise(text)


def mask_documents(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``docs`` with personal data in one column replaced, other columns unchanged."""
    return docs.withColumn(text_col, pseudonymise(F.col(text_col), key))
