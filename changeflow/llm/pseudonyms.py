"""Format-preserving pseudonyms for personal data in texts.

Card numbers, phone and social security numbers, dates, IPv4 addresses,
e-mail addresses and long hexadecimal secrets are each replaced by another
value of the same format: a keyed permutation of all values of that format,
computed by a Feistel network. Equal values become equal pseudonyms in every
document, different values different ones. Numbers are validated first (check
digit, octets, calendar), and stay valid.

Everything is made of built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
#: Symbols permuted together at most; halves then fit into 64-bit numbers.
GROUP = 20

EMAIL = r"(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
SECRET = r"(?<![0-9A-Za-z])(?=[a-fA-F]*[0-9])[0-9a-fA-F]{32,}(?![0-9A-Za-z])"
DATE = r"(?<![\w./-])(?:\d{4}-\d\d-\d\d|\d\d([./])\d\d\1\d{4})(?![\w/-]|\.\d)"
ADDRESS = r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\w)"
#: An unbroken run, groups of 4-6-5 or 4-6-4, or four and more groups of 4, which may hold a card beside other
#: numbers; a last group of 3 is a security code or the end of a card of 19 digits.
CARD = r"(?<![\w.+-])(?:\d{13,19}|" + "|".join(
    rf"\d{{4}}{s}\d{{6}}{s}\d{{4,5}}|\d{{4}}(?:{s}\d{{4}}(?!{s}\d{{6}}{s}\d{{4,5}}(?!\d))){{3,}}(?:{s}\d{{3}}(?!\.\d|[ .-]?\())?" for s in " -"
) + r")(?![\w-])"
PHONE = (
    r"(?<![\w+(])(?:\+?\d{1,3}[ .-]?)?\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{3,4}(?!\w)"
    r"|(?<!\w)\+\d{1,3}(?:[ .-]?\d{2,4}){2,5}(?!\w)"
    r"|(?<![\w-])\d{3}-\d{2,3}-\d{4}(?![\w-])"
)
ANY = "|".join(f"(?:{p})" for p in (EMAIL, SECRET, DATE, ADDRESS, CARD, PHONE))


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _number(text: Column, radix: int) -> Column:
    return F.coalesce(F.conv(text, radix, 10).cast("long"), F.lit(0))


def _noise(key: str, *parts: Column) -> Column:
    """60 keyed pseudorandom bits."""
    return F.conv(F.substring(F.sha2(F.concat_ws("|", F.lit(key), *parts).cast("binary"), 256), 1, 15), 16, 10).cast("long")


def permute_symbols(code: Column, radix: int, key: str) -> Column:
    """A keyed permutation of the strings of each length over ``radix`` symbols (0-9, A-Z)."""

    def group(part: Column, tweak: Column) -> Column:
        n = F.length(part)
        left = F.floor(n / 2).cast("int")

        def turn(halves: Column, i: Column) -> Column:
            size = F.when(i % 2 == 0, left).otherwise(n - left)
            base = F.conv(F.concat(F.lit("1"), F.repeat(F.lit("0"), size)), radix, 10).cast("long")
            mixed = F.pmod(_number(halves["a"], radix) + _noise(key, tweak, n, i, halves["b"]) % base, base)
            return F.struct(halves["b"].alias("a"), F.lpad(F.conv(mixed.cast("string"), 10, radix), size, "0").alias("b"))

        start = F.struct(F.substring(part, F.lit(1), left).alias("a"), F.substring(part, left + 1, n).alias("b"))
        return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn, lambda h: F.concat(h["a"], h["b"]))

    n = F.length(code)
    groups = F.ceil(n / GROUP).cast("int")
    cut = lambda i: F.floor(i * n / groups).cast("int")
    return F.array_join(F.transform(F.sequence(F.lit(0), groups - 1), lambda i: group(F.substring(code, cut(i) + 1, cut(i + 1) - cut(i)), i)), "")


def _refill(value: Column, symbols: str, code: Column) -> Column:
    """``value`` with its characters of class ``symbols`` replaced by those of ``code``, in order and case."""
    symbol = f"[{symbols}]"
    between = F.split(value, symbol)

    def put(old: Column, new: Column, no_capitals: Column) -> Column:
        return F.when(old.rlike("[a-z]") | (new.rlike("[A-Z]") & no_capitals), F.lower(new)).otherwise(new)

    def refilled(given: Column) -> Column:
        news = F.regexp_extract_all(given["code"], F.lit("."), F.lit(0))
        placed = F.zip_with(F.regexp_extract_all(value, F.lit(symbol), F.lit(0)), news, lambda old, new: put(old, new, given["no_capitals"]))
        return F.array_join(F.zip_with(between, F.concat(placed, F.array(F.lit(""))), lambda text, new: F.concat(text, new)), "")

    return _let(F.struct(code.alias("code"), (~value.rlike("[A-Z]")).alias("no_capitals")), refilled)


def luhn_digit(digits: Column) -> Column:
    """The check digit that completes ``digits``."""
    n = F.length(digits)

    def add(total: Column, i: Column) -> Column:
        d = F.substring(digits, i, F.lit(1)).cast("int") * F.when((n - i) % 2 == 0, 2).otherwise(1)
        return total + F.when(d > 9, d - 9).otherwise(d)

    return F.aggregate(F.sequence(F.lit(1), n), F.lit(0), add, lambda total: ((10 - total % 10) % 10).cast("string"))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _card_places(value: Column) -> Column:
    """``at`` and ``size`` of the cards in a match of ``CARD``: in groups of 4, the first four that pass the check digit, and so on."""
    fours = value.rlike(r"^\d{4}(?:[ -]\d{4}){3}")
    steps = F.when(fours, F.floor((F.length(value) - 19) / 5)).otherwise(0).cast("int")
    place = lambda at, size: F.struct(at.cast("int").alias("at"), size.cast("int").alias("size"))
    tried = F.concat(F.transform(F.sequence(F.lit(0), steps), lambda i: place(5 * i, F.when(fours, 19).otherwise(F.length(value)))), F.array(place(F.lit(0), F.length(value))))

    def valid(digits: Column) -> Column:
        n = F.length(digits)
        return (n <= 19) & (luhn_digit(F.substring(digits, F.lit(1), n - 1)) == F.substring(digits, n, F.lit(1)))

    def add(found: Column, new: Column) -> Column:
        last = F.try_element_at(found, F.lit(-1))
        free = new["at"] >= F.coalesce(last["at"] + last["size"], F.lit(0))
        return F.when(free & valid(_digits(F.substring(value, new["at"] + 1, new["size"]))), F.concat(found, F.array(new))).otherwise(found)

    return F.aggregate(tried, F.array().cast("array<struct<at:int,size:int>>"), add)


def _cards(value: Column, key: str) -> Column:
    def replace(text: Column, place: Column) -> Column:
        old = F.substring(value, place["at"] + 1, place["size"])
        digits = _digits(old)
        body = permute_symbols(F.substring(digits, F.lit(1), F.length(digits) - 1), 10, f"{key}|card")
        new = _refill(old, "0-9", _let(body, lambda b: F.concat(b, luhn_digit(b))))
        return F.concat(F.substring(text, F.lit(1), place["at"]), new, F.substring(text, place["at"] + place["size"] + 1, F.length(text)))

    return F.aggregate(_card_places(value), value, replace)


def _address(value: Column, key: str) -> Column:
    octets = F.split(value, r"\.")
    valid = ~F.exists(octets, lambda o: o.cast("int") > 255)
    code = F.array_join(F.transform(octets, lambda o: F.lpad(F.hex(o.cast("long")), 2, "0")), "")
    new = _let(
        permute_symbols(code, 16, f"{key}|address"),
        lambda c: F.array_join(F.transform(F.sequence(F.lit(0), F.lit(3)), lambda i: F.conv(F.substring(c, i * 2 + 1, F.lit(2)), 16, 10)), "."),
    )
    return F.when(valid, new).otherwise(value)


def _date(value: Column, key: str) -> Column:
    """Days are permuted within a hundred years from a year ending in 30: 75 x 487 days, or 92 x 397 without a 400th year."""
    iso = value.substr(5, 1) == "-"
    parts = F.when(iso, value).otherwise(F.concat_ws("-", value.substr(7, 4), value.substr(4, 2), value.substr(1, 2)))

    def moved(day: Column) -> Column:
        century = 1930 + 100 * F.floor((F.year(day) - 1930) / 100)
        first = F.make_date(century.cast("int"), F.lit(1), F.lit(1))
        long = F.pmod(century + 70, F.lit(400)) == 0
        high, low = F.when(long, 75).otherwise(92), F.when(long, 487).otherwise(397)

        def turn(s: Column, i: Column) -> Column:
            a = (s["a"] + _noise(f"{key}|date", century, i, F.lit("a"), s["b"]) % high) % high
            return _let(a, lambda x: F.struct(x.alias("a"), ((s["b"] + _noise(f"{key}|date", century, i, F.lit("b"), x) % low) % low).alias("b")))

        days = F.datediff(day, first)
        start = F.struct(F.floor(days / low).cast("long").alias("a"), (days % low).cast("long").alias("b"))
        return F.date_add(first, F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS // 2)), start, turn, lambda s: (s["a"] * low + s["b"]).cast("int")))

    def written(day: Column) -> Column:
        mark = value.substr(3, 1)
        return F.when(iso, F.date_format(day, "yyyy-MM-dd")).otherwise(
            F.concat(F.date_format(day, "dd"), mark, F.date_format(day, "MM"), mark, F.date_format(day, "yyyy"))
        )

    return F.coalesce(_let(_let(F.try_to_date(parts, "yyyy-MM-dd"), moved), written), value)


def _coded(value: Column, symbols: str, radix: int, key: str) -> Column:
    return _refill(value, symbols, permute_symbols(F.upper(F.regexp_replace(value, f"[^{symbols}]", "")), radix, key))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one matched value; values that fail validation stay as they are."""
    user = F.substring_index(value, "@", 1)
    whole = lambda pattern: value.rlike(f"^(?:{pattern})$")
    return (
        F.when(value.contains("@"), F.concat(_coded(user, "0-9A-Za-z", 36, f"{key}|email"), F.substring(value, F.length(user) + 1, F.length(value))))
        .when(whole(SECRET), _coded(value, "0-9A-Fa-f", 16, f"{key}|secret"))
        .when(whole(DATE), _date(value, key))
        .when(whole(ADDRESS), _address(value, key))
        .when(whole(CARD), _cards(value, key))
        .otherwise(_coded(value, "0-9", 10, f"{key}|phone"))
    )


def pseudonymize(documents: DataFrame, key: str, text_column: str = "text") -> DataFrame:
    """Replace personal data in every whole text, and count it in ``n_replaced``.

    All other characters stay as they are; a null text stays null, with count
    0. Other columns pass through; one called ``n_replaced`` is replaced.
    Keep ``key`` secret: with it, pseudonyms can be reversed.
    """
    some = F.col(text_column).rlike("[0-9@]")  # all formats have a digit or an @
    found = documents.drop("n_replaced").withColumns(
        {"_found": F.when(some, F.regexp_extract_all(text_column, F.lit(ANY), F.lit(0))), "_between": F.when(some, F.split(text_column, ANY))}
    )
    given = found.withColumn("_given", F.transform("_found", lambda v: pseudonym(v, key)))
    joined = F.array_join(F.zip_with("_between", F.concat("_given", F.array(F.lit(""))), lambda a, b: F.concat(a, b)), "")
    several = lambda v: (F.length(v) >= 39) & v.rlike(f"^(?:{CARD})$")  # two cards in groups of 4 take 39 characters
    each = F.zip_with("_found", "_given", lambda a, b: F.when(a == b, 0).when(several(a), F.size(_card_places(a))).otherwise(1))
    changed = F.aggregate(each, F.lit(0), lambda total, n: total + n)
    return (
        given.withColumns({text_column: F.when(F.size("_found") > 0, joined).otherwise(F.col(text_column)), "n_replaced": F.greatest(F.lit(0), F.coalesce(changed, F.lit(0)))})
        .drop("_found", "_between", "_given")
    )
