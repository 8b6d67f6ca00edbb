"""Pseudonyms for personal data that keep its format.

Card numbers, phone numbers, social security numbers, dates and network
addresses are found and validated, then permuted among all values of the same
format by a keyed Feistel network: two halves of the value take turns in being
shifted by a keyed hash of the other. Equal values get equal pseudonyms in all
documents, different values different ones, and only the key leads back. The
local part of an e-mail address has no fixed format and becomes a keyed hash.

Everything is Spark SQL in one pass over each text, without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagscope.llm.columns import UPPER

OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
#: What may be personal data; where two could match, the first counts.
EMAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}"
ADDRESS = rf"(?<![\d.])(?:{OCTET}\.){{3}}{OCTET}(?!\.?\d)"
DATE = r"(?<!\d)(?:\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4}|\d\d\.\d\d\.\d{4})(?!\d)"
PHONE = r"(?<!\d)(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)"
SOCIAL = r"(?<![\d-])\d{3}-\d\d-\d{4}(?![\d-])"
OTHERS = "|".join((EMAIL, ADDRESS, DATE, PHONE, SOCIAL))
UNBROKEN = r"(?<!\d)\d{13,19}(?!\d)"
#: Neighbouring groups of digits; the card numbers among them are told by their checksums.
GROUPS = rf"(?<!\d)\d(?:[ -]?(?!{OTHERS}|{UNBROKEN})\d){{12,}}+"
FOUND = "|".join((OTHERS, UNBROKEN, GROUPS))
#: How card numbers are usually grouped.
USUAL = r"^\d{4}([ -])(?:\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{4,5})[ -]?$"
#: Dates are permuted within this many days from 1900 on, a product of two numbers of like size.
DAYS = (292, 250)
#: An even number of turns, after which both halves are back in place.
TURNS = 10

digits = r"regexp_replace(x, '[^0-9]', '')"


def _hash(key: str, *parts: str) -> str:
    return f"cast(conv(substr(sha2(concat_ws('|', {key}, {', '.join(parts)}), 256), 1, 15), 16, 10) as bigint)"


def _permuted(key: str, kind: str, value: str, high: str, low: str) -> str:
    """SQL for the pseudonym of ``value`` among the numbers below high * low."""
    return (
        f"aggregate(sequence(1, {TURNS}), named_struct('l', {value} div {low}, 'r', {value} % {low}, 'm', {high}, 'n', {low}),"
        f" (s, i) -> named_struct('l', s.r, 'r', pmod(s.l + {_hash(key, f"'{kind}'", 'i', 's.r')} % s.m, s.m), 'm', s.n, 'n', s.m),"
        f" s -> s.l * {low} + s.r)"
    )


def _number(key: str, kind: str, text: str) -> str:
    """SQL for the pseudonym of a string of 2 to 18 digits, of the same length."""
    half = f"cast(pow(10, length({text}) div 2) as bigint)"
    rest = f"cast(pow(10, length({text}) - length({text}) div 2) as bigint)"
    return f"lpad(cast({_permuted(key, kind, f'cast({text} as bigint)', half, rest)} as string), length({text}), '0')"


def _luhn(text: str) -> str:
    """SQL for the sum that a valid card number has divisible by 10."""
    doubled = f"cast(substr({text}, -nth, 1) as int) * (2 - nth % 2)"
    return f"aggregate(sequence(1, length({text})), 0, (sum, nth) -> sum + {doubled} - if({doubled} > 9, 9, 0))"


def _pieces() -> str:
    """SQL for the match ``x`` in pieces, so that each card number among groups of digits is a piece of its own.

    Usual groupings come before others, so that a short number next to a card isn't taken for a part of it.
    """
    span = "array_join(slice(g, i, k), '')"
    valid = f"exists(array(regexp_replace({span}, '[^0-9]', '')), d -> length(d) between 13 and 19 and {_luhn('d')} % 10 = 0)"
    usual = f"transform(g, (y, n) -> element_at(transform(array(n + 1), i -> coalesce(get(filter(array(4, 3), k -> {span} rlike r'{USUAL}' and {valid}), 0), 0)), 1))"
    other = f"get(filter(sequence(1, least(19, size(g) - i + 1)), k -> {valid} and not exists(slice(u, i, k), n -> n > 0)), 0)"
    step = f"coalesce(nullif(element_at(u, i), 0), {other}, 1)"
    cut = (
        "aggregate(sequence(1, size(g)), named_struct('next', 1, 'out', ''), (s, i) -> if(i < s.next,"
        " named_struct('next', s.next, 'out', concat(s.out, element_at(g, i))),"
        f" named_struct('next', i + {step}, 'out', concat(s.out, if(i > 1, '|', ''), element_at(g, i)))), s -> split(s.out, '[|]'))"
    )
    groups = r"regexp_extract_all(x, r'\d+[ -]?', 0)"
    return rf"if(x rlike r'^\d[\d -]{{12,}}$', element_at(transform(array({groups}), g -> element_at(transform(array({usual}), u -> {cut}), 1)), 1), array(x))"


def _refilled(new: str) -> str:
    """SQL for ``x`` with the digits of ``new`` in place of its own, from left to right."""
    return (
        f"aggregate(split(x, ''), named_struct('out', '', 'rest', {new}),"
        " (s, c) -> if(c between '0' and '9', named_struct('out', concat(s.out, substr(s.rest, 1, 1)), 'rest', substr(s.rest, 2)),"
        " named_struct('out', concat(s.out, c), 'rest', s.rest)), s -> s.out)"
    )


def _pseudonym(key: str) -> str:
    """SQL for the pseudonym of the match ``x``; ``x`` itself if it isn't valid."""
    body = f"substr({digits}, 1, length({digits}) - 1)"
    card = _number(key, "card", body)
    last = f"cast(pmod(-{_luhn('concat(c, 0)')}, 10) as string)"
    checked = f"element_at(transform(array({card}), c -> concat(c, {last})), 1)"
    phone = f"concat(substr({digits}, 1, length({digits}) - 10), {_number(key, 'phone', f'substr({digits}, -10)')})"
    octets = "split(x, '[.]')"
    address = " + ".join(f"cast({octets}[{i}] as bigint) * {256 ** (3 - i)}" for i in range(4))
    hidden = f"element_at(transform(array({_permuted(key, 'address', f'({address})', '65536L', '65536L')}), n -> concat_ws('.', n div 16777216, n div 65536 % 256, n div 256 % 256, n % 256)), 1)"
    # Spark builds tables of all Unicode letters for its first lower(), which takes a process half a minute.
    lowered = rf"if(x rlike r'[^\x00-\x7f]', lower(x), translate(x, '{UPPER}', '{UPPER.lower()}'))"
    cases = []
    for pattern, layout in ((r"\d{4}-\d\d-\d\d", "yyyy-MM-dd"), (r"\d\d/\d\d/\d{4}", "dd/MM/yyyy"), (r"\d\d/\d\d/\d{4}", "MM/dd/yyyy"), (r"\d\d\.\d\d\.\d{4}", "dd.MM.yyyy")):
        day = f"cast(datediff(cast(try_to_timestamp(x, '{layout}') as date), date'1900-01-01') as bigint)"
        new = f"date_format(date_add(date'1900-01-01', cast({_permuted(key, 'date', day, f'{DAYS[0]}L', f'{DAYS[1]}L')} as int)), '{layout}')"
        cases.append(f"when x rlike r'^{pattern}$' and {day} between 0 and {DAYS[0] * DAYS[1] - 1} then {new}")
    return f"""case
        when x like '%@%' then concat('user', substr(sha2(concat_ws('|', {key}, 'email', {lowered}), 256), 1, 12), '@', substring_index(x, '@', -1))
        when x rlike r'^{ADDRESS}$' then {hidden}
        {' '.join(cases)}
        when x rlike r'^{DATE}$' then x
        when x rlike r'^{PHONE}$' then {_refilled(phone)}
        when x rlike r'^{SOCIAL}$' then {_refilled(_number(key, 'social', digits))}
        when length({digits}) between 13 and 19 and {_luhn(digits)} % 10 = 0 then {_refilled(checked)}
        else x end"""


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with pseudonyms in its texts, and one more column, ``n_replaced``.

    Keep ``key`` secret and the same for all documents that should stay
    linked. Null stays null with 0 replaced. Numbers that fail their checks
    (card checksum, calendar, address range) are left as they are.
    """
    secret = "'" + key.replace("\\", "\\\\").replace("'", "\\'") + "'"
    text = F.col("text").cast("string")
    some = text.rlike(FOUND)
    old = F.when(some, F.regexp_extract_all(text, F.lit(f"({FOUND})"), F.lit(0)))
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    found = docs.select(row, F.when(some, F.split(text, FOUND, -1)).alias("between"), old.alias("old"))
    pieces = found.withColumn("old", F.expr(f"transform(old, x -> {_pieces()})"))
    new = pieces.withColumn("new", F.expr(f"transform(old, p -> transform(p, x -> {_pseudonym(secret)}))"))
    joined = F.expr("array_join(transform(between, (b, i) -> concat(b, coalesce(array_join(get(new, i), ''), ''))), '')")
    changed = F.expr("size(filter(zip_with(flatten(old), flatten(new), (a, b) -> a <> b), d -> d))")
    columns = [F.coalesce(joined, F.col("row.text").cast("string")).alias(c) if c == "text" else F.col(f"row.`{c}`") for c in docs.columns if c != "n_replaced"]
    return new.select(*columns, F.when(F.col("old").isNull(), 0).otherwise(changed).cast("long").alias("n_replaced"))
