"""Lenient date/time patterns.

A contract format such as ``yyyy-MM-dd HH:mm:ss zzz`` is accepted the way a lenient JVM
date parser accepts it: every run of a numeric field letter takes optional spaces and any
number of ASCII digits with no range check, a zone run takes optional spaces and a zone,
every other character must appear as written, and text after the match is ignored.

Each format becomes one anchored regular expression (a literal, so Spark compiles it
once per task), and parsing becomes plain column arithmetic: no Python in the data path.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMERIC_FIELDS = "yMdHmsS"
ZONE_FIELDS = "zZ"

# SQL timestamps run from the year 1 to the year 9999.
EARLIEST_MILLIS, LATEST_MILLIS = -62_135_596_800_000, 253_402_300_799_999

# Zone abbreviations the loader knows, as offsets from UTC in minutes.
ZONE_OFFSETS_MINUTES = {
    "EST": -300, "EDT": -240,
    "CST": -360, "CDT": -300,
    "MST": -420, "MDT": -360,
    "PST": -480, "PDT": -420,
}

_ZONE = ("[+-][0-9]{4}|(?:GMT|UTC)(?:[+-][0-9]{1,2}:[0-9]{2})?|"
         + "|".join(ZONE_OFFSETS_MINUTES))


@dataclass(frozen=True)
class LenientPattern:
    fmt: str
    regex: str
    groups: dict[str, int]  # field letter -> capture group (first run wins)


def _tokens(fmt: str) -> list[tuple[str, str]]:
    """Split a format into ('field', letters) and ('text', chars) tokens."""
    out: list[tuple[str, str]] = []
    i = 0
    while i < len(fmt):
        ch = fmt[i]
        if ch == "'":
            end = fmt.find("'", i + 1)
            if end == i + 1:
                out.append(("text", "'"))
                i += 2
                continue
            if end < 0:
                end = len(fmt)
            out.append(("text", fmt[i + 1:end]))
            i = end + 1
            continue
        if ch in NUMERIC_FIELDS or ch in ZONE_FIELDS:
            j = i
            while j < len(fmt) and fmt[j] == ch:
                j += 1
            out.append(("field", fmt[i:j]))
            i = j
            continue
        out.append(("text", ch))
        i += 1
    return out


def _literal(text: str) -> str:
    return "".join(c if c.isalnum() else "\\" + c if c.isascii() else re.escape(c) for c in text)


def lenient_pattern(fmt: str) -> LenientPattern:
    parts = ["\\A"]
    groups: dict[str, int] = {}
    n = 0
    for kind, text in _tokens(fmt):
        if kind == "text":
            parts.append(_literal(text))
            continue
        n += 1
        groups.setdefault(text[0], n)
        if text[0] in ZONE_FIELDS:
            parts.append(f" *({_ZONE})")
        else:
            parts.append(" *([0-9]+)")
    return LenientPattern(fmt, "".join(parts), groups)


def matches(value: Column, fmt: str) -> Column:
    """True when ``value`` starts with a lenient match of ``fmt``."""
    return value.rlike(lenient_pattern(fmt).regex)


def _days_from_civil_sql(y: str, m: str, d: str) -> str:
    """SQL for days since 1970-01-01 of a proleptic Gregorian date (m in 1..12)."""
    y2 = f"({y} - CASE WHEN {m} <= 2 THEN 1 ELSE 0 END)"
    era = f"floor({y2} / 400)"
    yoe = f"({y2} - {era} * 400)"
    doy = f"(floor((pmod({m} + 9, 12) * 153 + 2) / 5) + {d} - 1)"
    doe = f"({yoe} * 365 + floor({yoe} / 4) - floor({yoe} / 100) + {doy})"
    return f"({era} * 146097 + {doe} - 719468)"


def _zone_minutes_sql(zone: str) -> str:
    gmt = r"\A(?:GMT|UTC)([+-])([0-9]{1,2}):([0-9]{2})"
    cases = " ".join(f"WHEN {zone} = '{name}' THEN {minutes}"
                     for name, minutes in ZONE_OFFSETS_MINUTES.items())
    return (rf"(CASE WHEN {zone} RLIKE r'\A[+-][0-9]{{4}}\z' THEN "
            f"(CASE WHEN substring({zone}, 1, 1) = '-' THEN -1 ELSE 1 END) * "
            f"(cast(substring({zone}, 2, 2) AS INT) * 60 + cast(substring({zone}, 4, 2) AS INT)) "
            f"WHEN {zone} RLIKE r'{gmt}' THEN "
            f"(CASE WHEN regexp_extract({zone}, r'{gmt}', 1) = '-' THEN -1 ELSE 1 END) * "
            f"(cast(regexp_extract({zone}, r'{gmt}', 2) AS INT) * 60 + "
            f"cast(regexp_extract({zone}, r'{gmt}', 3) AS INT)) "
            f"WHEN {zone} IN ('GMT', 'UTC') THEN 0 {cases} END)")


def parse_lenient_sql(value: str, fmt: str) -> str:
    """SQL for the instant a lenient parse of ``value`` (a SQL expression) gives, or null.

    Starts at 1 January 00:00 of year y (1970 without y), then adds M-1 months, d-1 days,
    H hours, m minutes, s seconds and S milliseconds, each field read as a whole number,
    and finally subtracts the zone offset (UTC without a zone field).  An instant outside the
    years 1 to 9999 is null.

    The text is matched once, into an array of its fields; the one-element ``transform`` calls
    name intermediate results so that each is computed once.
    """
    pat = lenient_pattern(fmt)
    regex = pat.regex.replace("'", "\\'")
    letters = list(pat.groups)
    found = f"split(regexp_replace({value}, r'{regex}[\\s\\S]*', '{'|'.join(f'${pat.groups[c]}' for c in letters)}'), '[|]')"

    def field(letter: str, default: int) -> str:
        if letter not in pat.groups:
            return f"CAST({default} AS BIGINT)"
        # Fields of more than 12 digits lie outside any timestamp and become null.
        return f"CAST(try_cast(f[{letters.index(letter)}] AS DECIMAL(12, 0)) AS BIGINT)"

    zone_letter = next((c for c in ZONE_FIELDS if c in pat.groups), None)
    zone = f"f[{letters.index(zone_letter)}]" if zone_letter else "'UTC'"
    fields = (f"named_struct('y', {field('y', 1970)}, 'mo', {field('M', 1)} - 1, 'd', {field('d', 1)} - 1, "
              f"'h', {field('H', 0)}, 'mi', {field('m', 0)}, 's', {field('s', 0)}, 'ms', {field('S', 0)}, "
              f"'zone', CAST({_zone_minutes_sql(zone)} AS BIGINT) * 60000)")
    month = ("named_struct('y', p.y + floor(p.mo / 12), 'mo', pmod(p.mo, 12) + 1, 'd', p.d, 'h', p.h, 'mi', p.mi, "
             "'s', p.s, 'ms', p.ms, 'zone', p.zone)")
    days = f"({_days_from_civil_sql('q.y', 'q.mo', '1')} + q.d)"
    seconds = (f"try_add(try_multiply({days}, 86400), try_add(try_add(try_multiply(q.h, 3600), "
               f"try_multiply(q.mi, 60)), q.s))")
    millis = f"try_subtract(try_add(try_multiply({seconds}, 1000), q.ms), q.zone)"
    steps = f"transform(transform(transform(array({found}), f -> {fields}), p -> {month}), q -> {millis})"
    within = f"get(filter({steps}, x -> x BETWEEN {EARLIEST_MILLIS} AND {LATEST_MILLIS}), 0)"
    return f"(CASE WHEN {value} RLIKE r'{regex}' THEN timestamp_millis({within}) END)"


def parse_any_sql(value: str, fmt: str, formats) -> str:
    """SQL for a lenient parse when the format varies per row: one branch per format."""
    branches = " ".join(f"WHEN {fmt} = '{f}' THEN {parse_lenient_sql(value, f)}"
                        for f in sorted(set(formats)))
    return f"(CASE {branches} END)" if branches else "CAST(NULL AS TIMESTAMP)"


def parse_lenient(value_column: str, fmt: str) -> Column:
    """Column form of :func:`parse_lenient_sql` over a named column."""
    return F.expr(parse_lenient_sql(f"`{value_column}`", fmt))
