"""Reference helpers for parsing JSON values, resolving URLs and parsing dates."""

import calendar
import datetime as dt
import hashlib
import json
import re
from dataclasses import dataclass
from decimal import Decimal
from urllib.parse import urljoin

INVALID = object()
EPOCH = dt.date(1970, 1, 1)
MONTHS = {
    name.lower()[:size]: number
    for number, name in enumerate(calendar.month_name)
    if name
    for size in (3, 9)
}


@dataclass(frozen=True)
class JsonNumber:
    written: str

    def __bool__(self):
        return Decimal(self.written) != 0


def parse_json(text):
    try:
        return json.loads(
            text or "", parse_int=JsonNumber, parse_float=JsonNumber, parse_constant=int
        )
    except ValueError:
        return INVALID


def parse_json_object(text):
    value = parse_json(text)
    return value if isinstance(value, dict) else None


def compact(value):
    match value:
        case JsonNumber(written):
            return written
        case dict():
            return (
                "{"
                + ",".join(
                    f"{compact(key)}:{compact(item)}" for key, item in value.items()
                )
                + "}"
            )
        case list():
            return "[" + ",".join(map(compact, value)) + "]"
    return json.dumps(value, ensure_ascii=False)


def as_text(value):
    return value if value is None or isinstance(value, str) else compact(value)


def first(values):
    return next(iter(values), None)


def first_truthy(record, keys):
    return as_text(first(filter(None, map(record.get, keys))))


def parse_bigint(text):
    return int(text) if text is not None and -(2**63) <= int(text) < 2**63 else None


def job_key(*parts):
    return hashlib.sha256(
        "|".join((part or "").strip().lower() for part in parts).encode()
    ).hexdigest()


def resolve_url(site_url, link):
    if link is None or re.match("https?://", link):
        return link
    return urljoin(re.sub("/*$", "/", site_url, count=1), re.sub("^/+", "", link))


def _call_or_none(func, *args):
    try:
        return func(*args)
    except (ValueError, OverflowError, KeyError):
        return None


def _date_from_parts(parts):
    month = int(parts["M"]) if parts["M"].isdigit() else MONTHS[parts["M"]]
    time_parts = (int(parts.get(name) or 0) for name in "hms")
    return dt.datetime(int(parts["Y"]), month, int(parts["D"]), *time_parts).date()


def _parse_date_with_pattern(pattern, text):
    fields = {"Y": r"(?P<Y>\d{4})", "N": "(?P<M>[a-z]+)"} | {
        name: rf"(?P<{name}>\d\d?)" for name in "MDhms"
    }
    date_match = re.fullmatch(
        "".join(fields.get(symbol, symbol) for symbol in pattern), text, re.ASCII
    )
    return date_match and _call_or_none(_date_from_parts, date_match.groupdict())


def _add_days(date, days):
    return _call_or_none(lambda: date + dt.timedelta(days=days))


def parse_standard_date(date_text, fetched_at):
    """Return (rule name, date) for the first rule that parses the text, or (None, None)."""
    text = " ".join((date_text or "").lower().split())
    patterns = r"Y-M-D|Y-M-Dth:m:s(\.\d{1,6})?z?|Y-M-D h:m:s|M/D/Y|D/M/Y|D-M-Y|N D, Y|D N Y|Y/M/D".split(
        "|"
    )
    candidates = [
        ("format", _parse_date_with_pattern(pattern, text)) for pattern in patterns
    ]
    if (
        re.fullmatch("[-+.e0-9]+", text)
        and (seconds := _call_or_none(float, text)) is not None
    ):
        candidates.append(("epoch", _add_days(EPOCH, seconds // 86400)))
    for unit, days in dict(day=1, week=7, month=30, year=365).items():
        if relative_match := re.match(f"([0-9]+) ?{unit}s? ?ago", text):
            candidates.append(
                (
                    "relative",
                    _add_days(fetched_at.date(), -days * int(relative_match[1])),
                )
            )
    return first(candidate for candidate in candidates if candidate[1]) or (None, None)


def parse_extended_date(date_text, fetched_at):
    text = (date_text or "").lower()
    parsers = {
        r"\d{4}-\d\d-\d\dt\d\d:\d\d:\d\d[+-]\d\d:\d\d": lambda: dt.datetime.fromisoformat(
            text
        )
        .astimezone(dt.UTC)
        .date(),
        r"\d{13}": lambda: _add_days(EPOCH, int(text) // 86_400_000),
        r"\d{8}": lambda: dt.date.fromisoformat(text),
        r"\d\d\.\d\d\.\d{4}": lambda: dt.date(*map(int, reversed(text.split(".")))),
        "today": fetched_at.date,
        "yesterday": lambda: _add_days(fetched_at.date(), -1),
        "(?s)posted .+": lambda: parse_standard_date(
            text.removeprefix("posted "), fetched_at
        )[1],
    }
    date = first(
        _call_or_none(parser)
        for pattern, parser in parsers.items()
        if re.fullmatch(pattern, text, re.ASCII)
    )
    return date or parse_standard_date(text, fetched_at)[1]
