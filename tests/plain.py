"""Plain one-value-at-a-time versions of the cleaning and validation rules, used to check the jobs."""

from __future__ import annotations

import json
import re
from decimal import Decimal

TOKENS = {"n/a", "null", "none", "na", "", "nan"}
NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def value(text):
    text = None if text is None else text.strip()
    return None if text is None or text.lower() in TOKENS else text


def upper(text):
    return None if text is None else text.upper()


def whole(text):
    """(read, value) of a text that is one JSON value."""
    def no_number(name):
        raise ValueError(name)
    try:
        return True, json.loads(text, parse_constant=no_number)
    except ValueError:
        return False, None


def address(text):
    """(state, object) of a cleaned address text."""
    if text is None:
        return "empty", {}
    read, found = whole(text)
    if read:
        return ("parsed", found) if isinstance(found, dict) else ("not_object", {})
    found = whole(text.replace('""', '"').strip('"'))[1]
    return ("repaired", found) if isinstance(found, dict) else ("failed", {})


def coordinate(found, name, bound):
    """(value, state) of a latitude or longitude."""
    raw = found.get(name)
    if raw is None:
        return None, "missing"
    if isinstance(raw, str) and NUMBER.fullmatch(raw.strip()):
        raw = float(raw)
    if isinstance(raw, bool) or not isinstance(raw, (int, float)):
        return None, "not_number"
    return (float(raw), "ok") if -bound <= raw <= bound else (None, "out_of_range")


def whole_number(text):
    """(bigint or None, whether a number lies outside of bigint)."""
    text = (text or "").strip()
    if not NUMBER.fullmatch(text):
        return None, False
    number = int(Decimal(text))
    return (number, False) if -(1 << 63) <= number < 1 << 63 else (None, True)


def reasons(**rules):
    return sorted(name for name, broken in rules.items() if broken)


def size(text):
    return len(text or "")


def city(row):
    """The validated row of a city message, None when cleaning drops it."""
    v = {c: value(row[c]) for c in ("id", "supplier_id", "city_code", "city_name", "name", "state_code", "country_code")}
    if v["city_name"] is None or v["country_code"] is None:
        return None
    number, outside = whole_number(v["supplier_id"])
    state, country = upper(v["state_code"]), upper(v["country_code"])
    return (row["supplier_name"], number, v["id"], v["city_name"], state, country, v["city_code"], reasons(
        city_name_len=not 1 <= size(v["city_name"]) <= 255, country_len=not 2 <= size(country) <= 10, state_len=size(state) > 50,
        supplier_len=not 1 <= size(row["supplier_name"]) <= 100, supplier_city_id_len=size(v["id"]) > 100,
        city_code_len=size(v["city_code"]) > 50, supplier_id_range=outside))


def hotel(row):
    """The validated row of a hotel message, None when cleaning drops it."""
    v = {c: value(row[c]) for c in ("id", "supplier_id", "supplier_hotel_id", "name", "zone_code", "city_code", "state_code", "country_code", "stars", "type")}
    if v["name"] is None or v["country_code"] is None:
        return None
    number, outside = whole_number(v["supplier_id"])
    stars = int(float(v["stars"])) if v["stars"] and NUMBER.fullmatch(v["stars"]) else None
    key = v["supplier_hotel_id"] or v["id"]
    code, country = upper(v["city_code"]), upper(v["country_code"])
    return (row["supplier_name"], number, key, v["name"], country, code, v["state_code"], v["zone_code"], stars, v["type"], reasons(
        name_len=not 1 <= size(v["name"]) <= 500, country_len=not 2 <= size(country) <= 10, supplier_len=not 1 <= size(row["supplier_name"]) <= 100,
        stars_range=stars is not None and not 0 <= stars <= 7, supplier_hotel_id_len=size(key) > 100, city_code_len=size(code) > 20,
        state_len=size(v["state_code"]) > 50, zone_len=size(v["zone_code"]) > 50, hotel_type_len=size(v["type"]) > 100, supplier_id_range=outside))
