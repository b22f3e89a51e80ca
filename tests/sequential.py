"""Plain one-row-at-a-time implementations of the resolving rules, used as
test oracles for the parallel jobs."""

from __future__ import annotations

from catalink.functions.fuzzy import name_and_street_scores


def trigrams(key: str) -> set[str]:
    if not key:
        return set()
    p = "  " + key + " "
    return {p[i:i + 3] for i in range(len(p) - 2)}


def sim_parts(a: str, b: str) -> tuple[int, int]:
    ta, tb = trigrams(a), trigrams(b)
    return len(ta & tb), len(ta | tb)


def resolve_cities(rows, stored=(), strict=False, never_match_empty=False, pct=85):
    """rows: (ord, key, state, country) in any order; stored: same, founders
    before all rows. Returns {ord: (founder_ord, is_new, confidence)}."""
    masters = [tuple(m) for m in sorted(stored)]
    out = {}
    for ord_, key, state, country in sorted(rows):
        pool = [m for m in masters if m[3] == country]
        if never_match_empty and key == "":
            pool = []
        exact = [m for m in pool if m[1] == key and (state is None or m[2] == state)]
        if exact:
            out[ord_] = (min(exact)[0], False, 100.0)
            continue
        best = None
        for m in pool:
            if strict and state is not None and m[2] != state:
                continue
            inter, union = sim_parts(m[1], key)
            if union and inter * 100 >= union * pct:
                s = inter / union
                if best is None or (-s, m[0]) < (-best[0], best[1]):
                    best = (s, m[0])
        if best:
            out[ord_] = (best[1], False, round(best[0] * 100, 2))
            continue
        masters.append((ord_, key, state, country))
        out[ord_] = (ord_, True, 0.0)
    return out


def earth_distance(lat1, lon1, lat2, lon2, radius=6378168.0):
    import math

    def xyz(la, lo):
        la, lo = math.radians(la), math.radians(lo)
        return (radius * math.cos(la) * math.cos(lo), radius * math.cos(la) * math.sin(lo),
                radius * math.sin(la))
    a, b = xyz(lat1, lon1), xyz(lat2, lon2)
    c = math.dist(a, b)
    r = c / (2 * radius)
    return math.pi * radius if r > 1 else 2 * radius * math.asin(r)


def resolve_hotels(rows, stored=(), pct=85, radius_m=300.0, threshold=72.0, top_k=10):
    """rows/stored: dicts with ord, key, name, street, lat, lon, city_code,
    country. Returns {ord: (founder_ord, is_new, confidence)}."""
    masters = sorted(stored, key=lambda m: m["ord"])
    masters = list(masters)
    out = {}
    for r in sorted(rows, key=lambda x: x["ord"]):
        pool = [m for m in masters if m["country"] == r["country"]]
        if r["lat"] is not None and r["lon"] is not None:
            cands = [m for m in pool if m["lat"] is not None and m["lon"] is not None
                     and earth_distance(r["lat"], r["lon"], m["lat"], m["lon"]) <= radius_m]
        else:
            scoped = pool
            if r["city_code"]:
                scoped = [m for m in pool if m["city_code"] == r["city_code"].upper()]
            ranked = []
            for m in scoped:
                inter, union = sim_parts(m["key"], r["key"])
                if union and inter * 100 >= union * pct:
                    ranked.append((-(inter / union), m["ord"], m))
            ranked.sort(key=lambda t: (t[0], t[1]))
            cands = [t[2] for t in ranked[:top_k]]
        best = None
        for m in sorted(cands, key=lambda m: m["ord"]):
            ns, ss = name_and_street_scores(r["name"], r["street"], m["name"], m["street"])
            score = 0.7 * ns + 0.3 * ss
            if best is None or score > best[0]:
                best = (score, m["ord"])
        if best and best[0] >= threshold:
            out[r["ord"]] = (best[1], False, round(best[0], 2))
        else:
            masters.append(r)
            out[r["ord"]] = (r["ord"], True, 0.0)
    return out
