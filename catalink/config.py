"""Matching parameters shared by every job."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds, tokens and rule switches.

    The defaults reproduce the behaviour of the service the catalog came from;
    ``state_scope='strict'`` and ``empty_key='never_match'`` are opt-in rules.
    """

    # Textual markers read as "no value" (compared after trimming, lower case).
    null_tokens: tuple[str, ...] = ("n/a", "null", "none", "na", "", "nan")
    # Columns whose values are never turned into nulls by the markers above.
    exempt_columns: tuple[str, ...] = ()
    # Trigram similarity threshold, in percent, compared in integers.
    similarity_pct: int = 85
    # Radius of the hotel search, metres, and the earth radius it uses.
    geo_radius_m: float = 300.0
    search_earth_radius_m: float = 6378168.0
    # Earth radius of the haversine formula.
    haversine_earth_radius_m: float = 6371000.0
    # Composite hotel score: acceptance threshold and weights.
    hotel_score_threshold: float = 72.0
    name_weight: float = 0.7
    street_weight: float = 0.3
    # Name-only hotel candidates kept per row, ranked by similarity.
    name_top_k: int = 10
    # Metres per degree of the bounding-box fallback.
    box_m_per_degree: float = 111000.0
    # 'compat': state does not scope the similarity pass; 'strict': it does.
    state_scope: str = "compat"
    # 'compat': empty keys match each other exactly; 'never_match': they found.
    empty_key: str = "compat"

    @property
    def strict(self) -> bool:
        return self.state_scope == "strict"


DEFAULT = MatchConfig()
STRICT = MatchConfig(state_scope="strict", empty_key="never_match")
