"""Spark-native entity resolution for supplier feeds of cities and hotels.

Raw supplier messages are cleaned, validated, resolved in arrival order
against a growing master catalog (exact keys, trigram similarity, a radius
search and a weighted fuzzy score), stored first-wins per supplier key, and
reported on. Every step is a DataFrame job; see README.md.
"""

from catalink.config import MatchConfig

__all__ = ["MatchConfig"]


def _ship_by_value() -> None:
    """Pickle this package's functions by value, so Python workers run the
    Arrow helpers without needing the package installed on every host."""
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
