"""Similar keys against a loop over all pairs."""

import random

import pytest

from catalink.operators.blocking import _signed, similar_keys, with_grams


def _grams(key):
    padded = f"  {key} "
    return {padded[i:i + 3] for i in range(len(padded) - 2)} if key else set()


@pytest.mark.parametrize("pct", [60, 85])
def test_equal_to_all_pairs(spark, pct):
    rng = random.Random(pct)
    keys = {"", "a", "ab"}
    for size in (3, 6, 9, 14, 20, 33, 60):
        word = "".join(rng.choices("abcdefgh", k=size))
        keys |= {word, word + "x", word[1:], word[:-1] + "y", word[:size // 2] + word[size // 2 + 1:], word + word[:size // 5]}
    found = similar_keys(spark.createDataFrame([("FR", k) for k in keys], "c string, key string"), None, ["c"], pct)
    alike = {(a, b) for a in keys for b in keys if a != b and _grams(a) | _grams(b)
             and 100 * len(_grams(a) & _grams(b)) >= pct * len(_grams(a) | _grams(b))}
    assert {(r.key_l, r.key_r) for r in found.collect()} == alike


def test_keys_with_one_common_ending_do_not_meet(spark):
    rng = random.Random(1)
    keys = ["".join(rng.choices("abcdefghijklmnopqrstuvw", k=12)) + "hotel" for _ in range(200)]
    signed = _signed(with_grams(spark.createDataFrame([("FR", k) for k in keys], "c string, key string")), ["c"], 85)
    assert signed.groupBy("sign").count().filter("count > 1").count() < 20
