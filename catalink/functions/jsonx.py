"""JSON columns: whole-text parsing, tolerant repair, typed field access.

Spark's ``parse_json`` stops after the first JSON value and ignores the rest
of the text. A supplier field must be *one* JSON value, so the text is parsed
inside a two-element array with a sentinel second element: the parse only
counts when the array closes right after the sentinel.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from catalink.functions.numbers import PADDED_DECIMAL_RE

_SENTINEL = "⁣catalink-json-end⁣"


def let(value: Column, body) -> Column:
    """Bind ``value`` once and use it many times in ``body``.

    Written as a one-element ``transform``: the optimizer never copies the
    bound expression into each use, so pushed-down filters stay small and
    each parse runs once per evaluation.
    """
    return F.transform(F.array(value), body).getItem(0)


def _wrapped(text: Column) -> Column:
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_SENTINEL}"]')))


def _unwrap(wrapped: Column) -> Column:
    ok = ((F.try_variant_get(wrapped, "$[1]", "string") == F.lit(_SENTINEL))
          & F.try_variant_get(wrapped, "$[2]", "variant").isNull())
    return F.when(ok, F.variant_get(wrapped, "$[0]", "variant"))


def parse_whole(text: Column) -> Column:
    """VARIANT of ``text`` when all of it is one JSON value, else null.

    A JSON ``null`` literal gives a variant null (not SQL NULL).
    """
    return let(_wrapped(text), _unwrap)


def json_kind(v: Column) -> Column:
    """object, array, string, number, boolean or null for a parsed value."""
    def body(x):
        t = F.schema_of_variant(x)
        return (F.when(x.isNull(), F.lit(None))
                .when(t.startswith("OBJECT"), F.lit("object"))
                .when(t.startswith("ARRAY"), F.lit("array"))
                .when(t == "STRING", F.lit("string"))
                .when(t == "BOOLEAN", F.lit("boolean"))
                .when(t == "VOID", F.lit("null"))
                .otherwise(F.lit("number")))
    return let(v, body)


def is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def _opens_object(text: Column) -> Column:
    """Whether a JSON value is an object, told by its first character alone."""
    return F.ltrim(text, F.lit(" \t\n\r")).startswith("{")


def repair_text(text: Column) -> Column:
    """Undo CSV doubled-quote escaping, then strip quote characters at both ends."""
    return F.regexp_replace(F.replace(text, F.lit('""'), F.lit('"')), '^"+|"+$', "")


def _lenient(text: Column, whole: Column) -> Column:
    """struct(state, obj): the tolerant object parse of a text, given its plain parse.

    state: empty (null text), parsed, not_object (valid non-object), repaired
    (an object once doubled quotes are undone and outer quotes stripped),
    failed. obj is the VARIANT object, ``{}`` unless parsed or repaired.
    """
    def result(state, obj=F.parse_json(F.lit("{}"))):
        return F.struct(F.lit(state).alias("state"), obj.alias("obj"))

    def with_repaired(r):
        return let(parse_whole(r), lambda v: F.when(v.isNotNull() & _opens_object(r), result("repaired", v))
                   .otherwise(result("failed")))
    return (F.when(text.isNull(), result("empty"))
            .when(whole.isNotNull() & _opens_object(text), result("parsed", whole))
            .when(whole.isNotNull(), result("not_object"))
            .otherwise(let(repair_text(text), with_repaired)))


def _added(df: DataFrame, value: Column, *names: str) -> DataFrame:
    """Add the fields of a struct as columns. A filter on them stays above the step that computes them, so they are
    computed once a row and not for the filter again."""
    return df.select("*", F.inline(F.array(value)).alias(*names))


def with_object(df: DataFrame, text: str, prefix: str) -> DataFrame:
    """Add ``{prefix}_state`` and ``{prefix}_obj`` (see :func:`_lenient`).

    Every step is a projection of its own, which Spark compiles; bound by :func:`let` they would be interpreted.
    """
    whole = df.withColumn("_wrapped", _wrapped(F.col(text))).withColumn("_whole", _unwrap(F.col("_wrapped"))).drop("_wrapped")
    return _added(whole, _lenient(F.col(text), F.col("_whole")), f"{prefix}_state", f"{prefix}_obj").drop("_whole")


_NUMERIC_KINDS = ("BIGINT", "DOUBLE", "FLOAT", "INT", "SMALLINT", "TINYINT")


def with_coordinate(df: DataFrame, obj: str, key: str, bound: float, out: str) -> DataFrame:
    """Add a latitude or longitude field as ``{out}`` (value) and ``{out}_state``.

    The value is a JSON number, or a string holding a decimal number with
    optional surrounding blanks; it is kept only within [-bound, bound].
    state: missing (absent or JSON null), not_number, out_of_range or ok.
    """
    raw, kind, n = F.col("_raw"), F.col("_kind"), F.col("_number")
    as_text = F.try_variant_get(raw, "$", "string")
    numeric = (F.when(kind.isin(*_NUMERIC_KINDS) | kind.startswith("DECIMAL"), F.try_variant_get(raw, "$", "double"))
               .when((kind == "STRING") & as_text.rlike(PADDED_DECIMAL_RE), F.trim(as_text).try_cast("double")))
    state = (F.when(raw.isNull() | (kind == "VOID"), F.lit("missing"))
             .when(n.isNull() | F.isnan(n), F.lit("not_number"))
             .when((n < -bound) | (n > bound), F.lit("out_of_range"))
             .otherwise(F.lit("ok")))
    value = F.when(n.isNotNull() & ~F.isnan(n) & (n >= -bound) & (n <= bound), n)
    read = (df.withColumn("_raw", F.variant_get(F.col(obj), f"$.{key}", "variant"))
              .withColumn("_kind", F.schema_of_variant(raw)).withColumn("_number", numeric))
    return _added(read.drop(out, f"{out}_state"), F.struct(value, state), out, f"{out}_state").drop("_raw", "_kind", "_number")


def object_keys(obj: Column) -> Column:
    """Sorted top-level keys of a VARIANT object."""
    return F.array_sort(F.map_keys(F.try_variant_get(obj, "$", "map<string,variant>")))


def field_text(obj: Column, key: str) -> Column:
    """A field as text (null when absent or JSON null)."""
    return F.try_variant_get(obj, f"$.{key}", "string")


def strict_object_text(text: Column) -> Column:
    """The text re-written as JSON when it is one JSON object, else null."""
    v = parse_whole(text)
    return F.when(is_object(v), F.to_json(v))


# ---------------------------------------------------------------------------
# NaN / Infinity literals. Standard JSON has no such numbers and Spark's parser
# rejects them; some producers write them anyway. Only texts that contain one
# of the words reach this Arrow-batched helper.
# ---------------------------------------------------------------------------

_SANITIZED = StructType([StructField("replaced", LongType()), StructField("address", StringType())])


def _sanitize_one(text: str | None) -> tuple[int | None, str | None]:
    """Parse with every non-finite literal read as null; count them on the way."""
    literals: list[str] = []
    try:
        value = json.loads(text or "", parse_constant=literals.append)
    except ValueError:
        return None, None
    return (len(literals), json.dumps(value, ensure_ascii=False)) if literals else (None, None)


@F.pandas_udf(_SANITIZED)
def _sanitize_udf(texts: pd.Series) -> pd.DataFrame:
    out = [_sanitize_one(t) for t in texts]
    return pd.DataFrame({"replaced": [o[0] for o in out], "address": [o[1] for o in out]})


def sanitize_non_finite(text: Column) -> Column:
    """struct(replaced, address): NaN/Infinity numbers replaced by null.

    Null fields when the text does not parse or holds no such number.
    """
    candidate = F.when(text.rlike("NaN|Infinity"), text)
    return _sanitize_udf(candidate)


def strict_json_text(text: Column) -> Column:
    """The text re-written as JSON when all of it is one JSON value, else null."""
    return F.to_json(parse_whole(text))
