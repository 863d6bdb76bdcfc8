"""Column expressions shared by the jobs. All are built-in Spark expressions, so they stay inside
whole-stage code generation; none is a Python UDF."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000
# A plain decimal number as text: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def seeded_bits(seed: int | str, key: str | Column) -> Column:
    """First 32 bits of md5('<seed>:<key>') as a non-negative long; the key is written in plain decimal."""
    text = F.concat(F.lit(f"{seed}:"), col(key).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")


def seeded_uniform(seed: int | str, key: str | Column) -> Column:
    """A reproducible uniform number in [0, 1) per key: `seeded_bits` over 2^32.

    It depends only on the seed and the key, so samples and splits built on it are the same on every
    cluster layout, partitioning and file order.
    """
    return seeded_bits(seed, key) / F.lit(4294967296.0)


def hour_of_day(epoch_ms: str | Column) -> Column:
    """UTC hour of day (0-23) of an epoch-millisecond value, independent of the session time zone."""
    return F.pmod(F.floor(col(epoch_ms) / F.lit(MS_PER_HOUR)), F.lit(24)).cast("int")


def hour_start(epoch_ms: str | Column) -> Column:
    """The epoch-millisecond value truncated to its UTC hour, as a timestamp."""
    ms = col(epoch_ms)
    return F.timestamp_millis(ms - F.pmod(ms, F.lit(MS_PER_HOUR)))


def elapsed_days(later_ms: str | Column, earlier_ms: str | Column) -> Column:
    """Fractional days between two epoch-millisecond values, not truncated."""
    return (col(later_ms) - col(earlier_ms)) / F.lit(float(MS_PER_DAY))


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes null; other values pass unchanged."""
    x = col(c)
    return F.when(~F.isnan(x), x)


def is_missing(c: str | Column) -> Column:
    """True for null and NaN."""
    x = col(c)
    return x.isNull() | F.isnan(x)


def has_action(feedback: str | Column, action: str = "Liked") -> Column:
    """True when the action array holds the exact string; null or empty arrays give false."""
    return F.coalesce(F.array_contains(col(feedback), F.lit(action)), F.lit(False))


def ratio_half_up(num: str, den: str, places: int = 4) -> Column:
    """num / den rounded half up to `places` decimals, computed exactly from integer counts.

    Both arguments are column names of integral columns; a zero denominator gives 0.
    """
    scale = 10 ** places
    n, d = f"CAST(`{num}` AS BIGINT)", f"CAST(`{den}` AS BIGINT)"
    return F.expr(
        f"CASE WHEN {d} = 0 THEN 0.0D "
        f"ELSE CAST(({n} * {2 * scale} + {d}) div (2 * {d}) AS DOUBLE) / {scale}.0D END"
    )


def normalize_query(q: str | Column) -> Column:
    """Unicode lower case, trimmed, inner white-space runs reduced to one space."""
    lowered = F.lower(col(q))
    squeezed = F.regexp_replace(lowered, r"(?U)\s+", " ")
    return F.regexp_replace(squeezed, r"^ | $", "")


def flatten_newlines(text: str | Column) -> Column:
    """Each run of newlines becomes one space, then the text is trimmed of white space."""
    flat = F.regexp_replace(col(text), r"\n+", " ")
    return F.regexp_replace(flat, r"(?U)^\s+|\s+$", "")


def content_key(title: str | Column) -> Column:
    """Lowercase hex MD5 of the UTF-8 title, not normalised."""
    return F.md5(col(title))


def one_hot_fixed(value: str | Column, vocabulary: Sequence[str]) -> Column:
    """Stateless one-hot of width len(vocabulary) + 1; slot 0 takes null and unknown values."""
    v = col(value)
    slots = [F.when(v.isNull() | ~v.isin(list(vocabulary)), 1.0).otherwise(0.0)]
    slots += [F.when(v == F.lit(term), 1.0).otherwise(0.0) for term in vocabulary]
    return F.array(*slots)


def minmax_fixed(text: str | Column, lo: float, hi: float) -> Column:
    """(x - lo) / (hi - lo), not clipped, for text read as a decimal number; null or unreadable gives 0.5."""
    t = F.trim(col(text))
    x = F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))
    return F.coalesce((x - F.lit(float(lo))) / F.lit(float(hi - lo)), F.lit(0.5))


def is_http_uri(uri: str | Column) -> Column:
    """http or https (any case), '://', then a non-empty host without spaces."""
    return F.coalesce(col(uri).rlike(r"(?s)^(?i:https?)://[^/?#\s]+([/?#].*)?$"), F.lit(False))


def softmax_argmax(logits: str | Column) -> Column:
    """struct(class_index, probability) of an array of logits: the max-shifted softmax's winning index (the
    first one on ties) and its probability."""
    x = col(logits)
    top = F.array_max(x)
    total = F.aggregate(F.transform(x, lambda v: F.exp(v - top)), F.lit(0.0), lambda acc, v: acc + v)
    return F.struct((F.array_position(x, top) - 1).cast("int").alias("class_index"), (F.lit(1.0) / total).alias("probability"))


def vector_element(values: str | Column, i: int) -> Column:
    """Element i (zero-based) of an array column, null when out of range."""
    return F.get(col(values), i)
