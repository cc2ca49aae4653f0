"""Text forms of values as the record classes print them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def instant_text(ts: Column) -> Column:
    """ISO-8601 UTC instant with a Z suffix; fractional seconds only when
    non-zero, in groups of three digits; a null time prints as ``null``."""
    micros = F.unix_micros(ts)
    return (F.when(ts.isNull(), F.lit("null"))
            .when(micros % 1_000_000 == 0, F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss'Z'"))
            .when(micros % 1_000 == 0, F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"))
            .otherwise(F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")))


def float_text(x: Column) -> Column:
    """A 32-bit float as the shortest decimal that reads back as the same float,
    with at least one digit after the point (``0.0``, ``-73.91608``, ``NaN``).

    Spark's cast prints floats the way the JVM does, which is that form for
    magnitudes in [1e-3, 1e7); outside that range the JVM switches to an
    exponent, which is rewritten here as a plain decimal.
    """
    s = x.cast("string")
    # The JVM's exponent form d.dddE[-]n carries the same shortest digits;
    # move the point as text, so no digit is added or lost.
    sign = F.regexp_extract(s, r"^(-?)", 1)
    digits = F.concat(F.regexp_extract(s, r"^-?([0-9])\.", 1), F.regexp_extract(s, r"\.([0-9]+)E", 1))
    e = F.regexp_extract(s, r"E(-?[0-9]+)$", 1).try_cast("int")
    whole = F.when(F.length(digits) <= e + 1, F.call_function("rpad", digits, e + 1, F.lit("0"))) \
        .otherwise(F.substring(digits, F.lit(1), e + 1))
    rest = F.call_function("substr", digits, e + 2)
    big = F.concat(sign, whole, F.lit("."), F.when(F.length(rest) > 0, rest).otherwise(F.lit("0")))
    small = F.concat(sign, F.lit("0."), F.call_function("repeat", F.lit("0"), -e - 1),
                     F.regexp_replace(digits, "0+$", ""))
    plain = F.when(e >= 0, big).otherwise(small)
    return F.when(x.isNull(), F.lit("null")).when(s.contains("E"), plain).otherwise(s)


def java_text(x: Column) -> Column:
    """Any value as text, a null as ``null``."""
    return F.coalesce(x.cast("string"), F.lit("null"))
