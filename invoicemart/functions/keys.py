"""Surrogate keys: hex MD5 of one or more fields rendered as text."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text standing in for a NULL field inside a composite key, so that NULLs still
# separate keys and the rendering matches keys built by other tools.
NULL_FIELD = "_dbt_utils_surrogate_key_null_"


def md5_key(col: Column) -> Column:
    """Lower-case hex MD5 of a single text field; NULL in, NULL out."""
    return F.md5(col.cast("string"))


def field_text(col: Column, data_type: T.DataType) -> Column:
    """Render a field for a composite key.

    Decimals lose trailing zeros and a trailing dot (``2.500000000`` gives ``2.5``);
    timestamps are ``yyyy-MM-dd HH:mm:ss+00`` (values are UTC).
    """
    if isinstance(data_type, T.DecimalType):
        # Built from the digits, as a cast may write small values with an exponent.
        scale = data_type.scale
        digits = (F.abs(col) * F.lit(Decimal(10**scale))).cast("decimal(38,0)").cast("string")
        digits = F.lpad(digits, F.greatest(F.length(digits), F.lit(scale + 1)), F.lit("0"))
        whole = F.substring(digits, F.lit(1), F.length(digits) - scale)
        text = F.concat(F.when(col < 0, "-").otherwise(""), whole)
        if scale:
            fraction = F.rtrim(F.right(digits, F.lit(scale)), F.lit("0"))
            text = F.concat(text, F.when(fraction != "", F.concat(F.lit("."), fraction)).otherwise(""))
    elif isinstance(data_type, (T.TimestampNTZType, T.TimestampType)):
        text = F.concat(F.date_format(col, "yyyy-MM-dd HH:mm:ss"), F.lit("+00"))
    else:
        text = col.cast("string")
    return text


def surrogate_key(fields: list[tuple[Column, T.DataType]]) -> Column:
    """Hex MD5 of the fields as text joined by '-', NULL fields written as a marker."""
    parts = [F.coalesce(field_text(c, t), F.lit(NULL_FIELD)) for c, t in fields]
    return F.md5(F.concat_ws("-", *parts))
