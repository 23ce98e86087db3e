"""Column expressions for composite keys and the three ways keys can be equal.

A record is identified by a composite key that may hold NULLs and repeats.
Three equality policies are supported:

``strict``
    Plain SQL ``=``: two keys match only if every column is non-NULL and equal.
``safe``
    NULL matches NULL and nothing else (``<=>``, and how GROUP BY, EXCEPT and
    UNION treat NULL).
``sentinel``
    NULL is first replaced by the column's blank value (0 for numbers, ``''``
    for text), so NULL also matches a stored blank.

Everything here builds :class:`pyspark.sql.Column` expressions, so the work
stays inside the JVM and whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

POLICIES = ("strict", "safe", "sentinel")

_NUMERIC = (
    T.ByteType,
    T.ShortType,
    T.IntegerType,
    T.LongType,
    T.FloatType,
    T.DoubleType,
    T.DecimalType,
)


def check_policy(nulls: str) -> str:
    """Return ``nulls`` if it names a known policy, else raise ``ValueError``."""
    if nulls not in POLICIES:
        raise ValueError(f"unknown NULL policy {nulls!r}; expected one of {POLICIES}")
    return nulls


def check_keys(df: DataFrame, keys: Sequence[str]) -> list[str]:
    """Validate that ``keys`` is a non-empty list of groupable columns of ``df``."""
    keys = list(keys)
    if not keys:
        raise ValueError("at least one key column is required")
    if len(set(keys)) != len(keys):
        raise ValueError(f"key columns repeat: {keys}")
    fields = {f.name: f.dataType for f in df.schema.fields}
    for k in keys:
        if k not in fields:
            raise ValueError(f"key column {k!r} is not in {sorted(fields)}")
        if isinstance(fields[k], T.MapType):
            raise ValueError(f"key column {k!r} is a map, which cannot be compared")
    return keys


def blank_value(dtype: T.DataType, column: str = "?") -> Column:
    """The value that NULL is read as under the ``sentinel`` policy.

    Numbers read NULL as 0 and text as the empty string, like ``ISNULL(x, '')``
    does on an integer or a character column. Other types need an explicit
    blank from the caller.
    """
    if isinstance(dtype, _NUMERIC):
        return F.lit(0).cast(dtype)
    if isinstance(dtype, T.StringType):
        return F.lit("").cast(dtype)
    if isinstance(dtype, T.BooleanType):
        return F.lit(False)
    raise ValueError(
        f"no blank value is known for column {column!r} of type {dtype.simpleString()}; "
        "pass blanks={column: value}"
    )


def blanks_for(
    df: DataFrame, keys: Sequence[str], blanks: Mapping[str, object] | None = None
) -> dict[str, Column]:
    """Blank literal per key column, typed like the column."""
    blanks = dict(blanks or {})
    types = {f.name: f.dataType for f in df.schema.fields}
    out = {}
    for k in keys:
        if k in blanks:
            out[k] = F.lit(blanks[k]).cast(types[k])
        else:
            out[k] = blank_value(types[k], k)
    return out


def merged(col: Column, blank: Column) -> Column:
    """A key column with NULL read as its blank value."""
    return F.coalesce(col, blank)


def any_null(cols: Sequence[Column]) -> Column:
    """True if any of ``cols`` is NULL."""
    out = F.lit(False)
    for c in cols:
        out = out | c.isNull()
    return out


def all_null(cols: Sequence[Column]) -> Column:
    """True if every one of ``cols`` is NULL."""
    out = F.lit(True)
    for c in cols:
        out = out & c.isNull()
    return out


def is_blank(col: Column, blank: Column) -> Column:
    """True if ``col`` is NULL or equals its blank value."""
    return col.isNull() | (col == blank)


def null_pattern(cols: Sequence[Column]) -> Column:
    """Bit mask of which columns are NULL: bit ``i`` is set when ``cols[i]`` is NULL."""
    out = F.lit(0)
    for i, c in enumerate(cols):
        out = out + F.when(c.isNull(), F.lit(1 << i)).otherwise(F.lit(0))
    return out


def key_match(left: Sequence[Column], right: Sequence[Column], nulls: str, blanks=None) -> Column:
    """Join condition between two key tuples under a policy.

    ``blanks`` is a list of blank literals, needed for ``sentinel``.
    """
    check_policy(nulls)
    cond = None
    for i, (a, b) in enumerate(zip(left, right, strict=True)):
        if nulls == "strict":
            c = a == b
        elif nulls == "safe":
            c = a.eqNullSafe(b)
        else:
            c = merged(a, blanks[i]) == merged(b, blanks[i])
        cond = c if cond is None else cond & c
    return cond


def key_hash(cols: Sequence[Column]) -> Column:
    """A 64-bit hash of a key that tells NULL apart from every value.

    Spark's hash functions skip NULL fields, so ``(NULL, 1)`` and ``(1, NULL)``
    would collide. Each column is therefore followed by its NULL flag.
    """
    parts = []
    for c in cols:
        parts.extend([c, c.isNull()])
    return F.xxhash64(*parts)
