"""Combining frames whose schemas drifted: widen types, fill missing columns with null."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_INTEGRAL_RANK = {T.ByteType: 1, T.ShortType: 2, T.IntegerType: 3, T.LongType: 4}
_FRACTIONAL_RANK = {T.FloatType: 5, T.DoubleType: 6}


def _rank(t: T.DataType) -> int | None:
    return _INTEGRAL_RANK.get(type(t)) or _FRACTIONAL_RANK.get(type(t))


def widen_type(a: T.DataType, b: T.DataType, column: str = "?") -> T.DataType:
    """The narrowest type that holds values of both ``a`` and ``b``; raises if there is none.

    Numbers widen along byte < short < int < bigint < float < double, a decimal with an
    integral or fractional type goes to double, ``null`` goes to anything, and
    ``timestamp_ntz`` and ``timestamp`` stay apart (they mean different instants).
    """
    if a == b:
        return a
    if isinstance(a, T.NullType):
        return b
    if isinstance(b, T.NullType):
        return a
    ra, rb = _rank(a), _rank(b)
    if ra and rb:
        return a if ra >= rb else b
    if isinstance(a, T.DecimalType) and isinstance(b, T.DecimalType):
        scale = max(a.scale, b.scale)
        whole = max(a.precision - a.scale, b.precision - b.scale)
        if whole + scale <= 38:
            return T.DecimalType(whole + scale, scale)
        return T.DoubleType()
    if (isinstance(a, T.DecimalType) and rb) or (isinstance(b, T.DecimalType) and ra):
        return T.DoubleType()
    if isinstance(a, T.DateType) and isinstance(b, (T.TimestampType, T.TimestampNTZType)):
        return b
    if isinstance(b, T.DateType) and isinstance(a, (T.TimestampType, T.TimestampNTZType)):
        return a
    raise TypeError(f"column {column!r}: cannot widen {a.simpleString()} and {b.simpleString()}")


def union_widened(frames: Sequence[DataFrame]) -> DataFrame:
    """``UNION ALL`` by column name over frames whose types or column sets differ.

    Column order follows first appearance. A column missing from a frame is null there;
    a column with different types is cast to the widened type everywhere. Fails only if
    some column's types cannot be widened.
    """
    if not frames:
        raise ValueError("no frames to combine")
    order: list[str] = []
    types: dict[str, T.DataType] = {}
    for df in frames:
        for f in df.schema.fields:
            if f.name not in types:
                order.append(f.name)
                types[f.name] = f.dataType
            else:
                types[f.name] = widen_type(types[f.name], f.dataType, f.name)

    def conform(df: DataFrame) -> DataFrame:
        have = {f.name: f.dataType for f in df.schema.fields}
        cols = []
        for name in order:
            if name not in have:
                cols.append(F.lit(None).cast(types[name]).alias(name))
            elif have[name] != types[name]:
                cols.append(F.col(f"`{name}`").cast(types[name]).alias(name))
            else:
                cols.append(F.col(f"`{name}`"))
        return df.select(*cols)

    return reduce(lambda a, b: a.unionByName(b), [conform(df) for df in frames])


def changed_types(a: T.StructType, b: T.StructType) -> tuple[dict[str, T.DataType], dict[str, T.DataType]]:
    """The columns of ``a`` and those of ``b`` that must change type so that columns of one name have one type.

    Names compare without case. Fails, naming the column, where no type holds the values of both.
    """
    others = {f.name.lower(): f for f in b.fields}
    of_a, of_b = {}, {}
    for f in a.fields:
        other = others.get(f.name.lower())
        if other is not None and other.dataType != f.dataType:
            common = widen_type(f.dataType, other.dataType, f.name)
            if common != f.dataType:
                of_a[f.name] = common
            if common != other.dataType:
                of_b[other.name] = common
    return of_a, of_b


def require_exact(df: DataFrame, types: Mapping[str, T.DataType]) -> None:
    """Fails, naming the columns, if a cast to these types would change a value.

    Only whole and decimal numbers can lose digits as floating-point ones; these columns are read once.
    """
    doubtful = {f.name: types[f.name] for f in df.schema.fields if f.name in types
                and isinstance(f.dataType, (T.IntegerType, T.LongType, T.DecimalType)) and isinstance(types[f.name], (T.FloatType, T.DoubleType))}
    if not doubtful:
        return
    own = {f.name: f.dataType for f in df.schema.fields}

    def exact(c: str) -> Column:
        there = F.col(f"`{c}`").cast(doubtful[c])
        back = there.try_cast(own[c]).eqNullSafe(F.col(f"`{c}`"))
        # 2^63 is no bigint, but is cast to the largest one.
        return back & F.coalesce(there < 2.0**63, F.lit(True)) if isinstance(own[c], T.LongType) else back

    kept = df.agg(*[F.bool_and(exact(c)).alias(c) for c in doubtful]).first().asDict()
    lossy = [f"{c} ({own[c].simpleString()} to {doubtful[c].simpleString()})" for c, same in kept.items() if same is False]
    if lossy:
        raise TypeError(f"values would change in {', '.join(lossy)}")
