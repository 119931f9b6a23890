"""Column-level operators: projection, header case, null tokens and text-to-type parsing."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.functions.text import NULL_TOKENS, null_if_token


def q(name: str) -> Column:
    """Column by exact name, safe for names holding dots or spaces."""
    return F.col(f"`{name}`")


def project(df: DataFrame, *cols: str | Column, **aliases: Column | str) -> DataFrame:
    """``SELECT cols..., expr AS alias...``; ``'*'`` keeps every column."""
    extra = [(F.col(v) if isinstance(v, str) else v).alias(k) for k, v in aliases.items()]
    return df.select(*cols, *extra)


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lowercases every header; raises if two headers become equal."""
    lowered = [c.lower() for c in df.columns]
    seen: dict[str, str] = {}
    for original, low in zip(df.columns, lowered):
        if low in seen:
            raise ValueError(f"headers {seen[low]!r} and {original!r} collide when lowercased")
        seen[low] = original
    return df.toDF(*lowered)


def normalize_nulls(
    df: DataFrame, columns: Iterable[str] | None = None, tokens: Iterable[str] = NULL_TOKENS
) -> DataFrame:
    """Text fields equal to a null token become null (exact, case-sensitive match).

    Applies to the given string columns, or to every string column.
    """
    tokens = list(tokens)
    names = set(columns) if columns is not None else {
        f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)
    }
    return df.select(*[null_if_token(q(c), tokens).alias(c) if c in names else q(c) for c in df.columns])


# What counts as a number and as a timestamp; casts alone also take suffixes, zones and parts of dates.
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?$"


def _parsed_or_fail(text: Column, parsed: Column, what: str) -> Column:
    """``parsed``, failing the job where non-null ``text`` did not parse (whatever the ANSI setting)."""
    return F.when(
        text.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit(f"cannot parse {what}: '"), text, F.lit("'"))),
    ).otherwise(parsed)


def parse_number(text: Column, to: T.DataType) -> Column:
    """Parses number text, ignoring surrounding spaces and leading zeros.

    Text that is not a number fails the job. Integral targets accept ``9.0`` but fail
    on a fractional value such as ``9.5``.
    """
    trimmed = F.trim(text)
    number = F.when(trimmed.rlike(NUMBER_PATTERN), trimmed)
    if isinstance(to, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        # Digits go straight to the whole type: a double holds only 53 bits of them.
        as_double = number.try_cast("double")
        whole = F.coalesce(
            F.regexp_replace(number, r"[.]0*$", "").try_cast(to),
            F.when(as_double == F.floor(as_double), as_double.try_cast(to)),
        )
        return _parsed_or_fail(text, whole, f"whole number of type {to.simpleString()}")
    return _parsed_or_fail(text, number.try_cast(to), f"number of type {to.simpleString()}")


def parse_timestamp(text: Column) -> Column:
    """Parses ``yyyy-MM-dd HH:mm:ss[.ffffff]`` (space or ``T`` separator) to ``timestamp_ntz``.

    Surrounding spaces are ignored and microseconds kept. Unparseable text fails the job.
    """
    trimmed = F.trim(text)
    return _parsed_or_fail(text, F.when(trimmed.rlike(TIMESTAMP_PATTERN), trimmed.try_cast("timestamp_ntz")), "timestamp")


def parse_timestamps(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Makes the given columns ``timestamp_ntz``: text is parsed, zoned timestamps keep their wall clock."""
    wanted = set(columns)
    types = {f.name: f.dataType for f in df.schema.fields}
    missing = wanted - set(types)
    if missing:
        raise ValueError(f"no such columns: {sorted(missing)}")
    out = []
    for c in df.columns:
        if c not in wanted:
            out.append(q(c))
        elif isinstance(types[c], T.StringType):
            out.append(parse_timestamp(q(c)).alias(c))
        elif isinstance(types[c], T.TimestampType):
            out.append(F.to_timestamp_ntz(F.date_format(q(c), "yyyy-MM-dd HH:mm:ss.SSSSSS")).alias(c))
        else:
            out.append(q(c).cast("timestamp_ntz").alias(c))
    return df.select(*out)


def type_text_columns(df: DataFrame, types: Mapping[str, T.DataType], tokens: Iterable[str] = NULL_TOKENS) -> DataFrame:
    """Types the text columns of a frame: null tokens become null, then each is parsed to ``types[c]``.

    Strings keep their text; numbers and timestamps ignore surrounding spaces. Text
    columns not in ``types`` stay text; columns that are not text pass unchanged.
    """
    tokens = list(tokens)
    text_columns = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    out = []
    for c in df.columns:
        if c not in text_columns:
            out.append(q(c))
            continue
        text = null_if_token(q(c), tokens)
        to = types.get(c, T.StringType())
        if isinstance(to, T.StringType):
            out.append(text.alias(c))
        elif isinstance(to, (T.TimestampNTZType, T.TimestampType)):
            out.append(parse_timestamp(text).alias(c))
        else:
            out.append(parse_number(text, to).alias(c))
    return df.select(*out)
