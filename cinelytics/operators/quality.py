"""Constraint checks run as explicit actions before anything is written.

Parquet stores NULLs in a column declared NOT NULL and has no primary keys, so
the checks here stand in for the constraints of the table definitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schemas import TableSpec


class ValidationError(ValueError):
    """A batch broke a constraint; nothing of it was written."""


def _null_flags(spec: TableSpec, cast_flag: str | None = None) -> list[tuple[str, F.Column]]:
    """(name, condition) for a NULL in each required column, a NaN in required doubles and a failed cast."""
    flags = [(c, F.col(c).isNull()) for c in spec.required]
    flags += [(f"{f.name}_nan", F.coalesce(F.isnan(F.col(f.name)), F.lit(False))) for f in spec.schema.fields
              if f.name in spec.required and f.dataType.simpleString() == "double"]
    return flags + ([(cast_flag, F.col(cast_flag))] if cast_flag else [])


def null_counts(df: DataFrame, spec: TableSpec, cast_flag: str | None = None) -> DataFrame:
    """One row: the number of NULLs in each required column (and NaN ratings, and failed casts)."""
    return df.agg(*[F.count_if(cond).alias(name) for name, cond in _null_flags(spec, cast_flag)])


def duplicate_keys(df: DataFrame, spec: TableSpec, stored: DataFrame | None = None) -> DataFrame:
    """Keys that occur more than once in the batch, or in the batch and the stored table."""
    keys = df.select(*spec.key)
    if stored is not None:
        keys = keys.unionByName(stored.select(*spec.key))
    return keys.groupBy(*spec.key).count().where(F.col("count") > 1)


def violations(df: DataFrame, spec: TableSpec, stored: DataFrame | None = None,
               cast_flag: str | None = None) -> dict[str, int]:
    """Counts of every kind of violation, from one pass over the batch; all zero when valid.

    For a keyed table the rows are grouped by key with their NULL flags
    summed, so the NOT NULL counts and the number of repeated keys come from
    the same scan and the same partially aggregated shuffle (a key repeated
    in a large share of rows is combined before the shuffle). With ``cast_flag``,
    rows where that column is true are counted along as ``null:<cast_flag>``.
    """
    flags = _null_flags(spec, cast_flag)
    if not spec.key:
        row = null_counts(df, spec, cast_flag).first().asDict()
        return {f"null:{k}": int(v or 0) for k, v in row.items()}
    cols = {name: f"_null_{i}" for i, (name, _) in enumerate(flags)}
    rows = df.select(*spec.key, *[cond.cast("int").alias(cols[name]) for name, cond in flags],
                     F.lit(1).alias("_n"))
    if stored is not None:
        rows = rows.unionByName(stored.select(*spec.key, *[F.lit(0).alias(c) for c in cols.values()],
                                              F.lit(1).alias("_n")))
    per_key = rows.groupBy(*spec.key).agg(F.sum("_n").alias("_n"), *[F.sum(c).alias(c) for c in cols.values()])
    row = per_key.agg(F.count_if(F.col("_n") > 1).alias("_dup"),
                      *[F.sum(c).alias(c) for c in cols.values()]).first().asDict()
    result = {f"null:{name}": int(row[c] or 0) for name, c in cols.items()}
    result["duplicate_key"] = int(row["_dup"] or 0)
    return result


def validate(df: DataFrame, spec: TableSpec, stored: DataFrame | None = None, cast_flag: str | None = None) -> None:
    """Raise ``ValidationError`` when the batch breaks a NOT NULL or key constraint, or has a row with ``cast_flag``."""
    bad = {k: v for k, v in violations(df, spec, stored, cast_flag).items() if v}
    if malformed := bad.get(f"null:{cast_flag}"):
        raise ValidationError(f"{spec.name}: {malformed} rows with malformed numbers")
    if bad:
        raise ValidationError(f"{spec.name}: {bad}")


def validate_cast(cast: DataFrame, spec: TableSpec, flag: str = "_cast_error") -> DataFrame:
    """Raise when any present text failed its cast; return the rows without the flag.

    One action evaluates every cast and every NOT NULL and key check, so bad
    input never reaches a stored table and is read once for all checks.
    """
    validate(cast, spec, cast_flag=flag)
    return cast.drop(flag)
