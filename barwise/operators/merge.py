"""Keyed writes expressed as joins: insert-if-absent and upsert.

Parquet has no MERGE, so a merge is a plan over (stored, batch) that yields the
complete new content; the warehouse publishes it. Both inputs must be unique
on the keys: a batch is first reduced with ``dedupe_by``, whose survivor is
chosen by an explicit order column rather than left to chance.

The surrogate id of a new row is a code of its ticker and date above all ids
that a sequence gives out. It depends on the key alone, so it is stable under
task retries, needs no look at the stored ids and doesn't grow with the number
of batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barwise.schemas import conform


FIRST_KEY_ID = 10**18  # ids below are left to sequences


def ticker_date_id(ticker_col: str = "ticker_id", date_col: str = "dt") -> Column:
    """``10^18 + ticker_id * 10^8 + yyyymmdd``: distinct for every (ticker, date) key, with tickers below 8 * 10^10."""
    ymd = F.year(date_col) * 10000 + F.month(date_col) * 100 + F.dayofmonth(date_col)
    return F.lit(FIRST_KEY_ID) + F.col(ticker_col).cast("bigint") * F.lit(100_000_000) + ymd.cast("bigint")


def max_id(table: DataFrame, id_col: str = "id") -> Column:
    """The largest id of a table (0 when empty), as a scalar subquery column."""
    return F.coalesce(table.agg(F.max(id_col)).scalar(), F.lit(0).cast("bigint"))


def dedupe_by(batch: DataFrame, keys: Sequence[str], order_col: str | None, keep: str = "last") -> DataFrame:
    """One row per key: the one with the largest (``keep='last'``) or smallest order value.

    Ties: any of the tied rows. Implemented as a partial aggregation, so hot
    keys are reduced map-side. Without an order column there is no rule for
    choosing, so a repeated key fails the query (lazily, when the batch is
    computed) instead of keeping an arbitrary row.
    """
    others = [c for c in batch.columns if c not in keys]
    row = F.struct(*[F.col(c) for c in others])
    if order_col is None:
        key_text = F.concat_ws("|", *[F.col(k).cast("string") for k in keys])
        grouped = batch.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.first(row).alias("_row"))
        checked = grouped.withColumn(
            "_row",
            F.when(F.col("_n") > 1, F.raise_error(F.concat(F.lit("repeated key without an order: "), key_text)))
            .otherwise(F.col("_row")),
        )
        return checked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others])
    pick = F.max_by if keep == "last" else F.min_by
    return batch.groupBy(*keys).agg(pick(row, F.col(order_col)).alias("_row")).select(
        *keys, *[F.col(f"_row.{c}").alias(c) for c in others]
    )


def insert_absent(
    stored: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    schema: T.StructType,
    new_id: Column,
    defaults: dict[str, Column] | None = None,
    known: DataFrame | None = None,
) -> DataFrame:
    """Stored rows unchanged plus batch rows whose key is not stored (with new ids).

    ``known`` holds the batch's keys that are stored, if the caller has found them already.
    """
    defaults = defaults or {}
    new = batch.join(stored.select(*keys) if known is None else known, list(keys), "left_anti")
    cols = []
    for f in schema.fields:
        if f.name == "id":
            cols.append(new_id.alias("id"))
        elif f.name in new.columns:
            cols.append(F.col(f.name))
        else:
            cols.append(defaults.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name))
    return conform(stored, schema).unionByName(new.select(cols))


def upsert(
    stored: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    replace: Sequence[str],
    schema: T.StructType,
    new_id: Column,
    defaults: dict[str, Column] | None = None,
) -> DataFrame:
    """Stored rows with matching batch rows applied; unmatched batch rows inserted.

    A match replaces exactly the ``replace`` columns, nulls included (an incoming
    NULL overwrites a stored value), and keeps ``id`` and every other stored
    column. Stored rows absent from the batch stay; nothing is deleted. A null
    key never matches. One full outer join on the keys.
    """
    defaults = defaults or {}
    stored_cols = [c for c in schema.fieldNames() if c not in keys]
    s = stored.select(*keys, *[F.col(c).alias(f"_s_{c}") for c in stored_cols], F.lit(True).alias("_in_s"))
    b = batch.select(
        *keys,
        *[F.col(c).alias(f"_b_{c}") for c in replace],
        new_id.alias("_new_id"),
        F.lit(True).alias("_in_b"),
    )
    joined = s.join(b, list(keys), "full_outer")
    in_s, in_b = F.col("_in_s").isNotNull(), F.col("_in_b").isNotNull()
    cols = []
    for f in schema.fields:
        name = f.name
        if name in keys:
            cols.append(F.col(name))
        elif name in replace:
            cols.append(F.when(in_b, F.col(f"_b_{name}")).otherwise(F.col(f"_s_{name}")).alias(name))
        elif name == "id":
            cols.append(F.when(in_s, F.col("_s_id")).otherwise(F.col("_new_id")).alias("id"))
        else:
            fill = defaults.get(name, F.lit(None)).cast(f.dataType)
            cols.append(F.when(in_s, F.col(f"_s_{name}")).otherwise(fill).alias(name))
    return conform(joined.select(cols), schema)


def upsert_few(
    stored: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    replace: Sequence[str],
    schema: T.StructType,
    new_id: Column,
    defaults: dict[str, Column] | None = None,
) -> DataFrame:
    """The same result as ``upsert`` for a batch that is already written and small beside the stored table.

    Spark knows the size of a written batch. Below its bound it sends the batch to
    the stored rows, which then stay where they are; the batch is read three times.
    """
    fresh = batch.select(*keys, *[F.col(c).alias(f"_b_{c}") for c in replace], F.lit(True).alias("_in_b"))
    joined = stored.join(fresh, list(keys), "left")
    value = lambda f: F.when(F.col("_in_b"), F.col(f"_b_{f}")).otherwise(F.col(f)).alias(f) if f in replace else F.col(f)
    known = stored.select(*keys).join(batch.select(*keys), list(keys), "left_semi")
    return insert_absent(joined.select([value(f) for f in schema.fieldNames()]), batch, keys, schema, new_id, defaults, known)
