"""Join helpers that keep large joins balanced and broadcasts bounded.

Two problems make a plain shuffle join fall over at scale:

* NULL keys. A left outer join keeps left rows whose key is NULL, but all of
  them hash to one shuffle partition. They can never match, so
  :func:`skew_safe_left_join` gives each one a distinct key that no right row
  carries, and they spread evenly.
* Hot keys. One building can hold a tenth of all requests. Its left rows
  are split over several salt values and the few matching right rows are
  copied once per salt, so no single task receives the whole key.

Broadcasting is only used for sides whose size is known: either bounded by
construction (the hot-key list, at most a few hundred keys, shipped as a
literal map) or counted first by :func:`broadcast_if_small`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenantwatch.session import materialize

# Bytes of text that the rows of a broadcast side may hold before a shuffle join is used instead.
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
# Left rows per salt value for a hot key, at least.
DEFAULT_ROWS_PER_SALT = 2_000_000

_KEY = "__join_key"
_NULL = "__join_null"
_SALT = "__join_salt"
_SALTS = "__join_salts"


def broadcast_if_small(df: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """``df`` with a broadcast hint when its rows hold at most ``max_bytes``, written out as text.

    The table is written once and measured, so the decision rests on its real
    size; a larger table is returned without the hint and joins by shuffle.
    """
    df = materialize(df, "lookup")
    size = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(df) if size <= max_bytes else df


def hot_keys(
    df: DataFrame,
    key: str | Column,
    min_rows: int = DEFAULT_ROWS_PER_SALT,
    rows_per_salt: int = DEFAULT_ROWS_PER_SALT,
) -> DataFrame:
    """Keys of ``df`` with more rows than one task should get, and the number of salts each needs.

    A task should get an even share of all rows, or ``min_rows`` if that is
    more. So there are never more hot keys than shuffle partitions. The
    count is a partial-then-final aggregate, so it never moves a whole key to
    one task.
    """
    k = F.col(key) if isinstance(key, str) else key
    share = df.count() // int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = df.select(k.alias(_KEY)).where(F.col(_KEY).isNotNull()).groupBy(_KEY).count()
    salts = F.ceil(F.col("count") / F.lit(rows_per_salt)).cast("int")
    return counts.where(F.col("count") >= max(share, min_rows)).select(F.col(_KEY), F.greatest(salts, F.lit(1)).alias(_SALTS))


def hot_key_salts(df: DataFrame, key: str | Column, **kwargs) -> dict[str, int]:
    """The result of :func:`hot_keys` as a dict of key text to salt count.

    The list has at most one entry per shuffle partition, so it is small
    enough to collect and ship with the plan as a literal map.
    """
    return {str(r[0]): int(r[1]) for r in hot_keys(df, key, **kwargs).collect()}


def skew_safe_left_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    spread_by: list[str],
    hot: dict[str, int] | None = None,
) -> DataFrame:
    """Left outer equi-join ``left.left_key = right.right_key`` that tolerates skew.

    ``spread_by`` are left columns whose hash spreads NULL-key rows and the
    rows of a hot key over tasks; any columns that vary between rows will
    do. ``hot`` maps hot keys (as text) to their salt counts, as returned by
    :func:`hot_key_salts`; without it only NULL keys are spread. The helper
    columns are dropped, so the result has the columns of ``left`` and
    ``right``, exactly as a plain left join, with the same rows.
    """
    spread = F.xxhash64(*[F.col(c) for c in spread_by])
    lk = F.col(left_key)
    left_prepared = left.withColumn(_NULL, lk.isNull()).withColumn(
        _KEY, F.coalesce(lk.cast("string"), spread.cast("string"))
    )
    right_prepared = right.withColumn(_KEY, F.col(right_key).cast("string")).withColumn(_NULL, F.lit(False))
    if hot:
        salt_map = F.create_map(*[x for k, n in sorted(hot.items()) for x in (F.lit(k), F.lit(int(n)))])
        salts = F.try_element_at(salt_map, F.col(_KEY))
        left_prepared = left_prepared.withColumn(
            _SALT,
            F.when(salts.isNotNull() & ~F.col(_NULL), F.pmod(spread, salts.cast("long"))).otherwise(F.lit(0)).cast("long"),
        )
        right_prepared = right_prepared.withColumn(
            _SALT, F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce(salts, F.lit(1)).cast("long") - 1))
        )
    else:
        left_prepared = left_prepared.withColumn(_SALT, F.lit(0).cast("long"))
        right_prepared = right_prepared.withColumn(_SALT, F.lit(0).cast("long"))
    joined = left_prepared.join(right_prepared, on=[_KEY, _NULL, _SALT], how="left")
    return joined.drop(_KEY, _NULL, _SALT)
