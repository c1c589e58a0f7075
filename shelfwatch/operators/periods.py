"""Period-over-period comparison of group membership."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lag, struct


def compare_periods(
    df: DataFrame,
    keys: Sequence[str],
    member_col: str,
    period_col: str,
    value_cols: Sequence[str],
    sums: Mapping[str, str],
) -> DataFrame:
    """Compare consecutive periods within each group. ``member_col`` must be unique per group and period.

    Returns one row per group and period with ``previous_period``, ``n_members``, ``n_previous`` (members of
    the previous period), ``n_kept`` (members of both), and the ``sums`` over the retained members. ``sums``
    are SQL expressions over ``value_cols`` and their lagged values, ``previous_<column>``.

    Avoids a self-join: each member's window partition has at most one row per period, and the second window
    only processes totals aggregated per pair of periods.
    """
    member_window = Window.partitionBy(member_col, *keys).orderBy(period_col)
    lagged_cols = {
        f"previous_{column}": lag(column).over(member_window) for column in value_cols
    }
    period_pairs = (
        df.withColumns(
            {"last_seen": lag(period_col).over(member_window), **lagged_cols}
        )
        .groupBy(*keys, period_col, "last_seen")
        .agg(
            F.expr("count(*) AS n_kept"),
            *(F.expr(f"sum({expr}) AS {name}") for name, expr in sums.items()),
        )
    )
    period_totals = period_pairs.groupBy(*keys, period_col).agg(
        F.expr("sum(n_kept) AS n_members"),
        F.max(struct("last_seen", "n_kept", *sums)).alias("nearest"),
    )
    period_window = Window.partitionBy(*keys).orderBy(period_col)
    return period_totals.withColumns(
        {
            "previous_period": lag(period_col).over(period_window),
            "n_previous": lag("n_members").over(period_window),
        }
    ).selectExpr(
        "* EXCEPT (nearest)",
        *(
            f"coalesce(IF(nearest.last_seen = previous_period, nearest.{name}, NULL), 0) AS {name}"
            for name in ("n_kept", *sums)
        ),
    )
