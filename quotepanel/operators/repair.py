"""Impossible closes, replaced from other lines that landed for the same day.

A missing close, a zero or a misplaced decimal point would spoil the returns
and labels of its neighbours.  The same day often landed more than once, and
another of its lines may be sound.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotepanel.functions.windows import by_ticker
from quotepanel.schemas import KEY, PANEL_COLUMNS, PRICE_COLUMNS
from quotepanel.session import stored

#: Panel rows on either side of a day whose closes tell its level.
NEIGHBOURS = 5
#: A close this many times above or below its level is impossible.
MAX_FACTOR = 5.0


def close_level(rows: int = NEIGHBOURS) -> Column:
    """Median of the positive closes among the ``rows`` panel rows before and after; NULL without any."""
    positive = F.when(F.col("close") > 0, F.col("close"))
    near = F.sort_array(F.concat(F.collect_list(positive).over(by_ticker().rowsBetween(-rows, -1)),
                                 F.collect_list(positive).over(by_ticker().rowsBetween(1, rows))))
    low, high = (F.floor((F.size(near) - F.lit(step)) / 2).cast("int") for step in (1, 0))
    return (F.get(near, low) + F.get(near, high)) / 2


def is_plausible(close: Column, level: Column, factor: float = MAX_FACTOR) -> Column:
    """Whether ``close`` is positive and within ``factor`` of ``level``, if there is one."""
    within = level.isNull() | ((close <= level * factor) & (close >= level / factor))
    return F.coalesce((close > 0) & within, F.lit(False))


def repair_closes(panel: DataFrame, lines: DataFrame) -> DataFrame:
    """``panel`` with each implausible close replaced, and ``repair`` saying what was done.

    ``lines`` are the valid landed lines.  The plausible line of the day that
    landed last (the largest ``line_id``) replaces the whole row: ``replaced``.
    Without one the close becomes NULL: ``missing``.  All other rows are
    ``kept``.  Levels come from the closes as they landed, so one repair never
    depends on another.  Only the few repaired days are looked up in the lines.
    """
    judged = stored(panel.select(*PANEL_COLUMNS, close_level().alias("_level")), "repaired_panel/levels")
    plausible = is_plausible(F.col("close"), F.col("_level"))
    broken = stored(judged.where(~plausible), "repaired_panel/broken")
    found = (lines.select(*KEY, "line_id", *PRICE_COLUMNS).join(broken.select(*KEY, "_level"), KEY)
             .where(is_plausible(F.col("close"), F.col("_level")))
             .groupBy(*KEY).agg(F.max(F.struct("line_id", *PRICE_COLUMNS)).alias("_other")))
    other = F.col("_other").isNotNull()
    repaired = broken.join(found, KEY, "left").select(
        *KEY, *[F.when(other, F.col(f"_other.{c}")).otherwise(F.lit(None) if c == "close" else F.col(c)).alias(c)
                for c in PRICE_COLUMNS],
        F.when(other, "replaced").otherwise("missing").alias("repair"))
    return judged.where(plausible).select(*PANEL_COLUMNS, F.lit("kept").alias("repair")).unionByName(repaired)
