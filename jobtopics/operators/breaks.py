"""Changes of level in many short time series: the best cut of each into runs of constant mean."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Fewest values of a run.
SHORTEST_RUN = 12
#: A cut must lower the cost by this many times the noise and the logarithm of the length.
CUT_PRICE = 3.0
#: Costs that differ by less are the same; fewer cuts are then better.
_SAME = 1e-9


def level_cuts(values: np.ndarray, shortest: int = SHORTEST_RUN, price: float = CUT_PRICE) -> list[int]:
    """Where to cut a series so that its runs vary least around their means.

    The cost is the sum of squared distances from the runs' means and, for each cut, ``price``
    times the noise times the logarithm of the length.  Noise is half the mean squared step from
    one value to the next.  The best cuts before each point follow from those before earlier ones.
    """
    n = len(values)
    if n < 2 * shortest or (values == values[0]).all():
        return []
    penalty = price * np.mean(np.diff(values)**2) / 2 * np.log(n) + _SAME
    values = values - values.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (values, values**2))
    best, cut = np.full(n + 1, np.inf), np.zeros(n + 1, dtype=int)
    best[0] = -penalty
    for end in range(shortest, n + 1):
        start = np.arange(0, end - shortest + 1)
        cost = best[start] + penalty + squares[end] - squares[start] - (sums[end] - sums[start])**2 / (end - start)
        cut[end] = start[cost.argmin()]
        best[end] = cost.min()
    found = [int(cut[n])]
    while found[-1]:
        found.append(int(cut[found[-1]]))
    return found[-2::-1]


def series_breaks(df: DataFrame, key: str, time: str, series: list[str]) -> DataFrame:
    """One row for each cut of each column of ``series``, in the order of ``time``, for every ``key``.

    Returns the key, the name of the ``series``, the first ``time`` after the cut, and the means
    of the runs before and after it.  The rows of a key are cut in one task, so they should be as
    few as the periods of a calendar.
    """
    def cut(rows: pd.DataFrame) -> pd.DataFrame:
        rows, found = rows.sort_values(time), []
        for name in series:
            values = rows[name].to_numpy()
            cuts = level_cuts(values)
            edges = [0, *cuts, len(values)]
            means = [values[a:b].mean() for a, b in zip(edges, edges[1:])]
            found += [(rows[key].iloc[0], name, rows[time].iloc[at], means[i], means[i + 1]) for i, at in enumerate(cuts)]
        return pd.DataFrame(found, columns=[key, "series", time, "mean_before", "mean_after"])

    long_enough = df.withColumn("_n", F.count("*").over(Window.partitionBy(key))).where(F.col("_n") >= 2 * SHORTEST_RUN).drop("_n")
    types = {name: df.schema[name].dataType.simpleString() for name in (key, time)}
    return long_enough.groupBy(key).applyInPandas(
        cut, f"{key} {types[key]}, series string, {time} {types[time]}, mean_before double, mean_after double")
