"""Loss distribution of a loan portfolio in which defaults move together.

A loan defaults if ``sqrt(r) z + sqrt(1 - r) e`` lies below its threshold, with one
normal ``z`` for all loans and one ``e`` per loan. Given ``z`` loans are independent:

- loans that are small beside the rest add up to a normal sum, whose mean and
  variance follow from totals per default probability;
- the others, which can shape the tail on their own, are drawn scenario by
  scenario. Those with nearly the same loss and probability share a cell.

Both tables stay small however many loans there are: their rows are cells of a
grid, not loans. ``z`` runs over evenly spaced values with their normal weights, so
extreme years are drawn as often as ordinary ones.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadre.session import materialize

#: Values of z, from -Z_MAX to Z_MAX, and scenarios drawn for each (a prime number).
Z_VALUES, Z_MAX, SCENARIOS = 401, 5.5, 251
#: Width of a cell in the log of the loss and in the log-odds of the probability.
LOSS_STEP, ODDS_STEP = 0.01, 0.02
#: Loans count as small if none loses more than this share of the standard deviation of their sum.
SMALL = 0.1

_GRID = np.linspace(-9, 9, 18_001)
_BELOW = np.array([NormalDist().cdf(x) for x in _GRID.tolist()])


def default_rates(probability: np.ndarray, z: float, correlation: float) -> np.ndarray:
    """Default probabilities in a year of state ``z``."""
    threshold = np.array([NormalDist().inv_cdf(p) for p in np.clip(probability, 1e-300, 1 - 1e-16).tolist()])
    return np.interp((threshold - np.sqrt(correlation) * z) / np.sqrt(1 - correlation), _GRID, _BELOW, left=0, right=1)


def small_loss(sizes: pd.DataFrame) -> int | None:
    """The highest size class up to which loans count as small; ``sizes`` has size, largest and variance of each class."""
    sizes = sizes.sort_values("size")
    small = sizes["largest"].to_numpy() <= SMALL * np.sqrt(sizes["variance"].cumsum().to_numpy())
    return int(sizes["size"].to_numpy()[small].max()) if small.any() else None


def draw_losses(single: pd.DataFrame, rest: pd.DataFrame, z: float, correlation: float, seed: int) -> np.ndarray:
    """Losses of ``SCENARIOS`` years of state ``z``.

    ``single`` has n loans of average ``loss`` and ``probability`` a row. ``rest`` has
    the sums of losses and of their squares. A single loan defaults in its fair share
    of the scenarios, up to one: it takes the scenarios in an order of its own.
    """
    rng = np.random.default_rng(seed)
    rate = default_rates(rest["probability"].to_numpy(), z, correlation)
    mean, variance = (rate * rest["losses"]).sum(), (rate * (1 - rate) * rest["squares"]).sum()
    total = np.maximum(0, mean + np.sqrt(variance) * rng.standard_normal(SCENARIOS))
    rate = default_rates(single["probability"].to_numpy(), z, correlation)
    n, loss = single["n"].to_numpy(), single["loss"].to_numpy()
    year = np.arange(SCENARIOS)
    for some in np.array_split(np.flatnonzero(n == 1), 1 + len(n) // 5_000):
        step, start = rng.integers(1, SCENARIOS, (len(some), 1)), rng.integers(0, SCENARIOS, (len(some), 1))
        place = (step * year + start) % SCENARIOS + rng.random((len(some), 1))
        total += loss[some] @ (place < SCENARIOS * rate[some, None])
    for some in np.array_split(np.flatnonzero(n > 1), 1 + len(n) // 5_000):
        total += loss[some] @ rng.binomial(n[some, None], rate[some, None], (len(some), SCENARIOS))
    return total


def loss_quantiles(loans: DataFrame, confidences: Sequence[float], correlation: float, seed: int = 7) -> list[float]:
    """Losses that the portfolio stays within at each confidence.

    ``loans`` has probability (0 to 1) and loss (0 or more) of each loan, as doubles.
    Without any possible loss the quantiles are 0.
    """
    spark = loans.sparkSession
    odds = F.round((F.log("probability") - F.log(F.greatest(1 - F.col("probability"), F.lit(1e-16)))) / ODDS_STEP).cast("int")
    variance = F.sum(F.col("probability") * (1 - F.col("probability")) * F.col("loss") ** 2)
    loans = loans.where("probability > 0 and loss > 0").select(
        "probability", "loss", odds.alias("odds"), F.round(F.log("loss") / LOSS_STEP).cast("int").alias("size")
    )
    loans = materialize(loans, "possible-losses")
    edge = small_loss(loans.groupBy("size").agg(F.max("loss").alias("largest"), variance.alias("variance")).toPandas())
    small = F.lit(False) if edge is None else F.col("size") <= edge
    likely = (F.sum(F.col("probability") * F.col("loss")) / F.sum("loss")).alias("probability")
    rest = loans.where(small).groupBy("odds").agg(likely, F.sum("loss").alias("losses"), F.sum(F.col("loss") ** 2).alias("squares")).toPandas()
    single = loans.where(~small).groupBy("odds", "size").agg(F.count("*").alias("n"), F.avg("loss").alias("loss"), likely).toPandas()
    rest, single = rest.sort_values("odds"), single.sort_values(["odds", "size"])  # a repeated task draws the same
    tables = spark.sparkContext.broadcast((single, rest))
    states = np.linspace(-Z_MAX, Z_MAX, Z_VALUES)

    def years(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i in batch["id"].tolist():
                losses = draw_losses(*tables.value, float(states[i]), correlation, seed + i)
                yield pd.DataFrame({"loss": losses, "weight": np.exp(-states[i] ** 2 / 2)})

    tasks = max(1, min(Z_VALUES, spark.sparkContext.defaultParallelism * 2))
    drawn = spark.range(0, Z_VALUES, 1, tasks).mapInPandas(years, "loss double, weight double").toPandas().sort_values("loss")
    below = drawn["weight"].cumsum().to_numpy() / drawn["weight"].sum()
    return [float(drawn["loss"].to_numpy()[min(np.searchsorted(below, c), len(below) - 1)]) for c in confidences]
