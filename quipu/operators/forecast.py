"""Forecasts of seasonal series: a level that may grow, spread over the seasons of a year."""

from __future__ import annotations

from itertools import product

import numpy as np

YEAR = 12
FADES = (0.3, 0.6, 1.0)  # weight of a year's seasons against those of the year after it
TRENDS = (0.0, 0.5, 1.0)  # part of the last year's growth that goes on


def _projected(years: np.ndarray, fade: float, trend: float) -> np.ndarray:
    totals = years.sum(axis=1)
    weights = fade ** np.arange(len(years) - 1, -1, -1)
    seasons = weights @ years / (weights @ totals)
    growth = totals[-1] - totals[-2] if len(years) > 1 else 0.0
    return seasons * max(0.0, totals[-1] + trend * growth)


def seasonal_forecast(history: np.ndarray) -> np.ndarray:
    """The next twelve values of a series of monthly values that are not negative; so are the forecasts.

    How fast old seasons fade and how much growth goes on is what would have forecast the last year best from the years
    before it.  A series of less than a year goes on at its mean, an empty one at 0.
    """
    history = np.asarray(history, float)
    if len(history) < YEAR or not history[-(len(history) // YEAR * YEAR):].any():
        return np.full(YEAR, history.mean() if len(history) else 0.0)
    years = history[len(history) % YEAR:].reshape(-1, YEAR)
    fade, trend = FADES[1], TRENDS[0]
    if len(years) > 2 and years[:-1].any():
        fade, trend = min(product(FADES, TRENDS), key=lambda c: np.abs(_projected(years[:-1], *c) - years[-1]).sum())
    return _projected(years, fade, trend)
