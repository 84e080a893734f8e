"""Weighted least squares with store and week fixed effects, for balanced or unbalanced panels."""

import numpy as np
import pandas as pd

# Relative tolerance below which a value is treated as floating-point rounding error.
_NOISE_TOLERANCE = 1e-11


def remove_fixed_effects(
    values: np.ndarray, weights: np.ndarray, stores: np.ndarray, weeks: np.ndarray
) -> np.ndarray:
    """Return each column's residuals after fitting additive store and week fixed effects.

    Alternately demeaning by store and week converges to the same result, but slowly if stores open
    or close during the year. Instead, eliminate the store effects and solve for the week effects.
    """
    shape = stores.max() + 1, weeks.max() + 1
    cell_weights = np.zeros(shape)
    sums = np.zeros((*shape, values.shape[1]))
    np.add.at(cell_weights, (stores, weeks), weights)
    np.add.at(sums, (stores, weeks), weights[:, None] * values)
    store_weights = cell_weights.sum(axis=1, keepdims=True)
    week_weights = cell_weights.sum(axis=0)
    shares = cell_weights / store_weights
    # Use a pseudoinverse: each group of stores that shares no week with the others contributes
    # one zero eigenvalue.
    eigvals, eigvecs = np.linalg.eigh(np.diag(week_weights) - cell_weights.T @ shares)
    is_nonzero = eigvals > _NOISE_TOLERANCE * week_weights.max()
    pseudoinverse = (
        eigvecs[:, is_nonzero] / eigvals[is_nonzero] @ eigvecs[:, is_nonzero].T
    )
    week_effects = pseudoinverse @ (sums.sum(axis=0) - shares.T @ sums.sum(axis=1))
    store_effects = sums.sum(axis=1) / store_weights - shares @ week_effects
    return values - store_effects[stores] - week_effects[weeks]


def exposure_effects(key: tuple, days: pd.DataFrame) -> pd.DataFrame:
    """Estimate the effect of exposure on margin and lines per trip.

    Return one row with the key, the margin slope, its standard error and the lines slope. The
    standard error is clustered by store, or by store and day if that is larger, as can happen with
    few stores. The result is empty if the fixed effects fully explain the exposure.
    """
    trips = days["trips"].to_numpy(float)
    stores = pd.factorize(days["store_id"])[0]
    rates = np.column_stack(
        [days["exposure"], days["margin"] / trips, days["lines"] / trips]
    )
    exposure, margin, lines = remove_fixed_effects(
        rates, trips, stores, pd.factorize(days["week"])[0]
    ).T
    sum_of_squares = trips @ exposure**2
    if sum_of_squares <= _NOISE_TOLERANCE * (trips @ rates[:, 0] ** 2):
        return pd.DataFrame()
    influence = trips * exposure / sum_of_squares
    scores = influence * (margin - (influence @ margin) * exposure)
    cluster_scores = scores, np.bincount(stores, scores)
    variance = max(len(s) / max(len(s) - 1, 1) * (s @ s) for s in cluster_scores)
    return pd.DataFrame(
        [(*key, influence @ margin, np.sqrt(variance), influence @ lines)]
    )
