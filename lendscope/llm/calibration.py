"""Turns raw classifier outputs into probabilities."""

from __future__ import annotations

import numpy as np


def logistic(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values, -500, 500)))


def fit_logistic(raw: np.ndarray, labels: np.ndarray, weights: np.ndarray,
                 ridge: float = 1e-3, steps: int = 50) -> tuple[np.ndarray, float]:
    """Slopes and offset of the weighted logistic fit of 0/1 labels to raw outputs.

    ``raw`` has a row for each example and a column for each output. No slope is
    negative. One class alone, or no rows, gives slopes of 0.
    """
    rows, outputs = raw.shape
    if rows == 0:
        return np.zeros(outputs), 0.0
    positive = (weights @ labels + 1) / (weights.sum() + 2)
    solution = np.append(np.zeros(outputs), np.log(positive / (1 - positive)))
    if len(set(labels.tolist())) < 2:
        return solution[:-1], float(solution[-1])
    scale = np.where(raw.std(axis=0) > 0, raw.std(axis=0), 1.0)
    inputs = np.column_stack([raw / scale, np.ones(rows)])
    penalty = ridge * weights.sum() * np.diag(np.append(np.ones(outputs), 0.0))

    def loss(point: np.ndarray) -> float:
        margin = inputs @ point
        return float(weights @ (np.logaddexp(0, margin) - labels * margin)
                     + point @ penalty @ point / 2)

    for _ in range(steps):
        chance = logistic(inputs @ solution)
        slope = inputs.T @ (weights * (chance - labels)) + penalty @ solution
        curve = (inputs * (weights * chance * (1 - chance))[:, None]).T @ inputs + penalty
        step = np.linalg.solve(curve + 1e-9 * np.eye(outputs + 1), slope)
        while loss(solution - step) > loss(solution) and np.abs(step).max() > 1e-9:
            step = step / 2
        solution = solution - step
        if np.abs(step).max() < 1e-8:
            break
    return np.maximum(solution[:-1] / scale, 0.0), float(solution[-1])
