"""When to charge and discharge a battery so that it saves the most carbon.

The best plan depends on all hours at once, but only through the battery's level. So
an area's hours are cut into blocks, worked on apart: each block first reports the most
it can save between every pair of levels at its ends. These small tables, one per four
weeks, give the best level at every border. With its two levels known, each block
then finds its own hours' plan. No task holds more than one block of hours.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmix.functions.shipping import ship_with_tasks
from gridmix.functions.timecols import MICROS_PER_HOUR, ntz_micros
from gridmix.operators.vintages import newest_hourly

BLOCK_HOURS = 24 * 28
PLAN_COLUMNS = ["utility", "forecast_timestamp", "carbon_intensity", "charge_kwh", "stored_kwh", "saved_g", "total_saved_g"]


def step(best: np.ndarray, value: float, efficiency: float) -> tuple[np.ndarray, np.ndarray]:
    """Most saved at each level after one more hour, and the charge (-1, 0 or 1) that leads there.

    ``best`` holds the savings before the hour, levels along the last axis. Whole charges suffice:
    limits are whole numbers, so some best plan is made of them.
    """
    options = np.full((3, *best.shape), -np.inf)
    options[0] = best
    options[1, ..., 1:] = best[..., :-1] - value
    options[2, ..., :-1] = best[..., 1:] + efficiency * value
    choice = options.argmax(axis=0)
    return np.take_along_axis(options, choice[None], axis=0)[0], np.array([0, 1, -1])[choice]


def start_levels(capacity: int) -> np.ndarray:
    """Savings of a block without hours: nothing for each start level (rows), if the level (columns) stays."""
    return np.where(np.eye(capacity + 1, dtype=bool), 0.0, -np.inf)


def block_savings(hours: pd.DataFrame, capacity: int, efficiency: float) -> pd.DataFrame:
    """The most that one block can save from each start level to each end level, row by row."""
    best = start_levels(capacity)
    for value in hours.sort_values("forecast_timestamp")["value"]:
        best, _ = step(best, value, efficiency)
    return pd.DataFrame({"utility": [hours["utility"].iloc[0]], "block": [hours["block"].iloc[0]], "savings": [best.ravel()]})


def border_levels(blocks: pd.DataFrame, capacity: int) -> pd.DataFrame:
    """The best level at both ends of each of an area's blocks, empty before the first and after the last."""
    blocks = blocks.sort_values("block")
    tables = [np.asarray(s).reshape(capacity + 1, capacity + 1) for s in blocks["savings"]]
    best, came_from = start_levels(capacity)[0], []
    for table in tables:
        through = best[:, None] + table
        came_from.append(through.argmax(axis=0))
        best = through.max(axis=0)
    levels = [0]
    for origin in reversed(came_from):
        levels.append(int(origin[levels[-1]]))
    levels.reverse()
    return pd.DataFrame({"utility": blocks["utility"], "block": blocks["block"], "first_level": levels[:-1],
                         "last_level": levels[1:], "total_saved_g": best[0]})


def block_plan(hours: pd.DataFrame, capacity: int, efficiency: float) -> pd.DataFrame:
    """The hours of one block with the charges of its best plan between its two border levels."""
    hours = hours.sort_values("forecast_timestamp")
    best, choices = start_levels(capacity)[hours["first_level"].iloc[0]], []
    for value in hours["value"]:
        best, choice = step(best, value, efficiency)
        choices.append(choice)
    level, stored, charges = int(hours["last_level"].iloc[0]), [], []
    for choice in reversed(choices):
        stored.append(float(level))
        charges.append(float(choice[level]))
        level -= int(choice[level])
    charge = np.array(charges[::-1])
    value = hours["value"].to_numpy()
    saved = np.where(charge > 0, -charge * value, np.where(charge < 0, -charge * efficiency * value, 0.0))
    return hours.rename(columns={"value": "carbon_intensity"}).assign(
        charge_kwh=charge, stored_kwh=stored[::-1], saved_g=saved)[PLAN_COLUMNS]


def storage_schedule(log: DataFrame, capacity_kwh: int = 4, efficiency: float = 0.8) -> DataFrame:
    """The plan over each area's newest forecast that saves the most carbon, one row per hour.

    Up to 1 kWh goes in (positive ``charge_kwh``) or out an hour; ``efficiency`` is the share of a stored
    kWh that comes back. The battery starts and ends empty, and keeps its level over hours without a
    forecast. ``total_saved_g`` is the whole plan's saving. Work grows with the square of ``capacity_kwh``.
    """
    capacity, efficiency = int(capacity_kwh), float(efficiency)
    if capacity < 1 or capacity != capacity_kwh:
        raise ValueError(f"capacity_kwh must be a whole number from 1, got {capacity_kwh}")
    if not 0 < efficiency <= 1:
        raise ValueError(f"efficiency must be above 0 and at most 1, got {efficiency}")
    block = F.floor(ntz_micros(F.col("forecast_timestamp")) / F.lit(MICROS_PER_HOUR * BLOCK_HOURS))
    hours = newest_hourly(log).withColumn("block", block)
    savings = hours.groupBy("utility", "block").applyInPandas(
        lambda rows: block_savings(rows, capacity, efficiency), "utility string, block long, savings array<double>")
    levels = savings.groupBy("utility").applyInPandas(
        lambda rows: border_levels(rows, capacity),
        "utility string, block long, first_level int, last_level int, total_saved_g double")
    return hours.join(levels, ["utility", "block"]).groupBy("utility", "block").applyInPandas(
        lambda rows: block_plan(rows, capacity, efficiency),
        "utility string, forecast_timestamp timestamp_ntz, carbon_intensity double, charge_kwh double, stored_kwh double, "
        "saved_g double, total_saved_g double")


ship_with_tasks(sys.modules[__name__])
