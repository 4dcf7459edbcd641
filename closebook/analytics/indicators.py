"""Recursive indicators that cannot be expressed as window functions.

Each task receives a batch of full price histories and vectorizes the recurrence across them.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, arrow_udf, inline

from closebook.operators.windows import collect_sorted_arrays

EMA_SPANS = (12, 26)
RSI_SPAN = 14

_INDICATOR_COLUMNS = (*(f"ema_{span}" for span in EMA_SPANS), f"rsi_{RSI_SPAN}")


def compute_smoothed_indicators(prices: DataFrame) -> DataFrame:
    """Compute exponential moving averages and Wilder's relative strength index per price row."""
    fields = ", ".join(f"{name}: double" for name in _INDICATOR_COLUMNS)
    indicators = arrow_udf(_compute_indicator_batch, f"array<struct<{fields}>>")(
        "close_price"
    )
    return (
        collect_sorted_arrays(prices, "symbol", "price_date", "close_price")
        .withColumn("indicators", indicators)
        .select("symbol", inline(arrays_zip("price_date", "indicators")))
        .select("symbol", "price_date", "indicators.*")
    )


def _compute_indicator_batch(histories: pa.Array) -> pa.Array:
    closes = histories.flatten().to_numpy()
    lengths = histories.value_lengths().to_numpy()
    offsets = np.concatenate([[0], np.cumsum(lengths)])

    spans = np.array(EMA_SPANS)
    emas = np.repeat(closes[:, None], len(spans), axis=1)
    change = np.diff(closes, prepend=0.0)
    gain_loss = np.maximum(np.column_stack([change, -change]), 0.0)
    avg_gain_loss = np.zeros_like(gain_loss)
    has_min_periods = np.zeros(len(closes), dtype=bool)
    for step in range(1, lengths.max(initial=0)):
        idx = offsets[:-1][lengths > step] + step
        prev_emas = emas[idx - 1]
        emas[idx] = prev_emas + (closes[idx, None] - prev_emas) * 2 / (spans + 1)
        period = min(step, RSI_SPAN)
        avg_gain_loss[idx] = (
            avg_gain_loss[idx - 1] * (period - 1) + gain_loss[idx]
        ) / period
        has_min_periods[idx] = step >= RSI_SPAN

    total = avg_gain_loss.sum(axis=1)
    is_defined = has_min_periods & (total > 0)
    rsi = pa.array(
        100 * avg_gain_loss[:, 0] / np.where(is_defined, total, 1), mask=~is_defined
    )
    rows = pa.StructArray.from_arrays([*map(pa.array, emas.T), rsi], _INDICATOR_COLUMNS)
    return pa.ListArray.from_arrays(offsets, rows)
