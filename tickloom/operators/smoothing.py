"""Exponential moving averages (EMA). Each value depends on the previous one, which window functions cannot express."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType


def with_exponential_means(
    rows: DataFrame, key: str, order: str, value: str, **spans: int
) -> DataFrame:
    """Add one EMA column per `name=span`, seeded with each key's first value and using alpha = 2 / (span + 1).

    Intended for resampled series, whose length is bounded by the time range. Sorted rows are processed
    in batches containing many keys, and only the latest averages are carried between batches. The other
    columns stay in Arrow, because pandas would make timestamps in the repeated daylight saving hour ambiguous.
    """

    def compute_emas(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        previous_row = None
        for batch in batches:
            keys = batch[key].to_pandas()
            series_ids = keys.ne(keys.shift()).cumsum()
            for name, span in spans.items():
                alpha = 2 / (span + 1)
                values = pd.Series(batch[value].to_numpy().astype(float))
                if previous_row and previous_row[key] == keys[0]:
                    values[0] = alpha * values[0] + (1 - alpha) * previous_row[name]
                ema = values.groupby(series_ids).ewm(alpha=alpha, adjust=False).mean()
                batch = batch.append_column(name, pa.array(ema.to_numpy()))
            [previous_row] = batch.select([key, *spans])[-1:].to_pylist()
            yield batch

    schema = StructType(
        rows.schema.fields + [StructField(name, DoubleType()) for name in spans]
    )
    return (
        rows.repartition(key)
        .sortWithinPartitions(key, order)
        .mapInArrow(compute_emas, schema)
    )
