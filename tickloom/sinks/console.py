"""Console sink for inspecting a stream interactively."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import islice

from pyspark.sql import DataFrame

DEFAULT_MAX_ROWS = 20
PAGE_ROWS = 1000


@dataclass(frozen=True)
class ConsoleSink:
    """Prints up to `max_rows` rows of each batch as a table, or all rows page by page if `max_rows` is None.

    Spark's built-in console sink collects the whole batch to the driver, which a backlog would overwhelm.
    This sink fetches only the rows it prints and holds one partition at a time. When `max_rows` is set,
    a positive `max_width` also truncates longer values.
    """

    max_rows: int | None = DEFAULT_MAX_ROWS
    max_width: int = 0

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        print(f"Batch: {batch_id}")
        self.show(batch)

    def show(self, df: DataFrame) -> None:
        if self.max_rows is not None:
            df.show(self.max_rows, truncate=self.max_width)
            return
        row_iterator = df.toLocalIterator()
        while page := list(islice(row_iterator, PAGE_ROWS)):
            print(format_table(df.columns, page))


def format_table(header: Sequence[str], rows: Iterable[Sequence]) -> str:
    """Format rows in the style of `DataFrame.show`, without truncation."""
    cells = [
        ["NULL" if value is None else str(value).replace("\n", "\\n") for value in row]
        for row in (header, *rows)
    ]
    widths = [max(map(len, column)) for column in zip(*cells)]
    separator = f"+{'+'.join('-' * width for width in widths)}+"
    header_line, *data_lines = (
        f"|{'|'.join(map(str.ljust, row, widths))}|" for row in cells
    )
    return "\n".join([separator, header_line, separator, *data_lines, separator])
