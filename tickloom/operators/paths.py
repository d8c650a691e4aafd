"""Extract typed values from JSON text by path, without a schema for the whole document."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.json_values import variant_type
from tickloom.operators.codec import with_json_value

_ARRAY_WILDCARD = "[*]"
_ACCEPTED_TYPES = {
    "string": ["string"],
    "double": ["double", "bigint"],
    "bigint": ["bigint"],
    "boolean": ["boolean"],
}


@dataclass(frozen=True)
class JsonPath:
    """A JSON path such as `$.data[0].last.px` and its expected value type.

    With `[*]` in the path, the result is an array of all matching values, empty if there are none.
    """

    path: str
    value_type: str = "string"

    def __post_init__(self) -> None:
        if self.value_type not in _ACCEPTED_TYPES:
            raise ValueError(
                f"The type of {self.path} must be one of {', '.join(_ACCEPTED_TYPES)}."
            )
        if not self.path.startswith("$"):
            raise ValueError(f"The path {self.path} must start with $.")


def extract_paths(
    df: DataFrame,
    json_col: str,
    paths: Mapping[str, JsonPath],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return the `keep` columns and one column per path, parsing each document only once.

    Values are never coerced: a quoted `"1.5"` requested as a double returns null, as a missing path does.
    """
    columns = (
        _extract(F.col("_document"), spec.path, spec.value_type).alias(name)
        for name, spec in paths.items()
    )
    return with_json_value(df, json_col, "_document").select(*keep, *columns)


def _extract(document: Column, path: str, value_type: str) -> Column:
    array_path, wildcard, subpath = path.partition(_ARRAY_WILDCARD)
    if not wildcard:
        value = F.try_variant_get(document, path, "variant")
        return F.when(
            variant_type(value).isin(_ACCEPTED_TYPES[value_type]),
            value.try_cast(value_type),
        )
    elements = F.try_variant_get(document, array_path, "array<variant>")
    matches = F.array_compact(
        F.transform(
            elements, lambda element: _extract(element, f"${subpath}", value_type)
        )
    )
    return F.coalesce(
        F.flatten(matches) if _ARRAY_WILDCARD in subpath else matches, F.array()
    )
