"""Find the first quote that crosses each rule's threshold, without comparing every rule with every quote."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.times import DAY, MINUTE, time_slot
from tickloom.operators.lookups import lookup_join
from tickloom.operators.pairs import tiled_join
from tickloom.operators.picking import first_per_group, top_n_per_group
from tickloom.schemas import ARCHIVE_ORDER
from tickloom.workspace import materialize

SEARCH_SECONDS = (DAY, 5 * MINUTE, 1)
_SLOT_KEYS = ("symbol", "within")


def find_first_crossings(
    quotes: DataFrame, rules: DataFrame, slot_seconds: Sequence[int] = SEARCH_SECONDS
) -> DataFrame:
    """Return each matched rule with the `snapshot_ts`, `feed_id`, `list_pos` and `price` of its earliest match.

    The search prunes progressively shorter time slots by their min and max price. Each slot length must
    divide the previous one. A candidate slot can be a false positive only if it spans a boundary of the
    rule's active period, so the earliest match is in one of the first two candidates. Each rule is thus
    compared with a few hundred slot summaries and the quotes in two of the shortest slots. `quotes` is
    scanned twice: after the first level, only quotes in candidate slots are kept. A symbol with many
    rules or many quotes is split across tasks.
    """
    candidates = rules.withColumn("within", F.lit(0))
    parent_slot = F.lit(0)
    for seconds in slot_seconds:
        slot = time_slot("snapshot_ts", seconds)
        slot_stats = quotes.groupBy(
            "symbol", parent_slot.alias("within"), slot.alias("slot")
        ).agg(
            F.min("price").alias("low"),
            F.max("price").alias("high"),
            F.min("snapshot_ts").alias("first_ts"),
            F.max("snapshot_ts").alias("last_ts"),
        )
        matching_slots = tiled_join(slot_stats, candidates, _SLOT_KEYS).filter(
            _matches_rule("low", "high", "first_ts", "last_ts")
        )
        earliest_slots = top_n_per_group(
            matching_slots, ["rule_id"], ["slot"], 2
        ).selectExpr(*rules.columns, "slot AS within")
        candidates = materialize(earliest_slots, "candidate-slots")
        parent_slot = slot
        if seconds == slot_seconds[0]:
            slots = candidates.select(*_SLOT_KEYS).distinct()
            candidate_quotes = lookup_join(
                quotes.withColumn("within", parent_slot),
                slots,
                _SLOT_KEYS,
                ARCHIVE_ORDER,
                "left_semi",
            )
            quotes = materialize(candidate_quotes.drop("within"), "candidate-quotes")

    ticks = first_per_group(
        quotes, ["symbol", "snapshot_ts", "price"], ARCHIVE_ORDER
    ).withColumn("within", parent_slot)
    matches = tiled_join(ticks, candidates, _SLOT_KEYS).filter(
        _matches_rule("price", "price", "snapshot_ts", "snapshot_ts")
    )
    return first_per_group(matches.drop("within"), ["rule_id"], ARCHIVE_ORDER)


def _matches_rule(low: str, high: str, first_ts: str, last_ts: str) -> Column:
    return F.expr(
        f"""{last_ts} >= active_from AND (active_to IS NULL OR {first_ts} < active_to)
        AND CASE direction WHEN 'above' THEN {high} >= threshold WHEN 'below' THEN {low} <= threshold END"""
    )
