r"""Build chat training examples by prefix-target expansion.

Each assistant turn produces one example: the text is the conversation up to and including that turn,
and the loss mask covers only that reply. A turn is serialized as

    ### role: text</turn>

followed by a newline. Delimiters inside roles and texts are backslash-escaped, as in `##\#` and
`<\/turn>`, and backslashes are doubled. Content therefore cannot inject a turn, and unescaping restores it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.corpus import coalesce_to_empty

TURN_START, ROLE_END, TURN_END = "### ", ": ", "</turn>\n"
TRAINED_ROLE = "assistant"
TURNS_PER_TASK = 64

_TEXT_ESCAPE_PATTERN = r"\\|#(?<=###)|/(?<=</)(?=turn>)"
_ROLE_ESCAPE_PATTERN = rf"{_TEXT_ESCAPE_PATTERN}| (?<=: )"


def build_prefix_examples(
    conversations: DataFrame,
    trained_role: str = TRAINED_ROLE,
    keep_unanswered: bool = False,
    turns_per_task: int = TURNS_PER_TASK,
) -> DataFrame:
    """Build one example per `trained_role` turn from rows of `conv_id`, `turn`, `role` and `text`.

    Returns `conv_id`, `n_turns` (in the example), `is_whole` (whether it includes every turn), `text`, and
    the loss mask as the code point range [`loss_start`, `loss_end`). Turns after the last reply are dropped
    unless `keep_unanswered` is set, which adds the full conversation as an example with an empty mask.

    Each example includes its full context, so a conversation must fit in one row. Output size is quadratic
    in conversation length, so long conversations are split across tasks in chunks of `turns_per_task` turns.

    Null roles and texts become empty strings. Rows are ordered by `turn` (nulls last), then by role and
    text, and duplicate rows are kept as separate turns. Rows with a null `conv_id` are dropped, other
    columns are ignored, and empty input produces an empty result.
    """
    short_examples, long_examples = build_examples_by_length(
        conversations, trained_role, keep_unanswered, turns_per_task
    )
    return short_examples.union(long_examples)


def build_examples_by_length(
    conversations: DataFrame,
    trained_role: str = TRAINED_ROLE,
    keep_unanswered: bool = False,
    turns_per_task: int = TURNS_PER_TASK,
) -> tuple[DataFrame, DataFrame]:
    """Return the output of `build_prefix_examples` as separate DataFrames for short and long conversations.

    Short conversations have at most `turns_per_task` turns. Their examples are still partitioned by
    `conv_id`, but a union loses that partitioning. To aggregate by conversation, group each DataFrame
    separately so that only the long conversations are reshuffled.
    """
    turn = F.struct(
        F.isnull("turn"),
        "turn",
        coalesce_to_empty("role").alias("role"),
        coalesce_to_empty("text").alias("text"),
    )
    dialogues = (
        conversations.filter(F.col("conv_id").isNotNull())
        .select("conv_id", turn.alias("turn"))
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_list("turn")).alias("turns"))
        .withColumn("total", F.size("turns"))
    )
    long_chunks = (
        dialogues.filter(F.col("total") > turns_per_task)
        .withColumn("first", F.expr(f"explode(sequence(1, total, {turns_per_task:d}))"))
        .withColumn("turns", F.expr(f"slice(turns, 1, first + {turns_per_task - 1:d})"))
        .repartition("conv_id", "first")
    )
    short_dialogues = dialogues.filter(F.col("total") <= turns_per_task).withColumn(
        "first", F.lit(1)
    )
    return _explode_examples(
        short_dialogues, trained_role, keep_unanswered
    ), _explode_examples(long_chunks, trained_role, keep_unanswered)


def _explode_examples(
    dialogues: DataFrame, trained_role: str, keep_unanswered: bool
) -> DataFrame:
    """Explode each row's `turns` into the examples that end at or after turn `first` (1-based)."""
    rendered_turns = F.transform(
        "turns",
        lambda turn: F.struct(
            F.concat(
                F.lit(TURN_START),
                _escape(turn.role, _ROLE_ESCAPE_PATTERN),
                F.lit(ROLE_END),
            ).alias("head"),
            F.concat(_escape(turn.text, _TEXT_ESCAPE_PATTERN), F.lit(TURN_END)).alias(
                "body"
            ),
            (turn.role == trained_role).alias("is_trained"),
        ),
    )
    return (
        dialogues.withColumn("turns", rendered_turns)
        .withColumn("lines", F.expr("transform(turns, turn -> turn.head || turn.body)"))
        .withColumn("n_turns", F.expr("explode(sequence(first, size(turns)))"))
        .withColumns(
            {
                "reply": F.expr("turns[n_turns - 1]"),
                "is_whole": F.expr("n_turns = total"),
            }
        )
        .filter(
            F.col("reply.is_trained") | (F.col("is_whole") & F.lit(keep_unanswered))
        )
        .withColumn("text", F.expr("array_join(slice(lines, 1, n_turns), '')"))
        .withColumn("loss_end", F.length("text") - len(TURN_END))
        .withColumn(
            "loss_start",
            F.expr(
                f"loss_end - IF(reply.is_trained, length(reply.body) - {len(TURN_END)}, 0)"
            ),
        )
        .select("conv_id", "n_turns", "is_whole", "text", "loss_start", "loss_end")
    )


def parse_turns(text: Column | str) -> Column:
    """Parse an example's text into an array of structs with each turn's unescaped `role` and `text`."""
    lines = F.filter(F.split(text, TURN_END), lambda line: line != "")
    parts = F.transform(
        lines,
        lambda line: F.split(F.substr(line, F.lit(len(TURN_START) + 1)), ROLE_END, 2),
    )
    return F.transform(
        parts,
        lambda part: F.struct(
            _unescape(part[0]).alias("role"), _unescape(part[1]).alias("text")
        ),
    )


def extract_trained_text() -> Column:
    """Return the unescaped text covered by an example's loss mask."""
    return _unescape(F.expr("substring(text, loss_start + 1, loss_end - loss_start)"))


def _escape(text: Column, pattern: str) -> Column:
    return F.regexp_replace(text, pattern, r"\\$0")


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\(.)", "$1")
