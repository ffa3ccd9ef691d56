"""Format chats as training examples: one per assistant turn, with loss on that reply only.

A turn is formatted as `<s>[ROLE]role[/ROLE]text</s>`. Control tokens in a role or text are escaped
with a backslash after their first character, so `</s>` becomes `<\\/s>`. A token that already has
backslashes there gets one more, which makes the escaping reversible.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.documents import text_or_empty

TURN_START = "<s>[ROLE]"
ROLE_END = "[/ROLE]"
TURN_END = "</s>"

# Matches after the first character of a control token. Many tokenizers also reserve [INST].
_CONTROL_TOKEN_LOOKAHEAD = r"(?=/?(?:s>|ROLE\]|INST\]))"
_TURN_PATTERN = r"(?s)<s>\[ROLE\](.*?)\[/ROLE\](.*?)</s>"

# Number of examples from one conversation that a task generates at a time.
EXAMPLES_PER_BLOCK = 32


def escape(text: Column) -> Column:
    """Escape the control tokens in `text`."""
    return F.regexp_replace(text, rf"([<\[]\\*+){_CONTROL_TOKEN_LOOKAHEAD}", r"$1\\")


def unescape(text: Column) -> Column:
    """Undo `escape`."""
    return F.regexp_replace(text, rf"([<\[])\\(\\*+){_CONTROL_TOKEN_LOOKAHEAD}", "$1$2")


def expand_examples(turns: DataFrame, keep_unanswered: bool = False) -> DataFrame:
    """Build one example per assistant turn in `turns` (`conv_id`, `turn`, `role`, `text`).

    Returns `conv_id`, the example's `n_turns` and `text`, and the loss mask as the code point range
    [`loss_start`, `loss_end`). With `keep_unanswered`, a conversation that ends with another role
    also gets a final example with all its turns and an empty mask.

    Null roles and texts are treated as empty, null turn numbers sort last, and rows with a null
    `conv_id` form one conversation. Ties are broken by role and text, and duplicate rows are kept
    as separate turns. Other columns are ignored. Each example includes all earlier turns, so a
    conversation must fit in one string. The total size of its examples is quadratic, so they are
    repartitioned across tasks in blocks.
    """
    normalized_turns = turns.select(
        "conv_id",
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty("text").alias("text"),
    )
    turn_window = Window.partitionBy("conv_id").orderBy(
        F.asc_nulls_last("turn"), "role", "text"
    )
    cumulative_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    body = escape(F.col("text"))
    is_reply = F.col("role") == "assistant"
    formatted_turn = F.concat(
        F.lit(TURN_START), escape(F.col("role")), F.lit(ROLE_END), body, F.lit(TURN_END)
    )
    is_last = F.lead(F.lit(True)).over(turn_window).isNull()
    target = F.struct(
        F.row_number().over(turn_window).alias("n_turns"),
        F.sum(F.length(formatted_turn))
        .over(cumulative_window)
        .cast("int")
        .alias("end"),
        F.when(is_reply, F.length(body)).otherwise(0).alias("trainable"),
    )
    turns_with_offsets = normalized_turns.select(
        "conv_id",
        formatted_turn.alias("written"),
        target.alias("target"),
        (is_reply | (is_last & F.lit(keep_unanswered))).alias("ends_example"),
    )
    sorted_turns = F.array_sort(F.collect_list(F.struct("target.n_turns", "written")))
    conversations = turns_with_offsets.groupBy("conv_id").agg(
        F.array_join(sorted_turns["written"], "").alias("transcript"),
        F.array_sort(
            F.collect_list(F.when(F.col("ends_example"), F.col("target")))
        ).alias("all"),
    )

    block_starts = F.sequence(F.lit(1), F.size("all"), F.lit(EXAMPLES_PER_BLOCK))
    blocks = (
        conversations.select(
            "*", F.explode(F.when(F.size("all") > 0, block_starts)).alias("first")
        )
        .select(
            "*", F.slice("all", "first", F.lit(EXAMPLES_PER_BLOCK)).alias("targets")
        )
        .repartition("conv_id", "first")
    )
    loss_end = F.col("end") - len(TURN_END)
    return blocks.select("conv_id", "transcript", F.inline("targets")).select(
        "conv_id",
        "n_turns",
        F.left("transcript", "end").alias("text"),
        (loss_end - F.col("trainable")).alias("loss_start"),
        loss_end.alias("loss_end"),
    )


def parse_turns(example: Column) -> Column:
    """Parse an example's text into an array of (`role`, `text`) structs."""
    roles, texts = (
        F.regexp_extract_all(example, F.lit(_TURN_PATTERN), group) for group in (1, 2)
    )
    return F.zip_with(
        roles,
        texts,
        lambda role, text: F.struct(
            unescape(role).alias("role"), unescape(text).alias("text")
        ),
    )


def audit_examples(examples: DataFrame) -> DataFrame:
    """Reconstruct each conversation from its examples to verify that formatting is lossless.

    Returns `n_turns` and `turns_sha256` for the longest example, `loss_chars` and `loss_sha256` for
    all text in the loss masks, and the total `formatted_chars` across all `n_examples`.
    """
    start = F.col("loss_start")
    end = F.col("loss_end")
    reply = unescape(F.substring("text", start + 1, end - start)).alias("reply")
    conversations = examples.groupBy("conv_id").agg(
        parse_turns(F.max_by("text", "n_turns")).alias("turns"),
        F.array_sort(F.collect_list(F.struct("n_turns", reply))).alias("replies"),
        F.sum(F.length("text")).alias("formatted_chars"),
        F.count("*").alias("n_examples"),
    )
    lines = F.transform(
        "turns", lambda turn: F.format_string("%s\n%s\n", turn.role, turn.text)
    )
    loss_text = F.array_join("replies.reply", "")
    return conversations.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length(loss_text).cast("long").alias("loss_chars"),
        F.sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
        "n_examples",
    )
