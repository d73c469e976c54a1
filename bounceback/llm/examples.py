"""Training examples: ``tokens`` and a ``loss_mask`` with one byte per token, 1 if it contributes to the loss."""

from collections.abc import Collection, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bounceback.llm.buffers import prefetch_batches, release_memory
from bounceback.llm.expressions import text_or_empty
from bounceback.llm.frames import IsolatedFrame
from bounceback.llm.vocabulary import (
    TOKEN_DTYPE,
    WordEncoder,
    token_count,
    tokenize_in_batches,
)
from bounceback.operators.ordered import fold_preceding, total


def build_document_examples(
    docs: DataFrame, encoder: WordEncoder, end_id: int
) -> DataFrame:
    """Replace ``text`` with its token ids plus ``end_id``, all unmasked. Null or empty texts yield only ``end_id``."""
    isolated = IsolatedFrame(
        docs, tokens=_encode_with_end_id(text_or_empty(), encoder, end_id)
    )
    examples_df = isolated.rows.withColumn("loss_mask", _uniform_loss_mask(F.lit(True)))
    return isolated.result(examples_df, "tokens", "loss_mask", without=("text",))


def build_conversation_examples(
    turns: DataFrame,
    encoder: WordEncoder,
    end_id: int,
    loss_roles: Collection[str] = ("assistant",),
    part_tokens: int = 1 << 16,
) -> DataFrame:
    """Build one example per ``conv_id`` and ``part`` from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Each turn is encoded as ``role: text`` followed by ``end_id``, and contributes to the loss if its role is in
    ``loss_roles``. A part contains the turns that start in the same block of ``part_tokens`` tokens, so an
    arbitrarily long conversation never has to fit in one task.

    Null roles and texts are treated as empty, null turn numbers sort first, and ties are broken by tokens. Duplicate
    turns are kept, turns with a null ``conv_id`` form one conversation, and other columns are dropped.
    """
    turn_text = F.concat(F.coalesce("role", F.lit("")), F.lit(": "), text_or_empty())
    encoded_df = turns.select(
        "conv_id",
        "turn",
        "role",
        _encode_with_end_id(turn_text, encoder, end_id).alias("tokens"),
    )
    masked_df = encoded_df.withColumns(
        {
            "loss_mask": _uniform_loss_mask(F.col("role").isin(*loss_roles)),
            "tie": F.monotonically_increasing_id(),
        }
    )
    offsets_df = fold_preceding(
        masked_df,
        ["conv_id"],
        ["turn", "tokens", "tie"],
        {"start": total(token_count("tokens"))},
    )
    concat_exprs = (
        F.expr(f"listagg({name}) WITHIN GROUP (ORDER BY start) AS {name}")
        for name in ("tokens", "loss_mask")
    )
    return offsets_df.groupBy(
        "conv_id", F.expr(f"coalesce(start, 0) DIV {part_tokens} AS part")
    ).agg(*concat_exprs)


def _encode_with_end_id(text: Column, encoder: WordEncoder, end_id: int) -> Column:
    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from (
            tokens
            for texts in prefetch_batches(batches)
            for _, tokens in tokenize_in_batches(texts, encoder)
        )
        release_memory()

    return F.concat(encode(text), F.lit(np.array(end_id, TOKEN_DTYPE).tobytes()))


def _uniform_loss_mask(include_in_loss: Column) -> Column:
    return F.repeat(
        F.when(include_in_loss, "\x01").otherwise("\x00"),
        token_count("tokens").cast("int"),
    ).cast("binary")
