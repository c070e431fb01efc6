"""Row id bitmaps for flagging rows of a materialized table without shuffling it."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators import keys
from tillhouse.sources.scratch import ScratchDirectory

# A block holds 16 64-bit words, covering 1,024 consecutive ids. It uses about as much memory as four plain keys.
_WORD_SHIFT, _BLOCK_SHIFT, _WORDS = 6, 10, 16
_KEYS_PER_BLOCK = 4


class RowIdBitmap:
    """An exact set of ``monotonically_increasing_id`` values, materialized in ``scratch`` with one bit per row.

    These ids are dense, so the bitmap for a table of up to 500 million rows can be broadcast and the
    table only needs to be scanned. Larger bitmaps fall back to a shuffle join. If ``per`` is given, the
    members are grouped by those columns and each group gets its own bitmap.
    """

    def __init__(
        self,
        members: DataFrame,
        row_id_col: str,
        scratch: ScratchDirectory,
        per: Sequence[str] = (),
    ):
        self._block = F.shiftright(row_id_col, _BLOCK_SHIFT)
        self._word = f"int(shiftright({row_id_col}, {_WORD_SHIFT}) & {_WORDS - 1})"
        self._bit = f"shiftleft(1L, int({row_id_col} & 63))"
        words_sql = ", ".join(
            f"bit_or(if({self._word} = {word_index}, {self._bit}, 0))"
            for word_index in range(_WORDS)
        )
        grouped = members.groupBy(*per, self._block.alias("_block"))
        self._blocks = scratch.materialize(
            grouped.agg(F.expr(f"array({words_sql})").alias("_words"))
        )
        distinct_blocks = (
            self._blocks.select("_block").distinct() if per else self._blocks
        )
        block_count = distinct_blocks.count()
        self._is_empty = block_count == 0
        self._is_small = _KEYS_PER_BLOCK * block_count <= keys.BROADCAST_KEY_LIMIT

    def flag(
        self, df: DataFrame, output_col: str, group_filter: Column | None = None
    ) -> DataFrame:
        """Add a boolean set membership column. ``group_filter`` selects one bitmap by its ``per`` columns."""
        if self._is_empty:
            # A literal lets the optimizer resolve a filter for members without scanning the table.
            return df.withColumn(output_col, F.lit(False))
        blocks = (
            self._blocks if group_filter is None else self._blocks.filter(group_filter)
        ).select("_block", "_words")
        with_block_id = df.withColumn("_block", self._block)
        joined = with_block_id.join(
            F.broadcast(blocks) if self._is_small else blocks, "_block", "left"
        )
        is_member = F.expr(f"coalesce(get(_words, {self._word}) & {self._bit}, 0) != 0")
        return joined.select(*df.columns, is_member.alias(output_col))
