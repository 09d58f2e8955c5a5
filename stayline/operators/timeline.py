"""Skew-tolerant window operations that split long stays across tasks.

A window partitioned only by stay would send a very long stay to a single task. These windows are also
partitioned by time block. Dependencies across blocks are handled in one of two ways:

* For an unbounded lookback or lookahead, each block is aggregated to one summary row. Only the
  summaries are windowed by stay, and the result is joined back to the blocks.
* For a bounded lookback or lookahead, rows near a boundary are replicated into the adjacent block.

The results are identical to those of a window partitioned only by stay.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc

from stayline.functions.measures import bin_index
from stayline.functions.templates import quoted, template_replacements
from stayline.partitioning import repartition_by_input_size
from stayline.schema import OFFSET, STAY_ID

BLOCK = "_block"
OWN = "_own"
_EARLIER_ROWS = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


@dataclass(frozen=True)
class Timeline:
    """Window operations partitioned by `keys` and ordered by an integer `time` column.

    Keys and time must be non-null and unique together, so a block's span bounds its row count.
    `descending` reverses the order, so "previous" and "before" refer to later times.
    """

    keys: tuple[str, ...] = (STAY_ID,)
    time: str = OFFSET
    block_span: int = 4096
    descending: bool = False

    def in_blocks(self, df: DataFrame) -> DataFrame:
        """Add the `BLOCK` column and repartition by the keys and block.

        The methods below do this automatically. Calling it first keeps the column in their output,
        so a downstream aggregation can group by it without another shuffle.
        """
        with_block = df.withColumn(BLOCK, bin_index(self.time, self.block_span))
        return repartition_by_input_size(with_block, *self.keys, BLOCK)

    def previous(self, df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
        """Add the previous row's values, including nulls; `columns` maps output names to source columns."""
        time_col = quoted(self.time)
        window = self._within_block()
        output_exprs = {
            name: f"IF(lag({time_col}) {window} IS NULL, _edge.{source}, lag({source}) {window})"
            for name, source in zip(columns, map(quoted, columns.values()))
        }
        # Keep every column so that the block summary and the window reuse the same shuffle.
        fields = [
            quoted(name) for name in df.columns if name not in (*self.keys, BLOCK)
        ]
        last_row_fields = ", ".join(
            f"{self._at_end(field, time_col)} AS {field}" for field in fields
        )
        block_aggs = {"_edge": f"struct({last_row_fields})"}
        return self._two_level(
            df, block_aggs, f"lag({{0}}) {self._across_blocks()}", output_exprs
        )

    def last_known(self, df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
        """Add each column's last non-null value before the current row, with unbounded lookback."""
        block_aggs, output_exprs = {}, {}
        for index, (name, source) in enumerate(
            zip(columns, map(quoted, columns.values()))
        ):
            observed_at = f"IF({source} IS NULL, NULL, {quoted(self.time)})"
            block_aggs[f"_known{index}"] = self._at_end(source, observed_at)
            last_in_block = f"last({source}, true) {self._within_block(_EARLIER_ROWS)}"
            output_exprs[name] = f"coalesce({last_in_block}, _known{index})"
        cross_block_template = f"last({{0}}, true) {self._across_blocks(_EARLIER_ROWS)}"
        return self._two_level(df, block_aggs, cross_block_template, output_exprs)

    def running_count(self, df: DataFrame, output_col: str, flag_col: str) -> DataFrame:
        """Add a running count of rows where `flag_col` is true, including the current row."""
        count_expr = f"count_if({quoted(flag_col)})"
        cross_block_template = f"sum({{0}}) {self._across_blocks(_EARLIER_ROWS)}"
        output_expr = f"{count_expr} {self._within_block()} + coalesce(_earlier, 0)"
        return self._two_level(
            df,
            {"_earlier": count_expr},
            cross_block_template,
            {output_col: output_expr},
        )

    def nearby(
        self,
        df: DataFrame,
        build_columns: Callable[[WindowSpec], dict[str, Column]],
        before: int = 0,
        after: int = 0,
    ) -> DataFrame:
        """Add window columns with a lookback of at most `before` and a lookahead of at most `after`.

        `build_columns` receives an ordered window containing every row in that time range. The
        window may contain additional rows, so the expressions must enforce the bounds themselves.
        """
        sort_order = desc(self.time) if self.descending else asc(self.time)
        window = Window.partitionBy(*self.keys, BLOCK).orderBy(sort_order)
        windowed = self.with_margins(df, before, after).withColumns(
            build_columns(window)
        )
        return windowed.where(OWN).drop(BLOCK, OWN)

    def with_margins(self, df: DataFrame, before: int, after: int) -> DataFrame:
        """Assign rows to blocks and replicate them into adjacent blocks to cover lookback and lookahead.

        Adds `BLOCK` and `OWN`, which is false for replicated rows. The result is explicitly
        repartitioned by block; otherwise it could keep the stay partitioning of an upstream join.
        """
        span = max(self.block_span, before, after)
        time_col = quoted(self.time)
        offsets = (0, -before, after) if self.descending else (0, before, -after)
        block_exprs = ", ".join(
            f"coalesce(try_add({time_col}, {offset}), {time_col}) div {span}"
            for offset in offsets
        )
        replicated = df.withColumn(
            BLOCK, F.expr(f"explode(array_distinct(array({block_exprs})))")
        )
        is_original = col(BLOCK) == bin_index(self.time, span)
        return repartition_by_input_size(replicated, *self.keys, BLOCK).withColumn(
            OWN, is_original
        )

    def _two_level(
        self,
        df: DataFrame,
        block_aggs: Mapping[str, str],
        cross_block_template: str,
        output_exprs: Mapping[str, str],
    ) -> DataFrame:
        """Compute `block_aggs`, combine preceding blocks with `cross_block_template`, then add `output_exprs`."""
        partitioned = df if BLOCK in df.columns else self.in_blocks(df)
        preceding_summaries = (
            partitioned.groupBy(*self.keys, BLOCK)
            .agg(*(F.expr(f"{expr} AS {name}") for name, expr in block_aggs.items()))
            .withColumns(template_replacements(block_aggs, cross_block_template))
        )
        return (
            partitioned.join(preceding_summaries, [*self.keys, BLOCK], "left")
            .withColumns({name: F.expr(expr) for name, expr in output_exprs.items()})
            .selectExpr(*map(quoted, dict.fromkeys([*df.columns, *output_exprs])))
        )

    def _within_block(self, frame: str = "") -> str:
        return self._over((*self.keys, BLOCK), self.time, frame)

    def _across_blocks(self, frame: str = "") -> str:
        return self._over(self.keys, BLOCK, frame)

    def _over(self, partition_cols: tuple[str, ...], order_col: str, frame: str) -> str:
        keys = ", ".join(map(quoted, partition_cols))
        direction = "DESC" if self.descending else "ASC"
        return f"OVER (PARTITION BY {keys} ORDER BY {quoted(order_col)} {direction} {frame})"

    def _at_end(self, value_expr: str, time_expr: str) -> str:
        return f"{'min_by' if self.descending else 'max_by'}({value_expr}, {time_expr})"
