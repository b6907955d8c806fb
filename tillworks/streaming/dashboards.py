"""Live dashboard results: revenue, cart status, conversion funnel, stock alerts and support response times."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, floor, lit, min_by, struct, when

from tillworks import schema
from tillworks.functions.arithmetic import line_revenue, percent
from tillworks.functions.labels import has_status
from tillworks.functions.times import hour_start, seconds_between
from tillworks.kpis.products import (
    LOW_STOCK_THRESHOLD,
    conversion_funnel,
    with_funnel_rates,
)
from tillworks.operators.frames import union_all
from tillworks.operators.joins import skew_join
from tillworks.operators.ordering import with_running_total
from tillworks.sources.scratch import checkpoint
from tillworks.sources.store import Version
from tillworks.streaming import topics
from tillworks.streaming.live_result import BatchDelta, LiveResult, PreviousRowsLookup

AGENT = "Support Agent"


def _accumulate(
    get_previous: PreviousRowsLookup, deltas: DataFrame, key: str
) -> DataFrame:
    """Return updated totals for the keys in ``deltas``, summing all non-key columns."""
    sums = [F.sum(name).alias(name) for name in deltas.columns if name != key]
    deltas_by_key = deltas.groupBy(key).agg(*sums)
    return (
        get_previous(deltas_by_key).unionByName(deltas_by_key).groupBy(key).agg(*sums)
    )


class HourlyRevenue(LiveResult):
    """Line count, units sold and revenue of incoming order lines, by hour of creation."""

    name = "hourly_revenue"
    key = "hour_start"
    columns = "hour_start timestamp_ntz, item_count bigint, units_sold bigint, revenue decimal(31,2)"
    topics = (topics.ORDER_ITEMS,)

    def refresh(
        self, get_previous: PreviousRowsLookup, batch_delta: BatchDelta
    ) -> DataFrame:
        sign = col("sign")
        deltas = batch_delta.rows(schema.ORDER_ITEMS).select(
            hour_start("created_at").alias("hour_start"),
            sign.alias("item_count"),
            (sign * col("quantity").cast("bigint")).alias("units_sold"),
            (sign * line_revenue()).alias("revenue"),
        )
        return _accumulate(get_previous, deltas, self.key)

    def present(self, df: DataFrame) -> DataFrame:
        return df.filter("item_count > 0")


class CartStatus(LiveResult):
    """Cart counts by creation date and status. A status change moves the cart to the new status's count."""

    name = "cart_status"
    key = "cart_day"
    columns = "cart_day date, cart_count bigint, active_carts bigint, abandoned_carts bigint, completed_carts bigint"
    topics = (topics.CARTS,)

    def opening(self, tables: Version) -> DataFrame | None:
        carts = tables.table(schema.CARTS.name)
        empty_lookup = partial(self.latest_rows, Version(tables.store))
        return (
            None
            if carts.isEmpty()
            else self._count(empty_lookup, carts.withColumn("sign", lit(1)))
        )

    def refresh(
        self, get_previous: PreviousRowsLookup, batch_delta: BatchDelta
    ) -> DataFrame:
        return self._count(get_previous, batch_delta.rows(schema.CARTS))

    def present(self, df: DataFrame) -> DataFrame:
        return df.filter("cart_count > 0").withColumn(
            "abandoned_cart_rate", percent("abandoned_carts", "cart_count")
        )

    def _count(self, get_previous: PreviousRowsLookup, carts: DataFrame) -> DataFrame:
        status_cols = (
            when(has_status(status), col("sign")).otherwise(0).alias(f"{status}_carts")
            for status in ("active", "abandoned", "completed")
        )
        deltas = carts.filter("created_at IS NOT NULL").select(
            col("created_at").cast("date").alias("cart_day"),
            col("sign").alias("cart_count"),
            *status_cols,
        )
        return _accumulate(get_previous, deltas, self.key)


class ConversionFunnel(LiveResult):
    """Views, cart additions and purchases per product, across both stored and incoming rows."""

    name = "conversion_funnel"
    key = "product_id"
    columns = "product_id string, views bigint, cart_adds bigint, purchases bigint"
    topics = (topics.PRODUCT_VIEWS, topics.CART_ITEMS, topics.ORDER_ITEMS)

    _STAGES = {
        "views": schema.PRODUCT_VIEWS,
        "cart_adds": schema.CART_ITEMS,
        "purchases": schema.ORDER_ITEMS,
    }

    def opening(self, tables: Version) -> DataFrame:
        stage_dfs = (tables.table(table.name) for table in self._STAGES.values())
        return conversion_funnel(*stage_dfs, how="full").select(self.key, *self._STAGES)

    def refresh(
        self, get_previous: PreviousRowsLookup, batch_delta: BatchDelta
    ) -> DataFrame:
        deltas = union_all(
            batch_delta.rows(table).selectExpr(
                self.key,
                *(
                    f"{'sign' if count_col == stage else 0} AS {count_col}"
                    for count_col in self._STAGES
                ),
            )
            for stage, table in self._STAGES.items()
        )
        return _accumulate(
            get_previous, deltas.filter("product_id IS NOT NULL"), self.key
        )

    def present(self, df: DataFrame) -> DataFrame:
        return with_funnel_rates(df.filter("views + cart_adds + purchases > 0"))


class LowStockAlerts(LiveResult):
    """For each product, the first incoming order line after which its stock is below the threshold.

    The result also stores cumulative units sold, so batches update it incrementally. Only products with an
    out-of-order or retracted order line are recomputed from all their lines.
    """

    name = "low_stock_alerts"
    key = "product_id"
    columns = "product_id string, units_sold bigint, last_line bigint, alert struct<arrival_no: bigint, stock_left: bigint>"
    topics = (topics.ORDER_ITEMS,)
    also_reads = (schema.PRODUCTS,)

    def __init__(self, threshold: int = LOW_STOCK_THRESHOLD):
        self.threshold = threshold

    def refresh(
        self, get_previous: PreviousRowsLookup, batch_delta: BatchDelta
    ) -> DataFrame:
        initial_state = checkpoint(self._before_new_lines(get_previous, batch_delta))
        lines = batch_delta.added(schema.ORDER_ITEMS)
        if not (
            to_recompute := initial_state.filter("restarts").select("product_id")
        ).isEmpty():
            prior_lines = batch_delta.after.changes(schema.ORDER_ITEMS.name).filter(
                col("batch_no") <= batch_delta.before.number
            )
            lines = lines.unionByName(
                skew_join(
                    prior_lines, to_recompute, "product_id", "left_semi", ["arrival_no"]
                )
            )

        # Each product's opening balance has a null arrival number, so it sorts before the product's order lines.
        balance_expr = "stock_quantity - zeroifnull(so_far.units_sold) AS movement"
        balances = initial_state.selectExpr(
            "product_id", balance_expr, "stock_quantity", "so_far.alert"
        )
        movements = lines.selectExpr(
            "product_id", "-bigint(quantity) AS movement", "arrival_no"
        )
        stock_ledger = balances.unionByName(movements, allowMissingColumns=True)
        stock_levels = with_running_total(
            stock_ledger, "stock_left", "movement", ["arrival_no"], ["product_id"]
        )

        low_stock_arrival = when(col("stock_left") < self.threshold, col("arrival_no"))
        products = stock_levels.groupBy("product_id").agg(
            (F.max("stock_quantity") - F.sum("movement")).alias("units_sold"),
            F.max("arrival_no").alias("last_line"),
            coalesce(
                F.max("alert"),
                min_by(struct("arrival_no", "stock_left"), low_stock_arrival),
            ).alias("alert"),
        )
        return products.filter("units_sold IS NOT NULL")

    def present(self, df: DataFrame) -> DataFrame:
        return df.filter("alert IS NOT NULL").select("product_id", "alert.*")

    def _before_new_lines(
        self, get_previous: PreviousRowsLookup, batch_delta: BatchDelta
    ) -> DataFrame:
        """Return affected products with non-null stock and their prior state in ``so_far`` (null if ``restarts``)."""
        affected = batch_delta.messages(schema.ORDER_ITEMS).groupBy("product_id")
        affected = affected.agg(
            F.min("arrival_no").alias("first_line"), F.min("sign").alias("sign")
        )
        inventory = (
            batch_delta.after.table(schema.PRODUCTS.name)
            .select("product_id", "stock_quantity")
            .dropna()
        )
        needs_recompute = "(sign < 0 OR first_line < last_line) IS TRUE"
        prior_state_expr = (
            f"if({needs_recompute}, NULL, struct(units_sold, alert)) AS so_far"
        )
        products = affected.join(inventory, "product_id").join(
            get_previous(affected), "product_id", "left"
        )
        return products.selectExpr(
            "product_id",
            "stock_quantity",
            f"{needs_recompute} AS restarts",
            prior_state_expr,
        )


class TicketFirstResponse(LiveResult):
    """Message count and time to first agent response for each ticket that arrives or receives a message.

    Messages may arrive before their ticket, so each affected ticket is recomputed from all its messages.
    """

    name = "ticket_first_response"
    key = "ticket_id"
    columns = (
        "ticket_id string, priority string, created_at timestamp_ntz, message_count bigint,"
        " first_response_at timestamp_ntz"
    )
    topics = (topics.SUPPORT_TICKETS, topics.TICKET_MESSAGES)

    def refresh(
        self, get_previous: PreviousRowsLookup, batch_delta: BatchDelta
    ) -> DataFrame:
        affected = union_all(
            batch_delta.messages(topic.table).select("ticket_id")
            for topic in self.topics
        ).distinct()
        tickets, messages = (
            batch_delta.after.table(topic.table.name) for topic in self.topics
        )
        tickets = tickets.join(affected, "ticket_id", "left_semi")
        open_times = tickets.selectExpr("ticket_id", "created_at AS opened_at")
        is_response = (col("sender_type") == AGENT) & (
            col("created_at") >= col("opened_at")
        )
        message_stats = (
            skew_join(messages.drop("message_text"), open_times, "ticket_id")
            .groupBy("ticket_id")
            .agg(
                count("*").alias("message_count"),
                F.min(when(is_response, col("created_at"))).alias("first_response_at"),
            )
        )
        return (
            affected.join(
                tickets.select("ticket_id", "priority", "created_at"),
                "ticket_id",
                "left",
            )
            .join(message_stats, "ticket_id", "left")
            .fillna({"message_count": 0})
        )

    def present(self, df: DataFrame) -> DataFrame:
        wait_seconds = floor(seconds_between("created_at", "first_response_at")).cast(
            "bigint"
        )
        return df.filter("created_at IS NOT NULL").withColumn(
            "wait_seconds", wait_seconds
        )


LIVE_RESULTS = {
    result.name: result
    for result in (
        HourlyRevenue(),
        CartStatus(),
        ConversionFunnel(),
        LowStockAlerts(),
        TicketFirstResponse(),
    )
}
