"""The order event log and the shipping system's order control records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwork.sources.tables import Tables

# Event codes.
PLACED = "P"
SENT_TO_WAREHOUSE = "E"
PRINTED = "I"
INVOICED = "V"
POSTED = "T"
FINISHED = "F"
RETURNED = "D"
CANCELLED = "C"
REVERSED = "R"
NOT_SHIPPED = "N"

EVENT_LABELS = {
    PLACED: "placed",
    SENT_TO_WAREHOUSE: "sent to the warehouse",
    PRINTED: "printed",
    INVOICED: "invoiced",
    POSTED: "posted",
    FINISHED: "finished",
    RETURNED: "returned",
    CANCELLED: "cancelled",
    REVERSED: "reversed",
    NOT_SHIPPED: "not shipped",
}

# After any of these events, a printed order is no longer pending in the warehouse.
CLOSING_EVENTS = (NOT_SHIPPED, CANCELLED, REVERSED, POSTED)


def is_event(*codes: str) -> Column:
    return F.col("code").isin(*codes)


def is_main_flow() -> Column:
    """Check whether the event belongs to the original shipment rather than a reshipment."""
    return F.col("reshipment_no").isNull()


def get_main_flow_events(tables: Tables, *codes: str) -> DataFrame:
    """Return main-flow events with these codes. The log has duplicates; aggregate before joining."""
    return tables["order_events"].filter(is_main_flow() & is_event(*codes))


def get_orders_with_event(
    tables: Tables, any_of: Sequence[str], none_of: Sequence[str] = ()
) -> DataFrame:
    """Return each ``order_number`` with a main-flow event in ``any_of`` and none in ``none_of``."""
    events = get_main_flow_events(tables, *any_of, *none_of).filter(
        F.col("order_number").isNotNull()
    )
    order_flags = events.groupBy("order_number").agg(
        F.bool_and(is_event(*any_of)).alias("qualifies")
    )
    return order_flags.filter("qualifies").select("order_number")


def get_first_control_rows(tables: Tables, *columns: str) -> DataFrame:
    """Deduplicate control rows by ``order_number``, keeping the lowest ``order_ref``."""
    control_rows = tables["order_control"].filter(F.col("order_number").isNotNull())
    return control_rows.groupBy("order_number").agg(
        *(F.min_by(name, "order_ref").alias(name) for name in columns)
    )


def reshipment_charge() -> Column:
    """Return the charge of the first ``reshipments`` element with the row's ``reshipment_no``."""
    matching = F.filter(
        "reshipments",
        lambda reshipment: reshipment.reshipment_no == F.col("reshipment_no"),
    )
    return F.get(matching, 0)["carrier_charge"]
