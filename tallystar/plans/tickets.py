"""Support-ticket report: alerts with their type, customer and one team's time entries."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Tickets:
    fact_alert: DataFrame
    fact_time_entry: DataFrame
    dim_alert_type: DataFrame
    dim_customer: DataFrame
    dim_date: DataFrame


def alert_time_entries(t: Tickets, after: str, team_id: int) -> DataFrame:
    """Alerts dated after ``after`` joined on ticket number to ``team_id``'s time entries.

    One row per (alert, time entry) pair, with the alert category and the customer code.
    """
    alerts = (t.fact_alert.filter(F.col("ticket_date") > F.lit(after).cast("timestamp_ntz"))
              .join(t.dim_date.select("date_id"), "date_id", "left_semi")
              .join(t.dim_alert_type, "alert_type_id")
              .join(t.dim_customer, "customer_id"))
    entries = t.fact_time_entry.filter((F.col("team_id") == team_id) & F.col("ticket_number").isNotNull())
    return alerts.join(entries, "ticket_number").select(
        "ticket_number", "ticket_date", "alert_category", "cust_code", "hours_actual")
