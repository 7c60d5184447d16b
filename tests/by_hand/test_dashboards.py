from datetime import date, timedelta
from decimal import Decimal

from martwright.reports import changes, kpis
from tests.support.tables import make_mart_row


def test_kpi_subtotals(rows_of):
    rows = [
        make_mart_row(1, "2024-01-09", entity="A", transaction_amount_usd=Decimal(4)),
        make_mart_row(2, "2024-01-20"),
    ]
    actual = rows_of(
        kpis.kpi_subtotals,
        rule_mart=[*rows, make_mart_row(3, "2024-01-09", report_name="Other")],
    )
    assert len(actual) == 24 and actual > {
        (0, "2024-01-01", "A", None, None, 1, 4, 0, 0),
        (0, "2024-01-01", None, None, None, 1, 0, 0, 0),
        (4, "2024-01-01", None, None, None, 2, 4, 0, 0),
        (15, None, None, None, None, 2, 4, 0, 0),
    }


def test_kpi_rolling_trends(rows_of):
    daily_counts = {"2024-01-26": 2, "2024-01-27": 1, "2024-02-02": 3}
    rows = [
        make_mart_row(
            1, day, count_of_payments=n, transaction_amount_usd=Decimal(10 * n)
        )
        for day, n in daily_counts.items()
    ]
    actual = rows_of(kpis.kpi_rolling_trends, rule_mart=rows)
    assert len(actual) == 271 and actual > {
        (None, None, "2024-02-02", 3, 30, 4, 60, 30, 0.5),
        (None, None, "2024-02-23", 0, 0, 0, 40, 30, None),
    }


def test_kpi_anomaly_days(rows_of):
    mondays = [str(date(2023, 10, 2) + timedelta(weeks=week)) for week in range(39)]
    counts = {"2024-01-01": 15, "2024-03-04": 14}
    rows = [
        make_mart_row(1, day, entity="A", count_of_payments=counts.get(day, 10))
        for day in mondays
    ]
    assert rows_of(kpis.kpi_anomaly_days, rule_mart=rows[:-1]) == {
        ("A", "2024-01-01", 15, 10, 1, 5),
        ("A", "2024-06-24", 0, 10, 1, -10),
    }


def test_currency_corridors(rows_of):
    columns = (
        "sender_transaction_currency",
        "receiver_transaction_currency",
        "transaction_amount_usd",
    )
    flows = [
        ("gbp", "EUR", 1),
        ("GBP", "EUR", 3),
        ("EUR", "GBP", 4),
        ("USD", "EUR", 2),
        ("usd", "USD", 9),
    ]
    rows = [
        make_mart_row(1, "2024-01-09", **dict(zip(columns, flow, strict=True)))
        for flow in flows
    ]
    assert rows_of(kpis.currency_corridors, rule_mart=rows) == {
        ("2024-01-01", "GBP", "EUR", 2, 4, 0.4, 1),
        ("2024-01-01", "EUR", "GBP", 1, 4, 0.4, 1),
        ("2024-01-01", "USD", "EUR", 1, 2, 0.2, 3),
    }


def test_kpi_change_drivers(rows_of):
    counts_by_day = {
        "2024-01-09": [("A", "Review", 1), ("A", None, 4), ("B", "decline", 5)],
        "2024-02-09": [("A", "decline", 4), ("A", "approve", 6), ("B", "decline", -3)],
        "2024-04-09": [("A", "approve", 1)],
    }
    rows = [
        make_mart_row(
            1, day, entity=entity, outcome_decision=outcome, count_of_payments=count
        )
        for day, outcome_counts in counts_by_day.items()
        for entity, outcome, count in outcome_counts
    ]
    actual = rows_of(changes.kpi_change_drivers, rule_mart=rows)
    assert len(actual) == 7 and actual > {
        ("2024-02-01", "entity", "A", 10, 5, 0.15, 0.15),
        ("2024-02-01", "entity", "B", 0, 5, -0.5, 0),
        ("2024-02-01", "payment_source", None, 10, 10, 0, -0.2),
    }
