"""Settlement and preset periods on small made-up rows, with answers worked out by hand."""

import datetime as dt
from decimal import Decimal as D

from finmart.plans.analysis import period_preset_comparison
from finmart.plans.periods import Period


def test_presets_compare_with_the_period_before_and_stay_without_data(spark):
    day = dt.date
    profit = spark.createDataFrame(
        [(day(2025, 3, 5), D(30), D(3)), (day(2025, 3, 4), D(20), D(2)), (day(2025, 3, 3), D(5), D(1)),
         (day(2025, 3, 2), D(1000), D(1))], "order_date date, revenue decimal(18,2), gross_profit decimal(18,2)")
    expenses = spark.createDataFrame([(day(2025, 3, 5), D(7))], "expense_date date, amount decimal(18,2)")
    one_day = Period(day(2025, 3, 5), day(2025, 3, 5))
    rows = {r["preset"]: r for r in period_preset_comparison(profit, expenses, day(2025, 3, 31), one_day).collect()}
    custom = rows["Custom Range"]
    assert (custom["prev_start"], custom["prev_end"]) == (day(2025, 3, 3), day(2025, 3, 4))
    assert (custom["revenue"], custom["prev_revenue"], custom["revenue_change_pct"]) == (D(30), D(25), 20.0)
    assert (custom["orders"], custom["prev_orders"], custom["expenses"], custom["expenses_change_pct"]) == (1, 2, D(7), None)
    assert rows["Month to Date"]["revenue"] == D(1055)
    empty = period_preset_comparison(profit.limit(0), expenses.limit(0), day(2025, 3, 31), one_day).collect()
    assert len(empty) == 7 and all(r["revenue"] == 0 and r["orders"] == 0 for r in empty)
