"""Business vocabulary: package labels, plan codes, statuses, order numbers, deadlines.

Package names are free text.  A label is decided by the first of four exact substrings
the name contains; matching is case- and code-point-exact, so lower-cased names or
names written with decomposed accents do not match any package.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Package substrings in matching order, with the report label and the plan code of each.
PACKAGES = [
    ("1 Năm", "1.Gói 1 Năm", "12"),
    ("1 Tháng", "3.Gói 1 Tháng", "1"),
    ("3 Tháng", "2.Gói 3 Tháng", "3"),
    ("6 Tháng", "4.Gói 6 Tháng", "6"),
]
FREE_TRIAL_LABEL = "5.Free trial"
FREE_TRIAL_PLAN = "FT"
TOTAL_LABEL = "6.Total(1st day of week)"

# Order statuses that count as a completed order ('giao_hang_thanh_cong' = delivered).
COMPLETED_STATUSES = ("complete", "giao_hang_thanh_cong")
CANCELED = "canceled"
CARD_PAYMENT = "cybersource"
EXPRESS_PLAN = 3
NEW_SUBSCRIPTION = "new_subscription"
DEACTIVE = "deactive"

# A promised date written in the shipping text: the first dd/mm/yyyy.
WRITTEN_DATE_PATTERN = r"(\d{2}/\d{2}/\d{4})"


def package_label(name: Column, unknown: str | None = None) -> Column:
    """Report label of a package name; ``unknown`` for names matching no package."""
    expr = F.when(name.isNull(), F.lit(FREE_TRIAL_LABEL))
    for needle, label, _ in PACKAGES:
        expr = expr.when(name.contains(needle), F.lit(label))
    return expr.otherwise(F.lit(unknown))


def plan_code(name: Column) -> Column:
    """Plan code of a package name: '12', '1', '3', '6', else 'FT' (null name included)."""
    expr = None
    for needle, _, code in PACKAGES:
        expr = (F.when(name.contains(needle), F.lit(code)) if expr is None
                else expr.when(name.contains(needle), F.lit(code)))
    return expr.otherwise(F.lit(FREE_TRIAL_PLAN))


def label_plan_code(label: Column) -> Column:
    """Plan code of a report label (null for labels that are not packages)."""
    expr = F.when(label == F.lit(FREE_TRIAL_LABEL), F.lit(FREE_TRIAL_PLAN))
    for _, lab, code in PACKAGES:
        expr = expr.when(label == F.lit(lab), F.lit(code))
    return expr


def is_known_package(name: Column) -> Column:
    cond = F.lit(False)
    for needle, _, _ in PACKAGES:
        cond = cond | name.contains(needle)
    return cond


def order_number(original_increment_id: Column, increment_id: Column) -> Column:
    """The number an order is counted under: the order it replaces, else its own."""
    return F.coalesce(original_increment_id, increment_id)


def is_completed(status: Column) -> Column:
    return status.isin(*COMPLETED_STATUSES)


def payment_class(payment_method: Column) -> Column:
    """'card' for the card gateway, 'other' for any other method, 'unknown' for null."""
    return (F.when(payment_method.isNull(), F.lit("unknown"))
            .when(payment_method == F.lit(CARD_PAYMENT), F.lit("card"))
            .otherwise(F.lit("other")))


def is_card(payment_method: Column) -> Column:
    return F.coalesce(payment_method == F.lit(CARD_PAYMENT), F.lit(False))


def is_other_payment(payment_method: Column) -> Column:
    return F.coalesce(payment_method != F.lit(CARD_PAYMENT), F.lit(False))


def is_listed_active(type_: Column) -> Column:
    """Snapshot row of a member who is not being deactivated (a null type is not)."""
    return F.coalesce(type_ != F.lit(DEACTIVE), F.lit(False))


def written_date(text: Column) -> Column:
    """The first dd/mm/yyyy text read as a date; null when absent or not a real date."""
    found = F.regexp_extract(text, WRITTEN_DATE_PATTERN, 1)
    return F.try_to_date(F.nullif(found, F.lit("")), "dd/MM/yyyy")


def has_written_date(text: Column) -> Column:
    """Whether any dd/mm/yyyy in the text is a real date; false for a null text."""
    found = F.regexp_extract_all(text, F.lit(WRITTEN_DATE_PATTERN), F.lit(1))
    return F.coalesce(F.exists(found, lambda x: F.try_to_date(x, "dd/MM/yyyy").isNotNull()), F.lit(False))


def written_deadline(text: Column) -> Column:
    """Deadline promised in a shipping text: midnight after the written date (local)."""
    return F.date_add(written_date(text), 1).cast("timestamp_ntz")
