"""Own transfers: money that leaves one account of a household and arrives in another.

The report counts such money twice, once as an expense and once as income.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.functions import calendar as K
from ledgerspark.functions import categories as C
from ledgerspark.functions import money as M
from ledgerspark.operators.matching import best_first_matches
from ledgerspark.operators.pnl import classified_rows
from ledgerspark.plans.insights import tidy_name
from ledgerspark.sources.tables import read_ledger

# A transfer arrives within so many days, with at least this percentage of what was sent.
MOST_DAYS = 3
LEAST_PERCENT = 98

SENT = ["book_id", "sent_on", "from_account", "sent"]
RECEIVED = ["book_id", "received_on", "to_account", "received"]


def _size_class(amount: F.Column) -> F.Column:
    """Amounts in steps of a twentieth; an amount and 98 percent of it lie in the same class or in neighbouring ones."""
    return F.floor(F.log(amount.cast("double")) / F.log(F.lit(1.05))).cast("int")


def _day_block(day: F.Column) -> F.Column:
    """Days, counted from any date, in blocks so long that a transfer starts and ends in the same or in neighbouring ones."""
    return F.floor(day / (MOST_DAYS + 1)).cast("int")


def transfer_candidates(ledger: DataFrame) -> DataFrame:
    """Every expense and income of a book that may be one transfer, equal rows counted in ``n_left`` and ``n_right``.

    Each income looks only at the blocks of days and the size classes where its
    expense can be, so a busy book is spread over all its days and amounts.
    Incomes are the ones repeated for this, as a household has fewer of them.
    """
    rows = classified_rows(ledger).select(
        "book_id", "binary_type", K.to_date().alias("date"), tidy_name(F.col("source")).alias("account"), M.exact().alias("amount")
    )
    usable = rows.where("date IS NOT NULL AND account <> '' AND amount > 0")
    groups = usable.groupBy("book_id", "binary_type", "date", "account", "amount").count()
    side = lambda label, names, count: groups.where(F.col("binary_type") == label).select(
        *[F.col(c).alias(name) for c, name in zip(("book_id", "date", "account", "amount"), names, strict=True)], F.col("count").alias(count)
    )
    sent = side(C.EXPENSES, SENT, "n_left").withColumn("block", _day_block(F.unix_date("sent_on"))).withColumn("size", _size_class(F.col("sent")))
    received = side(C.INCOME, RECEIVED, "n_right")
    day, low, high = F.unix_date("received_on"), F.col("received") * F.lit(1 - 1e-9), F.col("received") * F.lit(100 / LEAST_PERCENT + 1e-9)
    received = received.withColumn("block", F.explode(F.sequence(_day_block(day - MOST_DAYS), _day_block(day))))
    received = received.withColumn("size", F.explode(F.sequence(_size_class(low), _size_class(high))))
    pairs = sent.join(received, ["book_id", "block", "size"]).withColumn("days", F.date_diff("received_on", "sent_on"))
    enough = F.col("received") * 100 >= F.col("sent") * LEAST_PERCENT
    fits = F.col("days").between(0, MOST_DAYS) & (F.col("received") <= F.col("sent")) & enough
    return pairs.where(fits & (F.col("from_account") != F.col("to_account"))).select(
        *SENT, *RECEIVED[1:], "days", (F.col("sent") - F.col("received")).alias("kept"), "n_left", "n_right"
    )


def find_transfers(ledger: DataFrame) -> DataFrame:
    """Expenses matched one to one with incomes: those with the smallest fee first, then the quickest.

    Repeated rows are separate payments, and each is in one pair at most.
    """
    order = ["kept", "days", "sent_on", "sent", "from_account", "to_account"]
    matched = best_first_matches(transfer_candidates(ledger), SENT, RECEIVED, order)
    each = matched.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    return each.select(
        "book_id", "sent_on", "from_account", F.col("sent").cast("double"), "received_on", "to_account", F.col("received").cast("double")
    )


def transfer_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Own transfers in the ledger, which the report counts as both expense and income."""
    return find_transfers(read_ledger(spark, data_dir))
