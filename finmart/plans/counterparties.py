"""Counterparties whose name is spelled in several ways, brought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from finmart.functions.values import TOTAL, zero_total
from finmart.operators.classify import counterparty
from finmart.plans.finance import cash_flow_base
from finmart.sources.scratch import keep, run_folder

# Names that share a word are compared with so many of their neighbours in alphabetical order.
NEIGHBOURS = 8


def similar_names(names: DataFrame, tolerance: float = 0.15) -> DataFrame:
    """Pairs ``(name, other)`` of names that share a word and differ in few letters, in both directions.

    ``names`` has ``name`` and its ``words``. Within the names that share a word, each is compared with its neighbours
    only, once by the text from the front and once from the back, so a common word costs no more per name than a rare one.
    """
    text = F.array_join("words", " ")
    blocks = names.select("name", text.alias("text"), F.explode("words").alias("word"))
    pairs = None
    for order in (F.col("text"), F.reverse("text")):
        nearby = Window.partitionBy("word").orderBy(order, "name").rowsBetween(1, NEIGHBOURS)
        own = blocks.withColumn("near", F.collect_list(F.struct("name", "text")).over(nearby)).select(
            "name", "text", F.explode("near").alias("o"))
        pairs = own if pairs is None else pairs.union(own)
    most = F.floor(F.greatest(F.length("text"), F.length("o.text")) * tolerance).cast("int")
    near = pairs.where(F.levenshtein("text", "o.text") <= most).select("name", F.col("o.name").alias("other")).distinct()
    return near.union(near.select("other", "name")).distinct()


def group_counterparty_spellings(bank: DataFrame) -> DataFrame:
    """Every spelling of a counterparty with the number and sum of payments to it, under its most used spelling.

    Case, punctuation, digits and the order of words do not matter, and few letters may differ. Each spelling follows
    the most used one among those near it, and that one its own, until nothing changes.
    """
    folder = run_folder(bank.sparkSession, "spellings")
    words = F.array_sort(F.array_distinct(F.filter(F.split(F.lower("spelling"), r"[^\p{L}]+"), lambda w: F.length(w) > 2)))
    spellings = keep(
        cash_flow_base(bank).where("direction = 'Outflow' and narration is not null")
        .groupBy(counterparty("narration").alias("spelling"))
        .agg(F.count("*").alias("payments"), zero_total(F.sum("outflow")).alias("amount"))
        .withColumn("words", words)
        .withColumn("name", F.when(F.size("words") > 0, F.array_join("words", " ")).otherwise(F.col("spelling"))), f"{folder}/spellings")
    names = spellings.groupBy("name", "words").agg(F.sum("payments").alias("payments"))
    names = keep(names.groupBy("name").agg(F.max("words").alias("words"), F.sum("payments").alias("payments")), f"{folder}/names")
    use = F.struct("payments", "name")
    near = similar_names(names).join(names.select(F.col("name").alias("other"), use.alias("use")), "other")
    leaders = keep(names.join(near.groupBy("name").agg(F.max("use").alias("best")), "name", "left").select(
        "name", F.when(F.col("best") > use, F.col("best.name")).otherwise(F.col("name")).alias("leader")), f"{folder}/leaders-0")
    step = 0
    while True:
        step += 1
        above = leaders.select(F.col("name").alias("leader"), F.col("leader").alias("next"))
        further = keep(leaders.join(above, "leader").select("name", F.col("next").alias("leader"), (
            F.col("next") != F.col("leader")).alias("moved")), f"{folder}/leaders-{step}")
        leaders = further.drop("moved")
        if further.where("moved").isEmpty():
            break
    grouped = spellings.join(leaders, "name")
    most_used = Window.partitionBy("leader").orderBy(F.desc("payments"), "spelling")
    group = Window.partitionBy("leader")
    return grouped.select(F.first("spelling").over(most_used).alias("counterparty"), "spelling", "payments", "amount",
                          F.count("*").over(group).alias("spellings"), F.sum("amount").over(group).cast(TOTAL).alias("group_amount"))
