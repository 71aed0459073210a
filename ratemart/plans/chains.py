"""Dollar rates of currencies that nobody quotes against the dollar, through other currencies.

The rates of a day link currencies with each other. From the dollar outwards, each step finds
the currencies one link further away on all days at once; it needs one join and one reduction,
and there are as many steps as the longest chain has links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratemart.plans.conversion import BASE
from ratemart.session import scratch_dir


def _links(usable: DataFrame) -> DataFrame:
    """Both directions of every rate: one ``near`` buys ``factor`` of ``far``. Where two
    currencies are quoted both ways, the rate whose base is ``near`` counts."""
    rate = F.col("rate").cast("double")
    quoted = usable.select("source_date", F.col("base_currency").alias("near"), F.col("target_currency").alias("far"), rate.alias("factor"))
    turned = quoted.select("source_date", F.col("far").alias("near"), F.col("near").alias("far"), (1 / F.col("factor")).alias("factor"))
    both = quoted.withColumn("direct", F.lit(1)).unionByName(turned.withColumn("direct", F.lit(0)))
    return both.where("near <> far").groupBy("source_date", "near", "far").agg(F.max_by("factor", "direct").alias("factor"))


def dollar_chains(staged: DataFrame) -> DataFrame:
    """For each day and currency in its rates: the dollar rate along the shortest chain.

    Of several shortest chains the one whose codes come first counts. Columns: source_date,
    currency, n_links, via (the codes in between, joined by ``>``) and usd_rate; the last three
    are NULL where no chain leads to the currency. Rates of zero or less are no links.
    """
    spark = staged.sparkSession

    def stored(rows: DataFrame) -> DataFrame:
        path = scratch_dir(spark, "dollar-chains")
        rows.write.parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    usable = staged.where("rate > 0")
    links = stored(_links(usable))
    start = usable.select("source_date").distinct()
    reached = start.select("source_date", F.lit(BASE).alias("currency"), F.array(F.lit(BASE)).alias("codes"), F.lit(1.0).alias("usd_rate"))
    last = reached
    while True:
        onward = last.withColumnRenamed("currency", "near").join(links, ["source_date", "near"])
        onward = onward.join(reached.select("source_date", F.col("currency").alias("far")), ["source_date", "far"], "left_anti")
        # Chains that are compared end in the same code, so the codes before it decide.
        best = onward.groupBy("source_date", F.col("far").alias("currency")).agg(
            F.min("codes").alias("codes"), F.min_by(F.col("usd_rate") * F.col("factor"), "codes").alias("usd_rate")
        )
        last = stored(best.withColumn("codes", F.concat("codes", F.array("currency"))))
        if last.isEmpty():
            break
        reached = reached.unionByName(last)
    code = F.explode(F.array("base_currency", "target_currency")).alias("currency")
    listed = usable.select("source_date", code).distinct().where(F.col("currency") != BASE)
    between = F.array_join(F.slice("codes", 2, F.size("codes") - 2), ">")
    return listed.join(reached, ["source_date", "currency"], "left").select(
        "source_date", "currency", F.when(F.col("codes").isNotNull(), F.size("codes") - 1).alias("n_links"), between.alias("via"), "usd_rate"
    )
