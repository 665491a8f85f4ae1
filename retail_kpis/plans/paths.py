"""Credit for campaigns along customers' paths from contact to purchase."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_kpis.functions.money import money_sum
from retail_kpis.plans.campaigns import distinct_contacts

CREDIT = "campaign_id long, customers long, removal_effect double, credited_revenue double"


def contact_steps(campaigns: DataFrame, campaign_contacts: DataFrame, order_totals: DataFrame) -> DataFrame:
    """How many customers went from each campaign to each next one, to a purchase or to nothing.

    A path follows the campaigns that reached a customer by their start. It ends with the first purchase
    since the path began, of which ``revenue`` is the day's total; campaigns that started later don't belong to it.
    """
    contacts = (distinct_contacts(campaign_contacts).where("customer_id is not null").select("campaign_id", "customer_id")
                .join(campaigns.select("campaign_id", "starts_on"), "campaign_id"))
    began = contacts.groupBy("customer_id").agg(F.min("starts_on").alias("began_on"))
    daily = order_totals.groupBy("customer_id", "order_date").agg(money_sum("net_revenue").alias("revenue"))
    bought = (daily.join(began, "customer_id").where("order_date >= began_on")
              .groupBy("customer_id").agg(F.min(F.struct("order_date", "revenue")).alias("bought")))
    onwards = Window.partitionBy("customer_id").orderBy("starts_on", "campaign_id")
    steps = (contacts.join(bought, "customer_id", "left").where("bought is null or starts_on <= bought.order_date")
             .withColumn("next_id", F.lead("campaign_id").over(onwards))
             .withColumn("buys", F.col("next_id").isNull() & F.col("bought").isNotNull()))
    return (steps.groupBy("campaign_id", "starts_on", "next_id", "buys")
            .agg(F.count("*").alias("customers"), money_sum(F.when(F.col("buys"), F.col("bought.revenue"))).alias("revenue")))


def removal_credit(steps: pd.DataFrame) -> pd.DataFrame:
    """Share the revenue by what each campaign's removal would lose.

    Steps only lead to later campaigns, so one pass from the last campaign to the first gives each one's chance of a
    purchase. Without a campaign, the purchases of those who reach it are lost at just that chance.
    """
    chance: dict[int, float] = {}
    rows = []
    for (_, campaign), out in reversed(list(steps.groupby(["starts_on", "campaign_id"]))):
        customers = out["customers"].sum()
        buyers = sum(n * (1.0 if buys else chance.get(following, 0.0))
                     for n, buys, following in zip(out["customers"], out["buys"], out["next_id"]))
        chance[campaign] = buyers / customers
        rows.append((campaign, customers, buyers))
    credit = pd.DataFrame(rows, columns=["campaign_id", "customers", "removal_effect"])
    bought = steps.loc[steps["buys"], "customers"].sum()
    if not bought:
        return credit.assign(removal_effect=None, credited_revenue=0.0)
    credit["removal_effect"] /= bought
    revenue = float(steps["revenue"].sum())
    return credit.assign(credited_revenue=revenue * credit["removal_effect"] / credit["removal_effect"].sum())


def campaign_path_credit(campaigns: DataFrame, campaign_contacts: DataFrame, order_totals: DataFrame) -> DataFrame:
    """Revenue credited to every campaign on customers' paths; credits add up to the revenue of the purchases.

    One task sees the counted steps: at most one row for each pair of campaigns, however many customers there are.
    """
    return contact_steps(campaigns, campaign_contacts, order_totals).groupBy().applyInPandas(removal_credit, CREDIT)
