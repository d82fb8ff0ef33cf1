"""Mailing lists per RFM segment, with each address on one of them at most."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.plans import EXTRACT_DATE
from orderlens.plans.quality import email_key
from orderlens.plans.rfm import DIM_CUSTOMERS_SQL, CustomerScores
from orderlens.session import shared_root
from orderlens.sources.csv import WRITE_OPTIONS
from orderlens.sources.publish import Publication
from orderlens.sources.tables import ShopTables


def campaign_contacts(customers: DataFrame, scored: DataFrame) -> DataFrame:
    """One row per email address of active customers, for the one among them who spent most.

    Accounts that share an address are reduced before they meet, so an address that
    very many share costs one row per task.
    """
    active = customers.where("is_active").select("customer_id", "first_name", email_key().alias("email")).where("email != ''")
    known = active.join(scored.select("customer_id", "total_spent", "rfm_segment"), "customer_id")
    best = F.struct("total_spent", (-F.col("customer_id")).alias("least_id"))
    chosen = known.groupBy("email").agg(
        F.max_by(F.struct("customer_id", "first_name", "rfm_segment", "total_spent"), best).alias("best"), F.count(F.lit(1)).alias("accounts")
    )
    return chosen.select("email", "best.*", F.col("accounts").cast("long").alias("accounts"))


def campaign_contacts_job(
    spark: SparkSession, source_dir: str, as_of: dt.date | str = EXTRACT_DATE, root: str | None = None
) -> DataFrame:
    """Publish a CSV list per segment under ``root`` in place of all former lists; returns their rows."""
    shop = ShopTables(spark, source_dir)
    publication = Publication(spark, root or f"{shared_root(spark)}/orderlens/campaign_contacts")
    publication.write("contacts", campaign_contacts(shop.customers, CustomerScores(shop, as_of).segmented))
    contacts = publication.read("contacts")
    by_segment = contacts.repartition("rfm_segment").sortWithinPartitions("rfm_segment", "email")
    publication.write("lists", by_segment, "csv", partition_by=["rfm_segment"], **WRITE_OPTIONS)
    publication.commit()
    return contacts


CAMPAIGN_CONTACTS_SQL = rf"""
WITH a AS (
  SELECT d.customer_id, c.first_name, d.rfm_segment, d.total_spent, lower(trim(c.email, E' \t\n\r')) AS email
  FROM shop_customers c JOIN ({DIM_CUSTOMERS_SQL}) d ON c.customer_id = d.customer_id WHERE c.is_active)
SELECT email, customer_id, first_name, rfm_segment, total_spent, accounts FROM (
  SELECT *, COUNT(*) OVER (PARTITION BY email) AS accounts,
         ROW_NUMBER() OVER (PARTITION BY email ORDER BY total_spent DESC, customer_id) AS place
  FROM a WHERE email <> '') WHERE place = 1
"""
