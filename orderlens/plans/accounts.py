"""Customer accounts that belong together, by shared contact details."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators.components import connected_components
from orderlens.operators.lookup import salted_join
from orderlens.plans.quality import email_key
from orderlens.sources.tables import ShopTables

PHONE_DIGITS = 10


def contact_keys(customers: DataFrame) -> DataFrame:
    """(customer_id, contact): one row per email, and per phone with its state, that can link accounts."""
    email = email_key()
    digits = F.regexp_replace("phone", "[^0-9]", "")
    by_email = F.when(email != "", F.concat(F.lit("email "), email))
    by_phone = F.when(
        F.length(digits) >= PHONE_DIGITS, F.concat(F.lit("phone "), F.right(digits, F.lit(PHONE_DIGITS)), F.lit(" "), "state")
    )
    contacts = customers.select("customer_id", F.explode(F.array(by_email, by_phone)).alias("contact"))
    return contacts.where("contact is not null and customer_id is not null")


def customer_account_groups(customers: DataFrame) -> DataFrame:
    """Every customer with the least id and the size of its group of linked accounts.

    Accounts that share a contact are each linked to the least id among them, so a
    contact shared by very many accounts makes one link per account.
    """
    contacts = contact_keys(customers)
    shared = contacts.groupBy("contact").agg(F.min("customer_id").alias("least"), F.max("customer_id").alias("most"))
    shared = shared.where("least < most").select("contact", "least")
    links = salted_join(contacts, shared, "contact", "customer_id", "inner").select("customer_id", "least")
    groups = connected_components(links).withColumnRenamed("component", "group_id")
    sizes = groups.groupBy("group_id").agg(F.count("node").alias("group_size"))
    sized = salted_join(groups, sizes, "group_id", "node", "inner").withColumnRenamed("node", "customer_id")
    return customers.select("customer_id").join(sized, "customer_id", "left").select(
        "customer_id",
        F.coalesce("group_id", "customer_id").alias("group_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
    )


def customer_account_groups_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return customer_account_groups(ShopTables(spark, source_dir).customers)


CUSTOMER_ACCOUNT_GROUPS_SQL = r"""
WITH RECURSIVE contacts AS (
  SELECT customer_id, 'email ' || lower(trim(email, E' \t\n\r')) AS contact FROM shop_customers
  WHERE trim(email, E' \t\n\r') <> ''
  UNION ALL
  SELECT customer_id, 'phone ' || right(regexp_replace(phone, '[^0-9]', '', 'g'), 10) || ' ' || state
  FROM shop_customers WHERE length(regexp_replace(phone, '[^0-9]', '', 'g')) >= 10 AND state IS NOT NULL),
links AS (SELECT DISTINCT a.customer_id AS a, b.customer_id AS b FROM contacts a JOIN contacts b USING (contact)),
reached AS (
  SELECT DISTINCT customer_id AS a, customer_id AS b FROM shop_customers
  UNION
  SELECT reached.a, links.b FROM reached JOIN links ON reached.b = links.a)
SELECT c.customer_id, g.group_id, g.group_size
FROM shop_customers c
JOIN (SELECT a, MIN(b) AS group_id, COUNT(*) AS group_size FROM reached GROUP BY a) g ON c.customer_id = g.a
"""
