"""Jobs over all stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import inventory
from quarry.plans.tables import load

#: Tables that users' own words or data can be in.
USER_TABLES = ("user_profiles", "profile_changes", "app_events", "corpus_docs", "crawl_pages", "page_visits", "site_crawl",
               "chat_turns", "support_chats", "help_chats")


def personal_data_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Emails, IP addresses, card and phone numbers found in every text column of the tables."""
    return inventory.personal_data({name: load(spark, root, name) for name in USER_TABLES})
