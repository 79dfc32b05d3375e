"""Streaming job that tracks last login times from user requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.plans.accounts.sign_ups import normalized_email, open_user_table
from wickline.streaming.base import ForeachBatchStream


class LastLogins(ForeachBatchStream):
    """Updates ``last_login`` only with a later timestamp, so out-of-order and duplicate logins are safe."""

    source = "app_requests"

    def __init__(self, spark: SparkSession, data_dir: str, out_dir: str | None = None):
        super().__init__(spark, data_dir, out_dir)
        self.users = open_user_table(spark, data_dir, self.out_dir)

    def arrival_order(self) -> Column:
        return F.col("request_id")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(F.col("endpoint") == "login").select(
            normalized_email().alias("email"), "received_at"
        )

    def apply(self, batch_df: DataFrame, label: str) -> None:
        latest_logins = batch_df.groupBy("email").agg(
            F.max("received_at").alias("logged_in")
        )
        is_later = F.col("last_login").isNull() | (
            F.col("logged_in") > F.col("last_login")
        )
        users_to_update = (
            self.users.read().join(latest_logins, "email").filter(is_later)
        )
        self.users.upsert(
            users_to_update.drop("last_login").withColumnRenamed(
                "logged_in", "last_login"
            ),
            label,
        )

    def result(self) -> DataFrame:
        initial_logins = self.load("app_users").select(
            "id", F.col("last_login").alias("before")
        )
        has_changed = (~F.col("last_login").eqNullSafe(F.col("before"))).alias(
            "changed"
        )
        return (
            self.users.read()
            .join(initial_logins, "id", "left")
            .select("id", "email", "last_login", has_changed)
        )


def stream_last_logins(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox: str | None = None,
    interval_seconds: int = 60,
) -> DataFrame:
    """Update each account's last login time from the request stream."""
    return LastLogins(spark, data_dir, out_dir).run(inbox, interval_seconds)
