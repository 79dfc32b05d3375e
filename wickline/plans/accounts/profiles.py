"""User profile queries: statistics, recent predictions, activity feed and data export."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.domain import DEFAULT_AS_OF
from wickline.functions.times import relative_age
from wickline.operators.ranking import top_n
from wickline.plans.ledgers import get_latest_per_user
from wickline.session import resolve_output_folder
from wickline.sources.inputs import load

# Export allowlist: the profile fields (JSON field -> source column) and the list of data types.
_PROFILE_FIELDS = {
    "id": "id",
    "name": "name",
    "email": "email",
    "provider": "provider",
    "createdAt": "created_at",
    "lastLogin": "last_login",
}
_DATA_TYPES = ["Profile Information", "Account Activity", "Prediction History"]

_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
    "ignoreNullFields": False,
}


def user_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prediction count and mean confidence per user, including unregistered users with predictions."""
    accounts = load(spark, data_dir, "app_users").select(
        F.col("id").alias("user_id"), F.lit(True).alias("is_account")
    )
    predictions = load(spark, data_dir, "predictions").select(
        "user_id", F.lit(False).alias("is_account"), "confidence"
    )
    records = accounts.unionByName(predictions, allowMissingColumns=True).filter(
        F.col("user_id").isNotNull()
    )
    return records.groupBy("user_id").agg(
        F.max("is_account").alias("registered"),
        F.count_if(~F.col("is_account")).alias("total_predictions"),
        F.coalesce(F.rint(F.avg("confidence")).cast("int"), F.lit(0)).alias(
            "avg_confidence"
        ),
    )


def recent_predictions(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the latest ``count`` predictions for each user."""
    return get_latest_per_user(
        load(spark, data_dir, "predictions").drop("is_correct"), count
    )


def activity_feed(
    spark: SparkSession, data_dir: str, as_of: int = DEFAULT_AS_OF, count: int = 10
) -> DataFrame:
    """List each user's last login, latest predictions and account creation, in that order, with relative ages."""

    def build_event(
        rank: Column | int,
        action: Column | str,
        location: Column | str,
        timestamp_col: str,
    ) -> Column:
        fields = {
            "rank": rank,
            "action": action,
            "location": location,
            "occurred_at": F.col(timestamp_col),
        }
        return F.struct(*[F.lit(value).alias(name) for name, value in fields.items()])

    login_event = build_event(0, "Account Login", "Local Session", "last_login")
    prediction_action = F.concat(F.lit("Prediction Generated ("), "coin", F.lit(")"))
    prediction_event = build_event(
        F.col("position"), prediction_action, F.col("timeframe"), "created_at"
    )
    creation_event = build_event(count + 1, "Account Created", "Account", "created_at")

    users = load(spark, data_dir, "app_users").withColumnRenamed("id", "user_id")
    predictions = get_latest_per_user(load(spark, data_dir, "predictions"), count).join(
        users, "user_id", "left_semi"
    )
    events = users.select(
        "user_id", F.inline(F.array(login_event, creation_event))
    ).unionByName(predictions.select("user_id", F.inline(F.array(prediction_event))))
    return top_n(
        events.filter(F.col("occurred_at").isNotNull()), ["user_id"], ["rank"], count
    ).select(
        "user_id",
        "position",
        "action",
        "location",
        "occurred_at",
        relative_age("occurred_at", as_of).alias("age"),
    )


def profile_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: int = DEFAULT_AS_OF,
) -> DataFrame:
    """Write one nested JSON document per user, excluding secrets, and return the flattened documents."""
    export_dir = f"{resolve_output_folder(spark, out_dir)}/profiles"
    documents = load(spark, data_dir, "app_users").select(
        F.struct(
            *[
                F.col(name).alias(json_field)
                for json_field, name in _PROFILE_FIELDS.items()
            ]
        ).alias("profile"),
        F.timestamp_seconds(F.lit(as_of)).alias("exportedAt"),
        F.lit(_DATA_TYPES).alias("dataTypes"),
    )
    documents.write.options(**_JSON_OPTIONS).json(export_dir, mode="overwrite")
    exported = (
        spark.read.schema(documents.schema).options(**_JSON_OPTIONS).json(export_dir)
    )
    return exported.select(
        *[
            F.col(f"profile.{json_field}").alias(name)
            for json_field, name in _PROFILE_FIELDS.items()
        ],
        F.col("exportedAt").alias("exported_at"),
        F.col("dataTypes").alias("data_types"),
    )
