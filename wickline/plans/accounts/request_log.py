"""Apply the full account request log to the user table, as if the requests were processed sequentially.

No loop is needed, because accounts are never deleted and their emails are immutable. A request therefore depends on
earlier ones only through whether its email already has an account, which is determined by the first request that can
create one. Once that request is known, each request is validated independently and each account is an aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.functions.text import null_if_empty
from wickline.operators.ids import fill_user_ids
from wickline.operators.lookup import Lookup
from wickline.plans.accounts import sign_ups
from wickline.session import checkpoint, resolve_output_folder
from wickline.sources.csv_files import write_report
from wickline.sources.inputs import get_distinct_requests, load
from wickline.sources.tables import Table

REGISTER = "register"
GOOGLE = "google"
LOGIN = "login"

_REQUEST_FIELDS = (
    "endpoint",
    "received_at",
    "user_id",
    "email",
    "name",
    "avatar",
    "password_length",
)


def _is_endpoint(endpoint: str) -> Column:
    return F.col("endpoint") == endpoint


def validate_requests(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return each account request with its resolved ``email``, a ``creates`` flag and its skip ``reason``, if any.

    A stored account records its creating request, if any, in ``created_by``. A replay therefore gives the same results
    as the first run, and a login that precedes the account's creation is still rejected.
    """
    account_requests = get_distinct_requests(
        requests, [REGISTER, GOOGLE, LOGIN], *_REQUEST_FIELDS
    )
    email = F.when(_is_endpoint(GOOGLE), null_if_empty("email")).otherwise(
        sign_ups.normalized_email()
    )
    error = F.when(_is_endpoint(REGISTER), sign_ups.registration_error()).when(
        F.col("email").isNull(), "missing"
    )
    account_requests = checkpoint(
        account_requests.withColumn("email", email).withColumn("fault", error)
    )

    # Stored accounts take precedence over requests, and those with a null created_by sort first.
    request_priority = F.when(
        ~_is_endpoint(LOGIN),
        F.struct(F.lit(1).alias("rank"), F.col("request_id").alias("by")),
    )
    stored_priority = F.struct(F.lit(0).alias("rank"), F.col("created_by").alias("by"))
    valid_requests = account_requests.filter(F.col("fault").isNull())
    candidates = valid_requests.select(
        "email", request_priority.alias("opened"), F.lit(True).alias("asked")
    )
    per_email = candidates.union(
        accounts.select("email", stored_priority, F.lit(False))
    ).groupBy("email")
    creations = per_email.agg(
        F.min("opened").alias("opened"), F.max("asked").alias("asked")
    ).filter("asked")

    creates_account = F.col("request_id").eqNullSafe(F.col("opened.by"))
    has_no_account = F.col("opened").isNull() | (
        F.col("request_id") < F.col("opened.by")
    )
    skip_reason = F.coalesce(
        "fault",
        F.when(_is_endpoint(REGISTER) & ~creates_account, "exists").when(
            _is_endpoint(LOGIN) & has_no_account, "no_account"
        ),
    )
    joined = Lookup(checkpoint(creations.drop("asked")), ["email"]).join(
        account_requests, "request_id", "left"
    )
    return joined.withColumns({"creates": creates_account, "reason": skip_reason}).drop(
        "fault", "opened"
    )


def _aggregate_activity(applied_requests: DataFrame) -> DataFrame:
    """Aggregate the applied requests by email."""

    def latest_non_empty(name: str) -> Column:
        return F.max_by(
            name,
            F.when(_is_endpoint(GOOGLE) & (F.col(name) != ""), F.col("request_id")),
        ).alias(f"given_{name}")

    creation = F.when(
        F.col("creates"),
        F.struct("request_id", "endpoint", "received_at", "user_id", "name"),
    )
    return applied_requests.groupBy("email").agg(
        F.max(creation).alias("creation"),
        F.count_if(_is_endpoint(GOOGLE)).alias("sign_ins"),
        F.count_if(_is_endpoint(LOGIN)).alias("logins"),
        F.max_by("received_at", "request_id").alias("last_seen"),
        latest_non_empty("name"),
        latest_non_empty("avatar"),
    )


def _build_new_accounts(activity: DataFrame, existing_accounts: DataFrame) -> DataFrame:
    """Build the initial account row for each new email from its creating request."""
    is_registration = F.col("creation.endpoint") == REGISTER
    name = F.when(is_registration, sign_ups.registered_name("creation.name")).otherwise(
        sign_ups.UNNAMED_GOOGLE_USER
    )
    new_accounts = activity.join(existing_accounts, "email", "left_anti").select(
        "email",
        "creation.request_id",
        F.when(~is_registration, null_if_empty("creation.user_id")).alias("id"),
        name.alias("name"),
        F.col("creation.received_at").alias("created_at"),
        F.when(is_registration, "email").otherwise(GOOGLE).alias("provider"),
    )
    return fill_user_ids(new_accounts, existing_accounts).withColumnRenamed(
        "request_id", "created_by"
    )


def apply_requests(users: Table, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply the request log in a single upsert. Return the applied activity per email and the skipped requests."""
    existing_accounts = users.read()
    validated = validate_requests(requests, existing_accounts)
    activity = checkpoint(
        _aggregate_activity(validated.filter(F.col("reason").isNull()))
    )
    accounts = existing_accounts.unionByName(
        _build_new_accounts(activity, existing_accounts), allowMissingColumns=True
    )
    updates = {
        "name": F.coalesce("given_name", "name"),
        "avatar": F.coalesce("given_avatar", "avatar"),
        "provider": F.when(F.col("sign_ins") > 0, GOOGLE).otherwise(F.col("provider")),
        "last_login": F.col("last_seen"),
    }
    users.upsert(
        accounts.join(activity, "email")
        .withColumns(updates)
        .select(*users.schema.names)
    )
    return activity, validated.dropna(subset="reason").select(
        "request_id", "endpoint", "reason"
    )


def apply_account_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply all registrations, Google sign-ins and logins in request order, and return the accounts without secrets.

    ``origin`` and ``created_by`` identify the request in this log that created the account, if any. Skipped requests
    are reported with their reason under ``skipped_account_requests``.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    users = sign_ups.open_user_table(spark, data_dir, out_dir)
    activity, skipped_requests = apply_requests(
        users, load(spark, data_dir, "app_requests")
    )
    write_report(skipped_requests, f"{out_dir}/skipped_account_requests")
    accounts = (
        users.read()
        .join(activity, "email", "left")
        .fillna({"sign_ins": 0, "logins": 0})
    )
    return accounts.select(
        "id",
        "email",
        "name",
        "provider",
        "created_at",
        "last_login",
        F.coalesce("creation.endpoint", F.lit("stored")).alias("origin"),
        F.col("creation.request_id").alias("created_by"),
        "sign_ins",
        "logins",
    )
