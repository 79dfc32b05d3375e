"""Apply registrations and third-party sign-ins to the user table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.functions import ColumnOrName
from wickline.functions.text import null_if_empty, trim_space
from wickline.operators.ids import fill_user_ids
from wickline.operators.ranking import keep_first
from wickline.session import resolve_output_folder
from wickline.sources import maintained
from wickline.sources.inputs import get_distinct_requests, load
from wickline.sources.tables import Table

MIN_PASSWORD_LENGTH = 6
UNNAMED_GOOGLE_USER = "Google User"

_EMAIL_PATTERN = r"\A[^@]+@[^@]+\.[^@]+\z"


def open_user_table(spark: SparkSession, data_dir: str, out_dir: str) -> Table:
    """Open the user table under ``out_dir``, seeded from the input users."""
    return maintained.users(spark, out_dir).seeded(load(spark, data_dir, "app_users"))


def normalized_email() -> Column:
    """Normalize ``email`` to its stored form: trimmed and lowercased."""
    return F.lower(trim_space("email"))


def registration_error() -> Column:
    """Return a registration's first validation error, or null if it is valid. Expects a normalized ``email``."""
    email = F.coalesce("email", F.lit(""))
    password_length = F.coalesce("password_length", F.lit(0))
    return (
        F.when((email == "") | (password_length == 0), "missing")
        .when(~email.rlike(_EMAIL_PATTERN), "bad_email")
        .when(password_length < MIN_PASSWORD_LENGTH, "short_password")
    )


def registered_name(name: ColumnOrName) -> Column:
    """Return a new account's trimmed name, defaulting to the local part of its email."""
    return trim_space(
        F.coalesce(null_if_empty(name), F.substring_index("email", "@", 1))
    )


def register(users: Table, requests: DataFrame) -> DataFrame:
    """Create an account for the first valid registration of each new email; return every request's ``outcome``."""
    registrations = get_distinct_requests(
        requests, ["register"], "received_at", "email", "name", "password_length"
    )
    registrations = registrations.fillna({"email": ""}).withColumn(
        "email", normalized_email()
    )
    error = registration_error()

    existing_accounts = users.read()
    accepted = keep_first(
        registrations.filter(error.isNull()), ["email"], "request_id"
    ).join(existing_accounts, "email", "left_anti")
    new_accounts = accepted.select(
        "request_id",
        "email",
        F.lit(None).cast("string").alias("id"),
        registered_name("name").alias("name"),
        F.col("received_at").alias("created_at"),
        F.col("received_at").alias("last_login"),
        F.lit("email").alias("provider"),
        F.col("request_id").alias("created_by"),
    )
    created_accounts = fill_user_ids(new_accounts, existing_accounts)
    users.append(created_accounts)

    outcome = F.coalesce(
        error, F.when(F.col("id").isNull(), "exists"), F.lit("created")
    ).alias("outcome")
    results = registrations.drop("name").join(
        created_accounts.drop("email"), "request_id", "left"
    )
    return results.select(
        "request_id",
        "email",
        outcome,
        F.col("id").alias("user_id"),
        "name",
        "created_at",
    )


def register_users(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Process all registrations: validate email and password length, reject duplicates and insert the accounts."""
    return register(
        open_user_table(spark, data_dir, resolve_output_folder(spark, out_dir)),
        load(spark, data_dir, "app_requests"),
    )


def apply_sign_ins(users: Table, requests: DataFrame) -> DataFrame:
    """Upsert Google sign-ins by exact email match; return the upserted accounts with their ``origin``.

    An account keeps its id, creation time and password, and an empty name or avatar never overwrites a stored one.
    """

    def latest_non_empty(name: str) -> Column:
        return F.max_by(name, F.when(F.col(name) != "", F.col("request_id"))).alias(
            f"given_{name}"
        )

    sign_ins = requests.filter((F.col("endpoint") == "google") & (F.col("email") != ""))
    per_email = sign_ins.groupBy("email").agg(
        F.min(F.struct("request_id", "received_at", "user_id")).alias("first"),
        F.max_by("received_at", "request_id").alias("last_login"),
        latest_non_empty("name"),
        latest_non_empty("avatar"),
    )

    existing_accounts = users.read()
    updates = per_email.join(existing_accounts.drop("last_login"), "email").select(
        "email",
        "last_login",
        "password_hash",
        "id",
        "created_at",
        "created_by",
        F.coalesce("given_name", "name").alias("name"),
        F.coalesce("given_avatar", "avatar").alias("avatar"),
        F.lit("updated").alias("origin"),
    )
    inserts = per_email.join(existing_accounts, "email", "left_anti").select(
        "email",
        "last_login",
        "first.request_id",
        null_if_empty("first.user_id").alias("id"),
        F.col("first.received_at").alias("created_at"),
        F.coalesce("given_name", F.lit(UNNAMED_GOOGLE_USER)).alias("name"),
        F.col("given_avatar").alias("avatar"),
        F.lit("inserted").alias("origin"),
    )
    created_accounts = fill_user_ids(inserts, existing_accounts).withColumnRenamed(
        "request_id", "created_by"
    )
    upserts = updates.unionByName(created_accounts, allowMissingColumns=True)
    return users.upsert(upserts.withColumn("provider", F.lit("google"))).drop(
        "password_hash"
    )


def upsert_google_users(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert Google sign-ins into the user table, and return the table without password hashes."""
    users = open_user_table(spark, data_dir, resolve_output_folder(spark, out_dir))
    upserted = apply_sign_ins(users, load(spark, data_dir, "app_requests"))
    accounts = (
        users.read()
        .join(upserted.select("id", "origin"), "id", "left")
        .fillna({"origin": "kept"})
    )
    return accounts.select(
        "email",
        "id",
        "name",
        "avatar",
        "created_at",
        "last_login",
        "provider",
        "origin",
    )
