"""Compare account request processing with a sequential reference implementation. All users and hashes are synthetic."""

import random
import re

import pytest

from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    timestamp_at,
    collect_by_key,
    read_csv_rows,
    collect_rows,
)
from wickline.plans.accounts.request_log import apply_account_requests
from wickline.sources import maintained

STORED = [
    {
        "id": "taken",
        "email": "u0@a.example",
        "name": "Zero",
        "avatar": "old.png",
        "password_hash": "made-up",
    },
    {"id": "twin", "email": "u0@a.example", "provider": "email"},
    {"id": "capital", "email": "U1@a.example", "last_login": timestamp_at(9_999)},
    {"id": "idle", "email": "idle@a.example", "last_login": timestamp_at(1)},
]
ACCOUNT_COLUMNS = [
    "email",
    "name",
    "provider",
    "created_at",
    "last_login",
    "origin",
    "created_by",
    "sign_ins",
    "logins",
]


def random_log():
    rng, requests = random.Random(3), []
    for request_id in range(1, 400):
        email = f"u{rng.choice([0, rng.randrange(70), rng.randrange(70)])}@a.example"
        request = {
            "request_id": request_id,
            "endpoint": rng.choice(["register", "google", "login", "login", "predict"]),
            "received_at": timestamp_at(rng.randrange(5_000)),
            "user_id": rng.choice([None, "", "taken", "shared", f"g{request_id}"]),
            "email": rng.choice(
                [*[email] * 6, email.capitalize(), f" {email}\t", "", None, "no-at"]
            ),
            "name": rng.choice([None, "", f" N{request_id} "]),
            "avatar": rng.choice([None, "", f"{request_id}.png"]),
            "password_length": rng.choice([None, 3, 8, 8, 8]),
        }
        requests += [request] * rng.choice([1, 1, 2])
    return requests


def replay_sequentially(requests):
    """Apply requests one at a time and return the accounts and the reason for each skipped request."""
    defaults = dict.fromkeys([*ACCOUNT_COLUMNS, "avatar"]) | {
        "origin": "stored",
        "sign_ins": 0,
        "logins": 0,
    }
    accounts, skip_reasons = [defaults | account for account in STORED], {}
    for request_id, request in {
        request["request_id"]: request for request in requests
    }.items():
        endpoint, email, password_length = (
            request["endpoint"],
            request["email"],
            request["password_length"],
        )
        email = (
            email if endpoint == "google" or email is None else email.strip().lower()
        )
        matching_accounts = [
            account for account in accounts if account["email"] == email
        ]
        skip_conditions = {
            "predict": {},
            "login": {"missing": email is None, "no_account": not matching_accounts},
            "google": {"missing": not email},
            "register": {
                "missing": not email or not password_length,
                "bad_email": not re.fullmatch(r"[^@]+@[^@]+\.[^@]+", email or ""),
                "short_password": (password_length or 0) < 6,
                "exists": matching_accounts,
            },
        }[endpoint]
        if any(skip_conditions.values()):
            skip_reasons[request_id] = next(
                reason for reason, applies in skip_conditions.items() if applies
            )
        elif endpoint != "predict":
            if not matching_accounts:
                name = (
                    (request["name"] or email.split("@")[0]).strip()
                    if endpoint == "register"
                    else "Google User"
                )
                creation_fields = {
                    "origin": endpoint,
                    "created_by": request_id,
                    "created_at": request["received_at"],
                }
                matching_accounts = [
                    defaults
                    | creation_fields
                    | {"email": email, "name": name, "provider": "email"}
                ]
                accounts += matching_accounts
            for account in matching_accounts:
                account |= {
                    "last_login": request["received_at"],
                    "logins": account["logins"] + (endpoint == "login"),
                }
                if endpoint == "google":
                    account |= {
                        field: request[field] or account[field]
                        for field in ("name", "avatar")
                    }
                    account |= {
                        "provider": "google",
                        "sign_ins": account["sign_ins"] + 1,
                    }
    return accounts, skip_reasons


def test_matches_sequential_reference_after_crash_and_replay(
    spark, make_data, out, stop_at
):
    requests = random_log()
    data = make_data(app_users=STORED, app_requests=requests[::-1])
    users = maintained.users(spark, out)
    accounts, skip_reasons = replay_sequentially(requests)
    stop_at("app_users", nth=2)
    with pytest.raises(SimulatedCrash):
        apply_account_requests(spark, data, out)
    assert users.read().count() == len(STORED)

    snapshots = []
    for _ in range(2):
        result_df = apply_account_requests(spark, data, out)
        assert_same_rows(
            result_df.drop("id"),
            [{name: account[name] for name in ACCOUNT_COLUMNS} for account in accounts],
        )
        assert {
            int(row["request_id"]): row["reason"]
            for row in read_csv_rows(f"{out}/skipped_account_requests")
        } == skip_reasons
        snapshots.append(collect_by_key(users.read(), "id"))

    assert (
        snapshots[0] == snapshots[1]
        and snapshots[0]["taken"]["password_hash"] == "made-up"
    )
    expected_avatars = [
        {"email": account["email"], "avatar": account["avatar"]} for account in accounts
    ]
    assert_same_rows(users.read().select("email", "avatar"), expected_avatars)
    requested_user_ids = {
        request["request_id"]: request["user_id"] or "" for request in requests
    }
    for row in collect_rows(result_df):
        assert row["origin"] != "register" or re.fullmatch(
            "user_[0-9a-f]{12}", row["id"]
        )
        if row["origin"] == "google" and requested_user_ids[
            row["created_by"]
        ].startswith("g"):
            assert row["id"] == requested_user_ids[row["created_by"]]
