"""Reference model for the account jobs. Processes requests sequentially against a dict of accounts."""

from __future__ import annotations

import json
import unicodedata
from collections import Counter
from datetime import timedelta

import idna

from tests.support import group_rows, deduplicate_rows, pick

REQUIRED_FIELDS = {
    "register": ["email", "password", "username"],
    "login": ["email", "password"],
    "update_password": ["email", "new_password"],
    "delete": ["email"],
}
ROLE_MAILBOXES = (
    "abuse ftp hostmaster info marketing news noc postmaster sales security support usenet uucp webmaster www"
).split()
ACCOUNT_FIELDS = "email password username"
NO_ACCOUNT = dict.fromkeys(ACCOUNT_FIELDS.split())


class JsonObject(dict):
    def __init__(self, pairs):
        super().__init__(pairs)
        self.times_written = Counter(key for key, _ in pairs)


def read_json(text):
    if text is None:
        return "missing", JsonObject([])
    try:
        value = json.loads(text, object_pairs_hook=JsonObject, parse_constant=int)
    except ValueError:
        return "malformed", JsonObject([])
    return ("ok", value) if isinstance(value, dict) else ("not_object", JsonObject([]))


def canonical(text):
    address = text.strip()
    if address.endswith(">") and "<" in address:
        address = address[address.index("<") + 1 : -1].strip()
    mailbox, _, domain = address.partition("@")
    labels = domain.lower().split(".")
    is_valid = (
        len(address) <= 254
        and len(mailbox) <= 64
        and all(mailbox.split("."))
        and all(
            char.isalpha() or char.isdecimal() or char in ".!#$%&'*+-/=?^_`{|}~"
            for char in mailbox
        )
        and domain.isascii()
        and len(labels) > 1
        and all(
            len(label) < 64
            and label.replace("-", "").isalnum()
            and label == label.strip("-")
            for label in labels
        )
        and domain[-1].isalpha()
        and labels[-1] not in ("test", "invalid", "local", "localhost", "onion", "arpa")
    )
    return (
        f"{mailbox.lower() if mailbox.lower() in ROLE_MAILBOXES else mailbox}@{domain.lower()}"
        if is_valid
        else None
    )


def international(text):
    address = text.strip()
    if address.endswith(">") and "<" in address:
        address = address[address.index("<") + 1 : -1].strip()
    raw_mailbox, _, domain = address.partition("@")
    mailbox = unicodedata.normalize("NFC", raw_mailbox)
    try:
        labels = [idna.alabel(label) for label in idna.uts46_remap(domain).split(".")]
    except ValueError:
        return None
    domains = ".".join(map(idna.ulabel, labels)), b".".join(labels).decode()
    variants = [
        f"{mailbox.lower() if mailbox.lower() in ROLE_MAILBOXES else mailbox}@{name}"
        for name in domains
    ]
    is_valid = (
        all(
            canonical(
                "".join(c if c.isascii() else "a" for c in part) + f"@{domains[1]}"
            )
            for part in (raw_mailbox, mailbox)
        )
        and all(unicodedata.category(char)[0] in "LMNPS" for char in address)
        and not unicodedata.category(raw_mailbox[0]).startswith("M")
        and all(len(variant.encode()) <= 254 for variant in (address, *variants))
    )
    return variants[0] if is_valid else None


def validated_requests(tables, log="user_requests"):
    for request in deduplicate_rows(tables[log], "seq"):
        status, body = read_json(request["body"])
        required = REQUIRED_FIELDS.get(request["op"], [])
        fields = {
            name: body[name] for name in required if isinstance(body.get(name), str)
        }
        errors = [
            f"{name}:{'not_string' if name in body else 'missing'}"
            for name in required
            if name not in fields
        ]
        key = (international if log == "intl_requests" else canonical)(
            fields.get("email", "")
        )
        if "email" in fields and key is None:
            errors.insert(0, "email:invalid")
        errors = (
            ["op:unknown"]
            if not required
            else ["body:invalid"] if status != "ok" else errors
        )
        validation = {
            "body_status": status,
            "key": key,
            "errors": errors,
            "valid": not errors,
        }
        yield {**request, **NO_ACCOUNT, "new_password": None, **fields, **validation}


def apply_command(accounts, command):
    """Apply one command to `accounts` in place and return its outcome and the affected account."""
    op, email = command["op"], command["email"]
    if op == "register" and email in accounts:
        return "exists", NO_ACCOUNT
    if op == "register":
        accounts[email] = pick(command, ACCOUNT_FIELDS)
    if email not in accounts:
        return "not_found", NO_ACCOUNT
    if op == "login" and command["password"] != accounts[email]["password"]:
        return "bad_password", NO_ACCOUNT
    if op == "update_password":
        accounts[email] = {**accounts[email], "password": command["new_password"]}
    return "ok", accounts.pop(email) if op == "delete" else accounts[email]


def index_by_email(rows):
    return {row["email"]: pick(row, ACCOUNT_FIELDS) for row in rows}


def process_requests(tables, accounts, log="user_requests"):
    results = []
    for request in validated_requests(tables, log):
        result = (
            apply_command(accounts, {**request, "email": request["key"]})
            if request["valid"]
            else ("invalid", NO_ACCOUNT)
        )
        results.append((request, *result))
    return results


def parse_user_requests(tables):
    return [
        pick(request, f"seq op body_status {ACCOUNT_FIELDS} new_password")
        for request in validated_requests(tables)
    ]


def validate_user_requests(tables):
    return [
        pick(request, "seq op valid errors") for request in validated_requests(tables)
    ]


def normalize_emails(tables, logs=("user_requests",), key_of=canonical):
    emails = [
        read_json(request["body"])[1].get("email")
        for log in logs
        for request in deduplicate_rows(tables[log], "seq")
    ]
    counts = Counter(email for email in emails if isinstance(email, str))
    return [
        {"raw_email": email, "email": key_of(email), "n_requests": count}
        for email, count in counts.items()
    ]


def account_service(tables, log="user_requests"):
    success_messages = {
        "register": "User registration success.",
        "login": "Login Success.",
        "update_password": "User password update success.",
        "delete": "User Deletion Success.",
    }
    for request, outcome, account in process_requests(
        tables, index_by_email(tables["user_accounts"]), log
    ):
        op = request["op"]
        code, detail = {
            "ok": (201 if op == "register" else 200, None),
            "exists": (400, "User already Exists."),
            "not_found": (400 if op == "login" else 404, "User not Found."),
            "bad_password": (400, "Invalid ID/PW"),
            "invalid": (422, None) if op in REQUIRED_FIELDS else (404, "Not Found"),
        }[outcome]
        status, message = (
            ("success", success_messages[op]) if outcome == "ok" else (None, None)
        )
        yield {
            **pick(request, "seq op"),
            "code": code,
            "status": status,
            "message": message,
            "detail": detail,
            **account,
        }


def request_outcomes(tables):
    for request, outcome, account in process_requests(
        tables, index_by_email(tables["user_accounts"])
    ):
        email = request["key"] if request["valid"] else None
        yield {
            **pick(request, "seq op"),
            "email": email,
            "outcome": outcome,
            "username": account["username"],
        }


def request_rates(tables):
    windowed = []
    for request in validated_requests(tables):
        received_at = request["received_at"]
        latest_start = received_at.replace(
            minute=received_at.minute // 15 * 15, second=0, microsecond=0
        )
        op = request["op"] if request["op"] in REQUIRED_FIELDS else "other"
        windowed += [
            {
                **request,
                "op": op,
                "window_start": latest_start - timedelta(minutes=15 * i),
            }
            for i in range(4)
        ]
    for requests in group_rows(windowed, "window_start op").values():
        n_invalid = sum(not request["valid"] for request in requests)
        counts = {
            "n_requests": len(requests),
            "n_invalid": n_invalid,
            "invalid_share": n_invalid / len(requests),
        }
        yield {**pick(requests[0], "window_start op"), **counts}


def replay_user_commands(tables):
    return replay_command_log(tables, index_by_email(tables["user_accounts"]))


def replay_command_log(tables, accounts):
    for command in deduplicate_rows(tables["user_commands"], "seq"):
        is_complete = command["op"] in REQUIRED_FIELDS and all(
            command[name] is not None for name in REQUIRED_FIELDS[command["op"]]
        )
        outcome, account = (
            apply_command(accounts, command) if is_complete else ("invalid", NO_ACCOUNT)
        )
        yield {**account, **pick(command, "seq op email"), "outcome": outcome}


def classify_entry(key, entry):
    if entry is None or entry == {}:
        return "absent"
    is_account = isinstance(entry, dict) and all(
        isinstance(entry.get(name), str) for name in NO_ACCOUNT
    )
    return "live" if is_account and entry["email"] == key else "bad"


def read_user_stores(tables):
    """Yield the live account entries from each store file, oldest file first."""
    for file in deduplicate_rows(tables["user_store_files"], "saved_at file_id"):
        for key, entry in read_json(file["body"])[1].items():
            if classify_entry(key, entry) == "live":
                yield {**pick(file, "file_id saved_at"), **pick(entry, ACCOUNT_FIELDS)}


def audit_user_stores(tables):
    for file in tables["user_store_files"]:
        status, store = read_json(file["body"])
        state_counts = Counter(
            classify_entry(key, entry) for key, entry in store.items()
        )
        counts = {
            f"n_{state}": state_counts[state] for state in ("live", "absent", "bad")
        }
        counts["n_repeated_keys"] = sum(
            count > 1 for count in store.times_written.values()
        )
        counts = counts if status == "ok" else dict.fromkeys(counts)
        yield {
            "file_id": file["file_id"],
            "status": "bad_entries" if state_counts["bad"] else status,
            **counts,
        }


def reconcile_user_stores(tables):
    store_entries = group_rows(read_user_stores(tables), "email")
    accounts = index_by_email(tables["user_accounts"])
    for email in {*accounts, *(key[0] for key in store_entries)}:
        entries = store_entries[email,]
        if entries and email in accounts:
            mismatches = [
                name
                for name in ("password", "username")
                if entries[-1][name] != accounts[email][name]
            ]
            status = (
                "same"
                if not mismatches
                else "both_differ" if mismatches[1:] else f"{mismatches[0]}_differs"
            )
        else:
            status = "only_store" if entries else "only_table"
        counts = {
            "n_files": len(entries),
            "n_variants": len(group_rows(entries, "password username")),
        }
        yield {
            "email": email,
            "status": status,
            "file_id": entries[-1]["file_id"] if entries else None,
            **counts,
        }


def write_user_store(tables):
    return [
        {"store_key": account["email"], **account}
        for account in tables["user_accounts"]
    ]


def account_store_restart(tables):
    accounts = index_by_email(read_user_stores(tables))
    process_requests(tables, accounts)
    return list(accounts.values())


def erase_deleted_accounts(tables):
    """Yield the erasure result for each store file. For cleaned files, `body` is a dict instead of a JSON string."""
    accounts = index_by_email(tables["user_accounts"])
    deleted = {
        row["email"]
        for row in replay_command_log(tables, accounts)
        if (row["op"], row["outcome"]) == ("delete", "ok")
    }
    emails_to_erase = deleted - set(accounts)
    for file in tables["user_store_files"]:
        status, store = read_json(file["body"])
        retained = {
            key: entry for key, entry in store.items() if key not in emails_to_erase
        }
        result = {
            "status": "cleaned",
            "n_removed": len(store) - len(retained),
            "n_kept": len(retained),
            "body": retained,
        }
        if status != "ok":
            result = dict.fromkeys(result) | {
                "status": "missing" if status == "missing" else "withheld"
            }
        elif len(retained) == len(store):
            result |= {"status": "unchanged", "body": file["body"]}
        yield {"file_id": file["file_id"], **result}
