"""Tests for the account service's business rules and outputs. All accounts and passwords are synthetic test data."""

import json
import unicodedata
from datetime import datetime
from pathlib import Path

import pytest

from platewise.accounts import changes, stores
from platewise.accounts.commands import select_commands_by_op
from platewise.accounts.international import with_international_keys
from platewise.accounts.replay import command_outcomes, final_accounts
from platewise.plans.service import (
    account_service,
    serve_from_store,
    validate_user_requests,
)
from platewise.plans.stores import (
    account_store_restart,
    erase_deleted_accounts,
    read_user_stores,
    resume_account_store,
)
from platewise.sources.folders import Folder
from tests.support import InputTables, make_df, collect_tuples

ANN = {"email": "ann@example.com", "password": "old", "username": "Ann"}
BOB = {"email": "bob@example.com", "password": "", "username": "Bob"}
REQUEST_CASES = [
    (
        "login",
        ANN,
        200,
        {"status": "success", "data": ANN, "message": "Login Success."},
    ),
    ("login", BOB, 400, {"detail": "User not Found."}),
    ("login", {**ANN, "password": "OLD"}, 400, {"detail": "Invalid ID/PW"}),
    ("delete", BOB, 404, {"detail": "User not Found."}),
    (
        "update_password",
        {**BOB, "new_password": "x"},
        404,
        {"detail": "User not Found."},
    ),
    (
        "register",
        BOB,
        201,
        {"status": "success", "data": BOB, "message": "User registration success."},
    ),
    (
        "register",
        {**BOB, "email": "Bob <bob@EXAMPLE.com>"},
        400,
        {"detail": "User already Exists."},
    ),
    (
        "delete",
        ANN,
        200,
        {"status": "success", "data": ANN, "message": "User Deletion Success."},
    ),
    (
        "update_password",
        {**BOB, "new_password": "new"},
        200,
        {
            "status": "success",
            "data": {**BOB, "password": "new"},
            "message": "User password update success.",
        },
    ),
    ("register", {"email": "ann@host", "password": 1}, 422, {}),
    ("logout", BOB, 404, {"detail": "Not Found"}),
]
REMAINING_ACCOUNTS = [("bob@example.com", "new", "Bob")]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    requests = [
        {"seq": seq, "op": op, "body": json.dumps(body)}
        for seq, (op, body, _, _) in enumerate(REQUEST_CASES)
    ]
    bodies = [json.dumps({ANN["email"]: ANN, "x": BOB}), None, "{"]
    files = [
        {"file_id": n, "saved_at": datetime(2025, 1, 1), "body": body}
        for n, body in enumerate(bodies)
    ]
    folder = tmp_path_factory.mktemp("tables")
    return str(
        InputTables.create(
            folder, user_accounts=[ANN], user_requests=requests, user_store_files=files
        ).path
    )


def read_json_lines(folder):
    return [
        json.loads(line)
        for file in Path(folder.path).glob("part-*")
        for line in file.read_text().splitlines()
    ]


def command_log(spark, *commands):
    return make_df(
        spark,
        [{"seq": seq, "op": op, **fields} for seq, (op, fields) in enumerate(commands)],
        "user_commands",
    )


def test_service_writes_responses_store_and_refused_requests(spark, data_dir, out):
    account_service(spark, data_dir, out.path)
    expected = [
        {"seq": seq, "code": code, **body}
        for seq, (_, _, code, body) in enumerate(REQUEST_CASES)
    ]
    assert (
        sorted(read_json_lines(out / "responses"), key=lambda response: response["seq"])
        == expected
    )
    assert read_json_lines(out / "store") == [
        {BOB["email"]: {**BOB, "password": "new"}}
    ]
    assert collect_tuples(
        spark.read.parquet((out / "refused_requests").path), "errors"
    ) == [
        (["email:invalid", "password:not_string", "username:missing"],),
        (["op:unknown"],),
    ]


def test_hide_passwords_omits_passwords_from_responses(spark, data_dir, out):
    assert (
        "password"
        not in account_service(spark, data_dir, out.path, hide_passwords=True).columns
    )
    assert {
        tuple(response["data"])
        for response in read_json_lines(out / "responses")
        if "data" in response
    } == {("email", "username")}


def test_serve_from_store_loads_accounts_and_refuses_to_overwrite_input(
    spark, data_dir, tmp_path, out
):
    requests_path = f"{data_dir}/user_requests.parquet"
    store_path = tmp_path / "users.json"
    store_path.write_text(json.dumps({ANN["email"]: ANN}))
    responses_df = serve_from_store(spark, requests_path, str(store_path), out.path)
    with pytest.raises(ValueError, match="another out_dir"):
        serve_from_store(spark, requests_path, f"file:{out / 'store'}/", out.path)
    assert dict(collect_tuples(responses_df, "seq", "code")) == {
        seq: case[2] for seq, case in enumerate(REQUEST_CASES)
    }
    assert read_json_lines(out / "store") == [
        {BOB["email"]: {**BOB, "password": "new"}}
    ]


def test_valid_requests_become_commands_with_normalized_emails(spark, data_dir, out):
    validate_user_requests(spark, data_dir, out.path)
    commands_df = spark.read.parquet((out / "commands").path)
    assert commands_df.count() == 9
    refused_bodies = dict(
        collect_tuples(
            spark.read.parquet((out / "refused_requests").path), "seq", "body"
        )
    )
    assert refused_bodies == {seq: json.dumps(REQUEST_CASES[seq][1]) for seq in (9, 10)}
    assert collect_tuples(commands_df.filter("seq IN (6, 7)")) == [
        (6, "register", "bob@example.com", "", "Bob", None),
        (7, "delete", "ann@example.com", None, None, None),
    ]


def test_register_after_delete_creates_new_account(spark):
    users_df = make_df(spark, [], "user_accounts")
    steps = [
        ("register", "a", "ok"),
        ("register", "b", "exists"),
        ("login", "b", "bad_password"),
        ("update_password", "c", "ok"),
        ("login", "c", "ok"),
        ("delete", "", "ok"),
        ("delete", "", "not_found"),
        ("update_password", "e", "not_found"),
        ("register", "d", "ok"),
    ]
    columns = ["password", "username", "new_password"]
    log_df = command_log(
        spark,
        *[
            (op, {"email": "e", **dict.fromkeys(columns, value)})
            for op, value, _ in steps
        ],
    )
    assert collect_tuples(command_outcomes(users_df, log_df), "seq", "outcome") == list(
        enumerate(step[2] for step in steps)
    )
    assert collect_tuples(final_accounts(users_df, log_df)) == [("e", "d", "d", 8)]


@pytest.mark.parametrize(
    "op, apply, expected",
    [
        (
            "register",
            changes.register_users,
            [("Ann@example.com", "old"), (ANN["email"], "old"), (BOB["email"], "1")],
        ),
        (
            "update_password",
            changes.update_passwords,
            [("Ann@example.com", "old"), (ANN["email"], "")],
        ),
        ("delete", changes.delete_users, [("Ann@example.com", "old")]),
    ],
)
def test_command_batch_updates_accounts(spark, op, apply, expected):
    users_df = make_df(
        spark, [ANN, {**ANN, "email": "Ann@example.com"}], "user_accounts"
    )
    log_df = command_log(
        spark,
        *[
            (op, {**user, "password": value, "new_password": value})
            for value in ("1", "")
            for user in (ANN, BOB)
        ],
    )
    assert (
        collect_tuples(
            apply(users_df, select_commands_by_op(log_df, op)).users,
            "email",
            "password",
        )
        == expected
    )


def test_read_user_stores_reports_defects(spark, data_dir, out):
    read_user_stores(spark, data_dir, out.path)
    defects = collect_tuples(spark.read.parquet((out / "store_defects").path))
    assert defects == [
        (0, "x", "bad_entry", json.dumps(BOB, separators=(",", ":"))),
        (1, None, "File not found", None),
        (2, None, "malformed", "{"),
    ]


def test_resume_fails_when_working_store_is_missing(spark, data_dir, out):
    with pytest.raises(ValueError, match="^File not found$"):
        resume_account_store(spark, data_dir, out.path)


def test_checkpointed_store_recovers_from_early_stop_and_partial_write(
    spark, data_dir, out, monkeypatch
):
    def fail_mid_write(bodies, folder):
        folder.create()
        Path(folder.path, "part-0.txt").write_text('{"half": ')
        raise OSError("disk full")

    store = stores.CheckpointedStore(out / "working_store")
    store.create(make_df(spark, [ANN], "user_accounts"))
    checkpointed_accounts = collect_tuples(
        resume_account_store(spark, data_dir, out.path, n_batches=2, stop_after=1)
    )
    assert (len(checkpointed_accounts), store.applied_through()) == (2, 5)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr("platewise.sources.user_store._write_files", fail_mid_write)
        resume_account_store(spark, data_dir, out.path)
    assert (collect_tuples(store.accounts()), store.applied_through()) == (
        checkpointed_accounts,
        5,
    )

    assert (
        collect_tuples(account_store_restart(spark, data_dir, out.path, n_batches=1))
        == REMAINING_ACCOUNTS
    )
    store.apply(command_log(spark, ("delete", BOB)), through_seq=5)
    assert (
        collect_tuples(account_store_restart(spark, data_dir, out.path))
        == REMAINING_ACCOUNTS
    )


def test_equivalent_international_emails_normalize_to_same_key(spark):
    key = "josé@bücher.example"
    variants = [
        key,
        unicodedata.normalize("NFD", key),
        "josé@BÜCHER。example",
        "J <josé@XN--bcher-kva.example>",
    ]
    expected = {
        **dict.fromkeys(variants, (key, "xn--bcher-kva.example", None)),
        "a@xn--bcher-kva.example": ("a@bücher.example", "xn--bcher-kva.example", None),
        "INFO@ｅｘａｍｐｌｅ.com": ("info@example.com", "example.com", None),
        "a@faß.example": ("a@faß.example", "xn--fa-hia.example", None),
        unicodedata.normalize("NFD", "누구@예시.한국"): (
            "누구@예시.한국",
            "예시.한국".encode("idna").decode(),
            None,
        ),
        "a@☃.example": (None, None, "bad_domain"),
        "a@xn--0.example": (None, None, "bad_domain"),
        "a@bücher.test": (None, None, "bad_domain"),
        "a\N{ZERO WIDTH SPACE}b@example.com": (None, None, "bad_mailbox"),
        "\N{COMBINING ACUTE ACCENT}a@example.com": (None, None, "bad_mailbox"),
        f"{'가' * 64}@{'b' * 60}.example": (None, None, "too_long"),
        "bücher.example": (None, None, "not_an_address"),
    }
    keys_df = with_international_keys(
        make_df(spark, [(email,) for email in expected], "raw_email string")
    )
    assert {row[0]: row[1:] for row in collect_tuples(keys_df)} == expected


@pytest.mark.parametrize(
    "job", [account_service, validate_user_requests, read_user_stores]
)
def test_jobs_handling_passwords_leave_no_scratch_tables(
    spark, data_dir, out, tmp_path, monkeypatch, job
):
    monkeypatch.setattr(
        "platewise.workspace.shared_folder",
        lambda session: Folder(session, tmp_path / "shared"),
    )
    assert job(spark, data_dir, out.path).count() > 0
    assert list((tmp_path / "shared").iterdir()) == []


def test_erasure_preserves_other_entries_verbatim_and_is_idempotent(
    spark, tmp_path, out
):
    unrelated_entry = '"a,}": [1e999, {"ann@example.com": "\\ud800"}]'
    body = f'{{"bob@example.com": 1, "\\u0061nn@example.com": null, {unrelated_entry}, "bob@example.com": {{}}}}'
    log = [
        {**ANN, "seq": 0, "op": "delete"},
        {**BOB, "seq": 1, "op": "delete"},
        {**ANN, "seq": 2, "op": "unknown"},
    ]

    def run_erasure(store_json):
        files = [
            {"file_id": 1, "body": store_json},
            {"file_id": 2, "body": store_json[:-1]},
        ]
        InputTables.create(
            tmp_path / "in",
            user_accounts=[ANN],
            user_commands=log * 2,
            user_store_files=files,
        )
        return collect_tuples(
            erase_deleted_accounts(spark, str(tmp_path / "in"), out.path)
        )

    cleaned_body = f'{{"bob@example.com": {{}},{unrelated_entry}}}'
    assert run_erasure(body) == [
        (1, "cleaned", 1, 2, cleaned_body),
        (2, "withheld", None, None, None),
    ]
    assert collect_tuples(
        spark.read.parquet((out / "cleaned_commands").path), "seq"
    ) == [(1,)]
    assert collect_tuples(spark.read.parquet((out / "erasure_report").path)) == [
        (1, 2, 1)
    ]
    assert run_erasure(cleaned_body)[0] == (1, "unchanged", 0, 2, cleaned_body)
