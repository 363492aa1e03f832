"""Tests for file I/O and table storage. All accounts and corrupt stores are synthetic."""

import json
import os
import re
from contextlib import ExitStack
from pathlib import Path
from random import Random
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, lit, octet_length, raise_error

from platewise.sources import user_store
from platewise.sources.folders import Folder
from platewise.sources.json_ranges import read_object_parts
from platewise.sources.page_files import (
    register_page_files,
    scan_page_files,
    write_page_files,
)
from platewise.sources.review_csv import (
    csv_folder,
    read_site_csv,
    write_site_csv,
    write_sites_csv,
)
from platewise.sources.swaps import publish_table, read_published
from platewise.sources.tables import read_table
from platewise.sources.user_store import read_store, write_store
from platewise.sources.versions import AppendTable, UpsertTable
from platewise.workspace import (
    SHUFFLE_CLEANUP_SETTING,
    iterate,
    materialize,
    eager_shuffle_cleanup,
    scratch_scope,
    shared_folder,
    staging,
)
from tests.markup_samples import run_snapshots
from tests.models.exports import BOM, read_csv
from tests.support import make_df, collect_tuples

REVIEW_SCHEMA = "site string, n int, rating string, content string"


def read_part_files(folder):
    return [
        file.read_bytes().decode() for file in sorted(Path(str(folder)).glob("part-*"))
    ]


def test_csv_parts_start_with_bom_and_header_and_preserve_order_and_text(spark, out):
    rng, tokens = Random(0), [*'"",\\ \t\r\n#\0a', BOM, "null", "🍞"]
    records = [
        ["".join(rng.choices(tokens, k=rng.randrange(5))) for _ in range(2)]
        for _ in range(3000)
    ]
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    reviews_df = make_df(
        session, [("s", n, *record) for n, record in enumerate(records)], REVIEW_SCHEMA
    ).repartition(3)
    write_site_csv(reviews_df, out, "s", ["rating", "content"], order=["n"])
    parts = read_part_files(out / "reviews_s")
    assert len(parts) > 1 and all(
        part.startswith(f"{BOM}rating,content\n") for part in parts
    )
    assert [record for part in parts for record in read_csv(part)[1:]] == records
    result_df = read_site_csv(out, "s", ["rating", "content"])
    assert collect_tuples(result_df, "rating", "content") == sorted(
        map(tuple, records), key=repr
    )


def test_csv_is_overwritten_and_keeps_header_when_empty(spark, out):
    reviews_df = make_df(
        spark, [("s", 0, None, 'a "b"'), ("other", 1, "5", "c")], REVIEW_SCHEMA
    )
    write_site_csv(reviews_df, out, "s", ["rating", "content"], order=["n"])
    assert read_part_files(out / "reviews_s") == [f'{BOM}rating,content\n,"a ""b"""\n']
    write_site_csv(
        reviews_df.filter("n > 0"), out, "s", ["rating", "content"], order=["n"]
    )
    assert read_part_files(out / "reviews_s") == [f"{BOM}rating,content\n"]


def test_multi_site_csv_write_overwrites_only_requested_sites(spark, tmp_path):
    sites = ["a", "it's ${x}/\\", "빵 A", "gone"]
    out = Folder(spark, tmp_path / "it's ${env:HOME}")
    rows = [
        (site, n, "", f' {n}, "{site}"\\\n')
        for site in [*sites, "other"]
        for n in Random(0).sample(range(99), 99)
    ]
    reviews_df = make_df(spark, rows, REVIEW_SCHEMA).repartition(3)
    layout = (["rating", "content"], ["n"])
    write_sites_csv(reviews_df, out, [*sites, "other"], *layout)
    write_sites_csv(reviews_df.filter("n < 50 AND site != 'gone'"), out, sites, *layout)
    for site, n_records in zip([*sites, "other"], [50, 50, 50, 0, 99]):
        records = "".join(f'," {n}, ""{site}""\\\n"\n' for n in range(n_records))
        assert read_part_files(csv_folder(out, site)) == [
            f"{BOM}rating,content\n{records}"
        ]
    assert len(out.children()) == 5 and not spark.catalog.listTables()


def test_site_name_is_escaped_to_prevent_path_traversal(spark, out):
    write_site_csv(
        make_df(spark, [], REVIEW_SCHEMA), out, "x/../..", ["rating"], order=["n"]
    )
    assert [path.name for path in Path(out.path).iterdir()] == [
        "reviews_x%2F%2E%2E%2F%2E%2E"
    ]


def test_store_is_sharded_ascii_json_and_is_fully_overwritten(spark, out):
    accounts = [
        {"email": f"u{n}@example.com", "password": '"\\\n', "username": "빵 🍞"}
        for n in range(200)
    ]
    write_store(make_df(spark, accounts, "user_accounts"), out, shard_bytes=2000)
    shards = read_part_files(out)
    entries = [entry for shard in shards for entry in json.loads(shard).items()]
    assert len(shards) > 5 and all(shard.isascii() for shard in shards)
    assert sorted(entries) == sorted(
        (account["email"], account) for account in accounts
    )
    assert list(entries[0][1]) == ["email", "password", "username"]
    write_store(make_df(spark, [], "user_accounts"), out)
    assert read_part_files(out) == ["{}\n"]
    assert read_store(out).count() == 0


def test_store_with_more_shards_than_accounts_has_no_empty_files(spark, out):
    write_store(
        make_df(spark, [("a@example.com", "x" * 1000, "A")], "user_accounts"),
        out,
        shard_bytes=20,
    )
    assert [list(json.loads(shard)) for shard in read_part_files(out)] == [
        ["a@example.com"]
    ]


def make_account_df(spark, name):
    return make_df(
        spark, [(f"{name}@example.com", f"password of {name}", "")], "user_accounts"
    )


def find_stored_passwords(folder):
    contents = [file.read_bytes() for file in folder.rglob("*") if file.is_file()]
    return {
        name.decode()
        for content in contents
        for name in re.findall(rb"password of (\w+)", content)
    }


def test_store_overwrite_leaves_no_copy_of_old_data(spark, out, tmp_path):
    write_store(make_account_df(spark, "old").union(make_account_df(spark, "new")), out)
    write_store(read_store(out).filter("email LIKE 'new%'"), out)
    assert find_stored_passwords(tmp_path) == {"new"} and [
        path.name for path in tmp_path.iterdir()
    ] == ["out"]
    Path(out.path).rename(tmp_path / "mislaid")
    with pytest.raises(ValueError, match="^File not found$"):
        read_store(out)


def test_interrupted_overwrite_leaves_complete_store_readable(
    spark, out, tmp_path, monkeypatch
):
    def fail_mid_copy(source, target):
        spark.range(1).select(lit('{"half": ')).write.mode("overwrite").text(
            target.path
        )
        raise OSError("power cut")

    write_store(make_account_df(spark, "old"), out)
    with monkeypatch.context() as patch, pytest.raises(
        PySparkException, match="disk full"
    ):
        patch.setattr(
            F, "to_json", lambda *_: raise_error(lit("disk full")).cast("string")
        )
        write_store(make_account_df(spark, "new"), out)
    assert collect_tuples(read_store(out), "email") == [("old@example.com",)]
    for name in ("new", "newer"):
        with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
            patch.setattr(user_store, "_copy_files", fail_mid_copy)
            write_store(make_account_df(spark, name), out)
        assert collect_tuples(read_store(out), "email") == [("new@example.com",)]
    write_store(read_store(out).withColumn("password", lit("password of last")), out)
    assert collect_tuples(read_store(out), "email", "password") == [
        ("new@example.com", "password of last")
    ]
    assert find_stored_passwords(tmp_path) == {"last"} and [
        path.name for path in tmp_path.iterdir()
    ] == ["out"]


def test_published_table_is_complete_after_interrupted_swap(spark, out, monkeypatch):
    def fail_to_copy(folder, rows, original_write=Folder.write):
        return original_write(
            folder,
            rows.filter(assert_true(col("id") < 0).isNull()) if folder == out else rows,
        )

    publish_table(spark.range(1), out)
    with monkeypatch.context() as patch, pytest.raises(PySparkException):
        patch.setattr(Folder, "write", fail_to_copy)
        publish_table(spark.range(2), out)
    assert (
        read_published(out).count(),
        publish_table(spark.range(3), out).count(),
    ) == (2, 3)


def test_read_store_raises_on_missing_shard(spark, out, tmp_path):
    write_store(
        make_df(
            spark, [(f"{n}@example.com", "", "") for n in range(20)], "user_accounts"
        ),
        out,
        shard_bytes=500,
    )
    next(Path(out.path).glob("part-*")).rename(tmp_path / "mislaid")
    with pytest.raises(ValueError, match="Damaged store file part-.*File not found"):
        read_store(out)


@pytest.mark.parametrize("range_bytes, indent", [(7, None), (500, 2)])
def test_large_file_is_read_correctly_across_byte_range_boundaries(
    spark, tmp_path, range_bytes, indent
):
    rng = Random(range_bytes)
    tokens = [*'"\\\\{}[],: a빵🍞', '"},"x":{"', "\\" * 9]

    def make_json_member():
        email, password, username = (
            "".join(rng.choices(tokens, k=rng.randrange(k))) for k in (3, 9, 9)
        )
        account = {
            "more": [{"a": [1, 2]}, password],
            "email": email,
            "password": password,
            "username": username,
        }
        entry = {email: rng.choice([account, account, None, {}])}
        return json.dumps(entry, ensure_ascii=rng.random() < 0.5, indent=indent)[1:-1]

    body = (
        ' {"a": "bad, but replaced",'
        + ",".join(make_json_member() for _ in range(80))
        + ', "a": null}\n'
    )
    (tmp_path / "users 1.json").write_text(body)
    accounts_df = read_store(Folder(spark, tmp_path / "users 1.json"), range_bytes)
    expected = [
        (key, key, entry["password"], entry["username"])
        for key, entry in json.loads(body).items()
        if entry
    ]
    assert collect_tuples(accounts_df) == sorted(expected, key=repr)
    parts_df = read_object_parts(
        Folder(spark, tmp_path), {"users 1.json": len(body.encode())}, range_bytes
    )
    assert (
        parts_df.agg(F.max(octet_length("body"))).first()[0]
        < 2 * range_bytes + 500
        < len(body) / 5
    )


@pytest.mark.parametrize(
    "end", ["", ",}", ',,"b":null}', ',"b":"}', "}}", '},{"b":null}', ',"b":1}']
)
def test_corruption_is_detected_when_reading_in_byte_ranges(out, end):
    out.create()
    Path(out.path, "users.json").write_text('{"a":{},"c":null' + end)
    with pytest.raises(PySparkException, match="Damaged store file users.json"):
        read_store(out, range_bytes=1).count()


def test_read_store_raises_on_missing_store(out):
    with pytest.raises(ValueError, match="File not found"):
        read_store(out)


@pytest.mark.parametrize(
    "body",
    ['{"a@example.com": {', "[]", '{"a@example.com": {"email": "b@example.com"}}', ""],
)
def test_read_store_raises_on_corrupt_file(out, body):
    out.create()
    Path(out.path, "sound.json").write_text(
        '{"a@example.com": null, "b@example.com": {}}'
    )
    Path(out.path, "users.json").write_text(body)
    with pytest.raises(
        (PySparkException, ValueError), match="Damaged store file users.json"
    ):
        read_store(out).count()


def test_page_files_contain_only_raw_html(spark, out):
    pages = [f" page\r\n{n}\n" for n in range(11)] + [BOM + "<p>", "", None]
    rows = run_snapshots("kakaomap", -7, pages) * 2 + run_snapshots(
        "navermap", 8, ["other"]
    )
    write_page_files(make_df(spark, rows, "snapshots"), out)
    files = [
        path for path in Path(out.path, "site=kakaomap").rglob("*") if path.is_file()
    ]
    assert sorted(file.read_bytes().decode() for file in files) == sorted(pages[:12])
    expected = sorted(
        ((-7, seq, page) for seq, page in enumerate(pages[:12])), key=repr
    )
    assert (
        collect_tuples(
            scan_page_files(out, "kakaomap"), "run_id", "snapshot_seq", "html"
        )
        == expected
    )
    assert scan_page_files(out, "diningcode").count() == 0


def test_page_files_are_written_to_spark_default_file_system(
    spark, tmp_path, monkeypatch
):
    session = spark.newSession()
    session.conf.set("fs.viewfs.mounttable.archive.link./mounted", tmp_path.as_uri())
    session.conf.set("fs.defaultFS", "viewfs://archive/")
    snapshots_df = make_df(
        session, run_snapshots("kakaomap", 1, ["a", "b"]), "snapshots"
    )
    write_page_files(snapshots_df, Folder(session, "/mounted/pages"))
    assert collect_tuples(
        scan_page_files(Folder(session, "/mounted/pages")), "html"
    ) == [("a",), ("b",)]

    monkeypatch.setattr(
        Folder, "task_uri", lambda folder: (tmp_path / "own disk").as_uri()
    )
    with pytest.raises(OSError, match="that all executors share"):
        write_page_files(snapshots_df, Folder(session, "/mounted/unreachable"))


def test_page_stream_reads_backdated_files_without_checkpointing_their_paths(
    spark, out
):
    def run_stream():
        writer = scan_page_files(
            out / "pages", "kakaomap", streaming=True
        ).writeStream.trigger(availableNow=True)
        writer.start(
            (out / "table").path, checkpointLocation=(out / "checkpoint").path
        ).awaitTermination()
        return collect_tuples((out / "table").read("run_id bigint, html string"))

    rows = run_snapshots("kakaomap", 1, ["a", "b"]) + run_snapshots(
        "navermap", 3, ["other"]
    )
    write_page_files(make_df(spark, rows, "snapshots"), out / "pages")
    assert run_stream() == [(1, "a"), (1, "b")]
    backdated_file = Path(out.path, "pages/site=kakaomap/2_0.html")
    backdated_file.write_text("c")
    os.utime(backdated_file, (1, 1))
    assert collect_tuples(register_page_files(out / "pages")) == [
        ("site=kakaomap/2_0.html",)
    ]
    assert run_stream() == [(1, "a"), (1, "b"), (2, "c")]
    assert not any(
        b".html" in file.read_bytes()
        for file in Path(out.path, "checkpoint").rglob("*")
        if file.is_file()
    )


def test_read_table_raises_on_schema_mismatch(spark, tmp_path):
    make_df(spark, [], "email string, password int").write.parquet(
        str(tmp_path / "user_accounts.parquet")
    )
    with pytest.raises(ValueError, match="missing.*username.*unexpected.*password"):
        read_table(spark, str(tmp_path), "user_accounts", verify=True)


def test_append_is_idempotent_and_uncommitted_batches_are_ignored(spark, out):
    table = AppendTable(out, "id bigint")
    table.append(spark.range(2), 0)
    table.append(spark.range(50), 0)
    spark.range(60).write.parquet(table.versions[1].path)
    assert table.read().count() == 2
    table.append(spark.range(3), 1)
    assert (table.read().count(), table.read(before=1).count()) == (5, 2)


def test_upserts_and_deletes_survive_compaction(spark, out):
    table = UpsertTable(out, "key int, value string", ["key"], merge_every=2)
    table.seed(make_df(spark, [(1, "a"), (2, "b")], "key int, value string"))
    batches = [
        [(1, "c", False), (3, "d", False)],
        [(2, None, True)],
        [(2, "e", False), (3, None, True)],
    ]
    for version, batch in enumerate(batches):
        table.upsert(
            make_df(spark, batch, "key int, value string, is_deleted boolean"), version
        )
    assert collect_tuples(table.read(before=1)) == [(1, "c"), (2, "b"), (3, "d")]
    assert collect_tuples(table.read(before=2)) == [(1, "c"), (3, "d")]
    assert collect_tuples(table.read()) == [(1, "c"), (2, "e")]
    assert collect_tuples(
        table.read(matching=make_df(spark, [(2,), (2,), (3,)], "key int"))
    ) == [(2, "e")]
    assert not any("version=0" in file for file in table.read().inputFiles())


def test_tiered_compaction_limits_folders_read_and_matches_reference_dict(spark, out):
    rng = Random(0)
    schema = "key int, value int, is_deleted boolean"
    table, expected = UpsertTable(out, "key int, value int", ["key"], merge_every=2), {}
    for version in range(-1, 5):
        batch = [
            (key, version, rng.random() < 0.2) for key in rng.sample(range(3000), 1000)
        ]
        table.upsert(make_df(spark, batch, schema), version)
        expected |= {
            key: None if is_deleted else value for key, value, is_deleted in batch
        }
    for keys in ([7], range(0, 3000, 100), range(0, 3000, 2)):
        result_df = table.read(
            matching=make_df(spark, [(key,) for key in keys], "key int")
        )
        assert dict(collect_tuples(result_df)) == {
            key: expected[key] for key in keys if expected.get(key) is not None
        }
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 3


def test_iterate_and_staging_clean_up_intermediate_tables(spark):
    def halve(df):
        return (
            materialize(df.filter("id % 2 = 0")).selectExpr("id DIV 2 AS id")
            if df.count() > 1
            else None
        )

    with scratch_scope(spark) as scratch:
        with staging(spark) as persist_result:
            result_df = persist_result(iterate(spark.range(4), halve))
        assert collect_tuples(result_df) == [(0,)] and len(scratch.children()) == 1


def test_scratch_tables_use_shared_folder_and_are_deleted_on_scope_exit(spark):
    with scratch_scope(spark) as scratch:
        df = materialize(spark.range(3).select(col("id")))
        assert scratch.path.startswith(spark.conf.get("spark.checkpoint.dir"))
        assert all(scratch.path in file for file in df.inputFiles())
    assert not scratch.exists()


def test_shared_folder_falls_back_to_temp_dir_in_local_mode(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(conf={}, sparkContext=context)
    assert shared_folder(session) == shared_folder(session)
    assert Path(shared_folder(session).path).parent == tmp_path


def test_overlapping_shuffle_cleanups_restore_the_setting(spark):
    session = spark.newSession()
    original_value = session.conf.get(SHUFFLE_CLEANUP_SETTING)
    first_scope = ExitStack()
    second_scope = ExitStack()
    first_scope.enter_context(eager_shuffle_cleanup(session))
    second_scope.enter_context(eager_shuffle_cleanup(session))
    first_scope.close()
    assert session.conf.get(SHUFFLE_CLEANUP_SETTING) == "true"
    second_scope.close()
    assert session.conf.get(SHUFFLE_CLEANUP_SETTING) == original_value


def test_shared_folder_raises_on_cluster_without_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(cluster_session)
