"""Tests for workspace tables, catalog tables and the JDBC export."""

import random
from collections import Counter, defaultdict
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support.frames import create_dataframe
from wildgrid.session import shared_folder
from wildgrid.sources.database import (
    Connection,
    append_staged,
    embedded_database_url,
    jdbc_export,
    jdbc_source,
    with_staging_keys,
)
from wildgrid.sources.files import Files
from wildgrid.sources.indexes import common_cell_size, write_index, get_or_build_index
from wildgrid.sources.keyed import KeyedTable
from wildgrid.sources.scratch import materialise, scratch_scope, run_concurrently
from wildgrid.sources.workspace import Workspace, publish

EDGE_CASE_ROWS = [
    (1, b"\x01\n\r\t\\N", ' "ñ"\n'),
    (2, b"", ""),
    (3, None, None),
    (None, b"QUJD", "\\N"),
]


def values(df) -> list:
    return sorted(row[0] for row in df.collect())


def local_input_files(df) -> list[Path]:
    return sorted(Path(uri.removeprefix("file:")).resolve() for uri in df.inputFiles())


def create_failing_dataframe(spark):
    return spark.range(0, 8, numPartitions=4).selectExpr(
        "IF(id = 7, raise_error('stopped'), id) AS id"
    )


def fake_cluster_session() -> SimpleNamespace:
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(
        sparkContext=context,
        conf=SimpleNamespace(get=lambda key, default: default, getAll={}),
    )


def test_failed_write_preserves_previous_version(spark, workspace):
    workspace.replace("numbers", spark.range(3))
    with pytest.raises(Exception, match="stopped"):
        workspace.replace("numbers", create_failing_dataframe(spark))
    assert values(Workspace(spark, workspace.root).read("numbers")) == [0, 1, 2]


def simulate_new_application(monkeypatch) -> None:
    monkeypatch.setattr("wildgrid.sources.workspace._written", defaultdict(set))
    monkeypatch.setattr("wildgrid.sources.workspace._published", set())


def test_application_deletes_only_its_own_superseded_versions(
    spark, workspace, monkeypatch
):
    other_app_df = workspace.replace("numbers", spark.range(1))
    simulate_new_application(monkeypatch)
    own_files = [
        local_input_files(
            Workspace(spark, workspace.root).replace("numbers", spark.range(n))
        )[0]
        for n in (2, 3, 4)
    ]
    assert [file.exists() for file in own_files] == [False, True, True]
    assert values(other_app_df) == [0]
    superseded = set(map(Path, workspace.superseded("numbers")))
    assert {
        own_files[1].parent,
        local_input_files(other_app_df)[0].parent,
    } <= superseded and own_files[2].parent not in superseded


def test_publish_keeps_stable_path_and_survives_failed_write(
    spark, tmp_path, monkeypatch
):
    output_dir = str(tmp_path / "numbers")
    for n in (1, 2, 3):
        publish(spark, output_dir, spark.range(n).write.parquet)
    with pytest.raises(Exception, match="stopped"):
        publish(spark, output_dir, create_failing_dataframe(spark).write.parquet)
    assert values(spark.read.parquet(output_dir)) == [0, 1, 2]
    assert list(tmp_path.glob("_superseded/*")) == []

    simulate_new_application(monkeypatch)
    publish(spark, output_dir, spark.range(1).write.parquet)
    (superseded_dir,) = tmp_path.glob("_superseded/*")
    assert [
        values(spark.read.parquet(str(path))) for path in (output_dir, superseded_dir)
    ] == [[0], [0, 1, 2]]


def test_publish_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError):
        publish(spark, str(tmp_path), spark.range(1).write.parquet)


def test_replace_partitions_leaves_other_partitions_untouched(spark, workspace):
    workspace.replace(
        "parts",
        spark.range(9).selectExpr("id", "id % 3 - 1 AS part"),
        partition_by="part",
    )
    files_before = local_input_files(workspace.read("parts", [-1]))
    workspace.replace_partitions(
        "parts", spark.sql("SELECT 70L AS id, 0L AS part"), "part", [0, 1]
    )
    assert values(workspace.read("parts")) == [0, 3, 6, 70]
    assert local_input_files(workspace.read("parts", [-1])) == files_before
    assert workspace.read("parts", [1]).collect() == []
    with pytest.raises(ValueError, match="not to be replaced"):
        workspace.replace_partitions(
            "parts", spark.sql("SELECT 1L AS id, -1L AS part"), "part", [0]
        )


def test_keyed_table_rejects_upsert_with_different_key(spark, workspace):
    df = spark.range(9).withColumn("other", F.col("id"))
    KeyedTable(workspace, "keys", ["id"]).put(df)
    with pytest.raises(ValueError, match="keyed by"):
        KeyedTable(workspace, "keys", ["other"]).put(df)


def test_keyed_table_matches_reference_dict_across_compactions(spark, workspace):
    table = KeyedTable(workspace, "keys", ["id"])
    rng = random.Random(1)
    table.put(spark.range(20_000).selectExpr("id", "-id AS value"))
    initial_files = set(table.read().inputFiles())
    expected = {key: [-key] for key in range(20_000)}
    for step in range(14):
        upserted_key, deleted_key = rng.sample([None, *range(6)], 2)
        expected |= {upserted_key: [step, step], deleted_key: []}
        updates_df = create_dataframe(
            spark, "id bigint, value bigint", [(upserted_key, step)] * 2
        )
        table.put(
            updates_df,
            also_replacing=create_dataframe(spark, "id bigint", [(deleted_key,)]),
        )
    assert Counter(table.read().collect()) == Counter(
        (key, value) for key in expected for value in expected[key]
    )
    assert len(workspace.partitions("keys")) < 6 and initial_files <= set(
        table.read().inputFiles()
    )
    lookup_keys = [None, 0, 3, 19_999, 50_000]
    result_df = table.rows_for(
        create_dataframe(spark, "id bigint", [(key,) for key in lookup_keys])
    )
    assert Counter(result_df.collect()) == Counter(
        (key, value) for key in lookup_keys for value in expected.get(key, [])
    )
    assert (
        "GreaterThanOrEqual(id"
        in result_df._jdf.queryExecution().executedPlan().toString()
    )


def test_index_is_built_only_when_missing_or_stale(spark, workspace):
    build_counter = iter(range(1, 10))
    indexes = (
        get_or_build_index(
            workspace, "index", lambda: spark.range(next(build_counter)), 1.0, source
        )
        for source in "aab"
    )
    assert [index.count() for index in indexes] == [1, 1, 2]


def test_common_cell_size_rejects_mismatched_grids(spark, workspace):
    for name, cell_size in (("coarse", 1.0), ("also_coarse", 1.0), ("fine", 0.5)):
        write_index(workspace, name, spark.range(1), cell_size, "source")
    assert common_cell_size(workspace, "coarse", "also_coarse") == 1.0
    with pytest.raises(ValueError, match="cannot be joined"):
        common_cell_size(workspace, "coarse", "fine")


def test_directory_fingerprint_changes_only_when_files_change(spark, tmp_path):
    table_dir = str(tmp_path / "table")
    spark.range(3).write.parquet(table_dir)
    initial_fingerprint = Files(spark).fingerprint(table_dir)
    assert Files(spark).fingerprint(table_dir) == initial_fingerprint
    spark.range(3).write.parquet(table_dir, mode="append")
    assert Files(spark).fingerprint(table_dir) != initial_fingerprint


def test_scratch_files_are_deleted_on_scope_exit(spark):
    unscoped_df = materialise(spark.range(1))
    with scratch_scope(spark):
        scoped_dfs = run_concurrently(
            spark, lambda: materialise(spark.range(1)), lambda: materialise(unscoped_df)
        )
        assert [values(df) for df in scoped_dfs] == [[0], [0]]
    assert [local_input_files(df)[0].exists() for df in (unscoped_df, *scoped_dfs)] == [
        True,
        False,
        False,
    ]


def test_cluster_requires_checkpoint_dir_and_jdbc_url(spark):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(fake_cluster_session())
    with pytest.raises(ValueError, match="jdbc.url"):
        Connection.from_settings(fake_cluster_session())


def test_jdbc_export_is_atomic_and_exactly_once(spark):
    # Dummy credentials; the embedded database accepts any login.
    connection = Connection(
        embedded_database_url(spark.sparkContext),
        {"user": "tester", "password": "made-up"},
    )
    staged_df = with_staging_keys(
        materialise(
            create_dataframe(
                spark, "id_no bigint, site bigint", [(None, 1), (None, 1), (5, 900)]
            )
        )
    )
    task_retry_df = staged_df.union(staged_df)
    append_staged(task_retry_df, connection, "results.overlap")
    failing_df = create_failing_dataframe(spark).selectExpr("id AS id_no", "id AS site")
    with pytest.raises(Exception, match="stopped"):
        jdbc_export(failing_df, connection, "results.overlap")
    jdbc_export(
        create_dataframe(spark, "id_no bigint, site bigint", [(6, 40)]),
        connection,
        "results.overlap",
    )
    stored_df = jdbc_source(spark, connection, "results.overlap", "site").orderBy(
        "site"
    )
    assert stored_df.collect() == [(None, 1), (None, 1), (6, 40), (5, 900)]
    assert (
        "made-up" not in repr(connection) + stored_df._jdf.queryExecution().toString()
    )
