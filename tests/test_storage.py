from pathlib import Path
from unittest.mock import Mock

import pytest

from jamline.sources import versioned
from jamline.sources.scratch import materialize, get_shared_folder
from jamline.sources.versioned import VersionedTable
from tests.compare import assert_same_rows
from tests.stops import stopped_before_publishing

SCHEMA = "value int, part string"


def open_table(spark, path):
    return VersionedTable(spark, str(path), SCHEMA, "part")


def test_replace_overwrites_only_specified_partitions(spark, tmp_path):
    table = open_table(spark, tmp_path)
    assert table.read().collect() == []
    table.replace(
        spark.createDataFrame([(1, "01"), (2, "02"), (3, "03")], SCHEMA), source="first"
    )
    table.replace(spark.createDataFrame([(4, "02")], SCHEMA), ["02", "03"], batch_id=7)
    reopened = VersionedTable.existing(spark, str(tmp_path))
    assert_same_rows(reopened.read(), [(1, "01"), (4, "02")])
    assert_same_rows(reopened.read(["02", "09"]), [(4, "02")])
    assert (reopened.version, reopened.notes) == (2, {"source": "first", "batch_id": 7})
    assert [Path(folder).name for folder in reopened.superseded_folders()] == [
        "part=02",
        "part=03",
    ]


def test_uncommitted_write_is_never_read_and_is_listed_for_cleanup(spark, tmp_path):
    with stopped_before_publishing(".json"):
        open_table(spark, tmp_path).append(spark.createDataFrame([(1, "a")], SCHEMA))
    [orphan_dir] = tmp_path.glob("write=*")
    table = open_table(spark, tmp_path)
    assert table.superseded_folders() == []
    table.append(spark.createDataFrame([(2, "a")], SCHEMA))
    assert_same_rows(table.read(), [(2, "a")])
    assert table.superseded_folders() == [str(orphan_dir)]


def test_second_concurrent_writer_fails(spark, tmp_path):
    first_writer = open_table(spark, tmp_path)
    second_writer = open_table(spark, tmp_path)
    first_writer.append(spark.createDataFrame([(1, "a")], SCHEMA))
    with pytest.raises(FileExistsError):
        second_writer.append(spark.createDataFrame([(2, "a")], SCHEMA))
    assert_same_rows(open_table(spark, tmp_path).read(), [(1, "a")])


def test_opening_table_with_different_partition_column_fails(spark, tmp_path):
    open_table(spark, tmp_path).append(spark.createDataFrame([(1, "a")], SCHEMA))
    with pytest.raises(ValueError, match="divided by part"):
        VersionedTable(spark, str(tmp_path), SCHEMA, "value")


def test_append_compacts_small_folders_in_fragmented_partition(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "_MAX_FOLDERS_PER_PARTITION", 4)
    table = open_table(spark, tmp_path)
    table.append(
        spark.createDataFrame([(value, "a") for value in range(7, 10_000)], SCHEMA)
    )
    [large_folder] = table.folders()
    for value in range(7):
        table.append(spark.createDataFrame([(value, "a")], SCHEMA))
        assert len(table.folders()) <= 4 and large_folder in table.folders()
    assert_same_rows(table.read(), [(value, "a") for value in range(10_000)])


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://head:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_never_falls_back_to_local_dir(master):
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = master
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_spark)
